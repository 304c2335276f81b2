from holdfast.models.encoding import NUMBER, Term
from holdfast.models.explanations import pair_differences
from holdfast.models.linear import LinearModel


def test_pair_differences_avoids_broadcast_even_for_small_inputs(spark, capsys):
    records_df = spark.range(200).selectExpr("id", "double(id * id) as age")
    pairs_df = spark.range(1, 200).selectExpr("id as record_a", "id - 1 as record_b")
    model = LinearModel([Term(NUMBER, "age")], [0.5], 0.0)
    differences_df = pair_differences(
        records_df.union(records_df), pairs_df, model, "id", []
    )
    actual = sorted((row.record_a, row.difference) for row in differences_df.collect())
    assert actual == [(n, n - 0.5) for n in range(1, 200)]
    differences_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
