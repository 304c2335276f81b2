import pytest
from pyspark.sql import functions as F

from holdfast.models.encoding import NUMBER, Term
from holdfast.models.logistic import minimize_loss
from holdfast.operators import dedup
from holdfast.workforce.cleaning import deduplicate_employees


@pytest.mark.parametrize("max_keys", [0, 10])
def test_unique_employees_skip_shuffle_when_duplicate_keys_fit_broadcast_limit(
    spark, monkeypatch, tmp_path, max_keys
):
    monkeypatch.setattr(dedup, "MAX_BROADCAST_KEYS", max_keys)
    rows = [
        (1, 7, "a"),
        (5, 8, "b"),
        (2, 8, "c"),
        (4, None, "d"),
        (3, None, "e"),
        (6, 9, "f"),
        (6, 9, "f"),
    ]
    spark.createDataFrame(
        rows, "row_no long, employee_number long, note string"
    ).write.parquet(f"{tmp_path}/raw")
    deduplicated_df = deduplicate_employees(spark.read.parquet(f"{tmp_path}/raw"))
    assert sorted(deduplicated_df.collect()) == [
        (1, 7, "a"),
        (2, 8, "c"),
        (3, None, "e"),
        (6, 9, "f"),
    ]
    assert (
        "LeftAnti" in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(max_keys)


def test_logistic_fit_reads_and_encodes_each_row_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def compute_age(row_id: int) -> float:
        read_count.add(1)
        return float(row_id % 9)

    df = spark.range(200).selectExpr(
        "id", "int(id % 9 + id % 4 > 6) as label", "1d as weight"
    )
    df = df.withColumn(
        "age", F.udf(compute_age, "double", useArrow=False).asNondeterministic()("id")
    )
    (fit,) = minimize_loss(df, [Term(NUMBER, "age")], [1.0])
    assert read_count.value == 200 and fit.model.weights[Term(NUMBER, "age")] > 1
