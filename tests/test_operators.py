import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.operators import correlation, ordering, profiling, quantiles
from holdfast.operators.drift import with_drift
from holdfast.operators.lookup import join_lookup
from holdfast.operators.parallel import run_concurrently
from holdfast.operators.reshape import stack, value_counts
from holdfast.operators.sampling import ExactSampler, with_folds, with_split
from holdfast.sources.tables import create_small_df
from holdfast.sources.workspace import checkpoint
from tests.support import column, to_pandas

pytestmark = pytest.mark.usefixtures("many_partitions", "many_batches")


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_running_totals_span_partitions_for_skewed_and_null_groups(spark):
    group_key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 5).cast("string")
    )
    df = spark.range(3000).select(
        "id", group_key.alias("g"), (F.col("id") % 4).alias("w")
    )
    result = to_pandas(ordering.running_totals(df, ["g"], ["id"], ["w"]), "id")
    weights = result.groupby("g", dropna=False).w
    assert len(result) == 3000
    assert (result.w_before == weights.cumsum() - result.w).all()
    assert (result.w_total == weights.transform("sum")).all()


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(2000).select((F.col("id") * 37 % 2003).alias("key"))
    assert column(ordering.with_row_number(df, ["key"], "no"), "no", "key") == list(
        range(1, 2001)
    )
    assert ordering.with_row_number(df.limit(0), ["key"], "no").count() == 0


def test_top_per_group_limits_rows_before_shuffle(spark, capsys):
    top_df = ordering.top_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], ["id"], 2, "rank"
    )
    assert "Partial" in get_query_plan(top_df, capsys).split("Exchange")[1]
    assert column(top_df, "id", "id") == [0, 1, 2, 3]


def test_quantiles_are_exact_for_large_inputs_across_distributions(spark):
    rng = np.random.default_rng(5)
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    uniform = rng.random(60_000)
    values = {
        "wide": rng.standard_cauchy(60_000),
        "tight": 1e9 + uniform,
        "tiny": uniform / 1e9,
    }
    data = pd.DataFrame(values | {"halves": np.repeat([-5.0, 7.0], 30_000)})
    counts_df = spark.createDataFrame(
        data.melt().value_counts().reset_index(name="n")
    ).repartition(3)
    result = to_pandas(
        quantiles.quantiles_from_counts(
            checkpoint(counts_df), ["variable"], probabilities
        ),
        "variable",
    )
    np.testing.assert_allclose(
        result, data.quantile(list(probabilities.values())).T.sort_index(), rtol=1e-15
    )


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    data = pd.DataFrame(
        {"spread": rng.lognormal(0, 5, 1000), "tied": rng.integers(0, 3, 1000) * 1.0}
    )
    probabilities = {"low": 0.0, "tenth": 0.1, "middle": 0.5, "high": 1.0}
    counts_df = value_counts(
        spark.createDataFrame(data), {name: F.col(name) for name in data}
    )
    result = to_pandas(
        quantiles.quantiles_from_counts(counts_df, ["column_name"], probabilities),
        "column_name",
    )
    np.testing.assert_allclose(result, data.quantile(list(probabilities.values())).T)


def test_mode_returns_lowest_value_on_ties_and_ignores_nulls(spark):
    assert (
        quantiles.mode(
            create_small_df(
                spark, [(v,) for v in (4, 4, 2, 2, 1, None, None, None)], "v int"
            ),
            "v",
        )
        == 2
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, capsys, limit, join):
    df = create_small_df(spark, [(1, "a"), (2, None), (3, "z")], "id int, key string")
    lookup_df = create_small_df(
        spark, [("a", 10), (None, 20)], "key string, figure int"
    )
    joined_df = join_lookup(df, lookup_df, ["key"], max_broadcast_bytes=limit)
    assert join in get_query_plan(joined_df, capsys)
    assert column(joined_df, "figure", "id") == [10, 20, None]


def test_exact_sampler_selects_lowest_keys_even_when_clustered(spark):
    df = spark.range(-3000, 3000)
    sampler = ExactSampler(
        df, {"all": F.col("id"), "even": F.when(F.col("id") % 2 == 0, F.col("id"))}
    )
    sample_sizes = [("all", 0), ("all", 1), ("all", 4321), ("all", 6000), ("even", 10)]
    predicates = sampler.winners(sample_sizes)
    assert list(df.agg(*map(F.count_if, predicates)).first()) == [
        n for _, n in sample_sizes
    ]
    assert column(df.where(predicates[-1]), "id") == list(range(-3000, -2980, 2))
    with pytest.raises(ValueError, match="more rows"):
        sampler.winners([("even", 3001)])


@pytest.mark.parametrize(("n_rows", "n_positive"), [(1003, 149), (9, 3), (6, 0)])
def test_splits_and_folds_have_exact_sizes_regardless_of_partitioning(
    spark, n_rows, n_positive
):
    df = spark.range(n_rows).withColumn("label", (F.col("id") < n_positive).cast("int"))
    assignments = to_pandas(with_folds(with_split(df, "id"), "id"), "id")
    test = assignments[assignments.data_split == "test"]
    assert len(test) == -(-n_rows // 5)
    assert abs(test.label.sum() - len(test) * n_positive / n_rows) < 1
    fold_sizes = pd.crosstab(assignments.fold, assignments.label, margins=True).drop(
        "All"
    )
    assert list(fold_sizes.index) == [1, 2, 3, 4, 5]
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all()
    assert to_pandas(with_split(df.repartition(3), "id"), "id").data_split.equals(
        assignments.data_split
    )


def test_correlations_are_pairwise_complete_and_stable_with_large_offsets(spark):
    rng = np.random.default_rng(2)
    data = pd.DataFrame(
        {"a": rng.integers(0, 100, 600) * 1.0, "constant": 0.1, "empty": np.nan}
    )
    data["b"] = (data.a + rng.normal(0, 20, 600)).mask(rng.random(600) < 0.3)
    data["constant_with_b"] = data.a.where(data.b.isna(), 0.3)
    df = spark.createDataFrame(data.assign(a=data.a + 1e9)).repartition(5)
    result = to_pandas(correlation.correlation_matrix(df), "column_a", "column_b")
    expected = data.corr().stack(future_stack=True)[result.index]
    expected[
        [pair for pair in result.index if "constant" in pair]
        + [("b", "constant_with_b")]
    ] = np.nan
    np.testing.assert_allclose(result.correlation, expected, rtol=1e-8)
    assert result.n_pairs["a", "b"] == data.b.count()


def test_sketch_estimates_are_within_error_bounds(spark):
    columns = {
        "wide": F.col("id") * 1.0,
        "narrow": F.col("id") % 7,
        "empty": F.lit(float("nan")),
    }
    df = spark.range(200_000).withColumns(columns).drop("id")
    quartiles = to_pandas(profiling.approximate_quartiles(df), "column_name")
    np.testing.assert_allclose(
        quartiles.loc["wide", ["q1", "median_value", "q3"]], [5e4, 1e5, 1.5e5], atol=200
    )
    assert (
        quartiles.n_values["empty"] == 0
        and quartiles.loc["empty"].drop("n_values").isna().all()
    )
    distinct_counts = to_pandas(
        profiling.approximate_distinct(df), "column_name"
    ).approx_distinct
    assert distinct_counts.to_dict() == {
        "empty": 0,
        "narrow": 7,
        "wide": pytest.approx(200_000, rel=0.03),
    }


def test_histograms_of_constant_and_empty_columns(spark):
    df = create_small_df(spark, [(3, None), (3, None)], "constant int, empty int")
    assert profiling.histograms(df, df.columns).collect() == [
        ("constant", 0, 3.0, 3.0, 2)
    ]


def test_drift_status_at_boundary_values(spark):
    cases = [(109.0, 100.0), (90.0, 100.0), (-120.0, -100.0), (5.0, 0.0), (None, 0.0)]
    drift_df = with_drift(
        create_small_df(spark, cases, "now double, was double"),
        F.col("now"),
        F.col("was"),
    )
    assert column(drift_df, "relative_drift") == [0.09, 0.1, 0.2, 0.0, None]
    assert column(drift_df, "status") == [
        "Stable",
        "Moderate Drift",
        "High Drift Alert",
        "Stable",
        "High Drift Alert",
    ]


def test_stack_rejects_mismatched_schemas(spark):
    with pytest.raises(ValueError, match="schemas differ"):
        stack(
            [create_small_df(spark, [], "a int"), create_small_df(spark, [], "a long")]
        )


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
