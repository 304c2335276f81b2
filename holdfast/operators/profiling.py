"""Column profiling. Each profile takes a fixed number of passes, regardless of the column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.values import number, percent, missing_to_null, nan_to_null
from holdfast.operators.quantiles import quantiles_from_counts
from holdfast.operators.reshape import summarize, value_counts
from holdfast.schemas import numeric_columns, text_columns
from holdfast.sources.tables import create_small_df
from holdfast.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
MAX_LISTED_VALUES = 15
HISTOGRAM_BINS = 30


def _join_column_stats(
    df: DataFrame, stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-column statistics, which are safe to broadcast because they have one row per column."""
    return df.join(F.broadcast(stats), "column_name", how)


def _include_empty_columns(
    stats: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add a row for each column that has no values, filling ``count_cols`` with 0."""
    columns_df = create_small_df(
        stats.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return _join_column_stats(columns_df, stats, "left").fillna(0, count_cols)


def missing_values(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count nulls, NaNs and empty strings in each non-grouping column, per group."""
    n_rows = F.count("*")
    fields = [field for field in df.schema if field.name not in group_cols]
    counts = {
        f.name: {
            "n_rows": n_rows,
            "missing_count": n_rows - F.count(missing_to_null(f)),
        }
        for f in fields
    }
    return summarize(df, counts, group_cols).withColumn(
        "missing_pct", percent(F.col("missing_count"), F.col("n_rows"))
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile each numeric column: counts, mean, sample standard deviation, exact quartiles and outliers.

    An outlier lies more than 1.5 interquartile ranges outside the quartiles. The table is read
    once; all statistics are derived from its value counts.
    """
    columns = numeric_columns(df.schema)
    value, n = F.col("value"), F.col("n")
    counts = value_counts(df, {name: number(name) for name in columns})
    counts = checkpoint(
        counts.withColumn("value", value.cast("double")).filter(value.isNotNull())
    )
    iqr_margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    bounds = quantiles_from_counts(counts, ["column_name"], QUARTILES).withColumns(
        {
            "lower_bound": F.col("q1") - iqr_margin,
            "upper_bound": F.col("q3") + iqr_margin,
        }
    )
    # Center on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    offset = value - F.col("median_value")
    n_values, offset_sum = F.sum(n), F.sum(n * offset)
    variance = F.try_divide(
        F.sum(n * offset * offset) - offset_sum * offset_sum / n_values, n_values - 1
    )
    is_outlier = (value < F.col("lower_bound")) | (value > F.col("upper_bound"))
    profile = (
        _join_column_stats(counts, bounds)
        .groupBy(*bounds.columns)
        .agg(
            n_values.alias("n_values"),
            F.count("*").alias("n_distinct"),
            (F.sum(n * value) / n_values).alias("mean_value"),
            F.sqrt(variance).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(F.when(is_outlier, n)).alias("n_outliers"),
        )
    )
    return _include_empty_columns(
        profile, columns, ["n_values", "n_distinct", "n_outliers"]
    )


def text_profile(df: DataFrame, max_listed: int = MAX_LISTED_VALUES) -> DataFrame:
    """Profile each string column: counts, the mode and, for low-cardinality columns, all distinct values."""
    columns = text_columns(df.schema)
    value = F.col("value")
    counts = value_counts(df, {name: F.col(name) for name in columns})
    counts = checkpoint(
        counts.withColumn("value", value.cast("string")).filter(value != "")
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.min(F.struct(-F.col("n"), value))["value"].alias("top_value"),
        F.max("n").alias("top_count"),
    )
    is_low_cardinality = F.col("n_distinct") <= max_listed
    low_cardinality_counts = _join_column_stats(
        counts, summary.filter(is_low_cardinality).select("column_name")
    )
    value_lists = low_cardinality_counts.groupBy("column_name").agg(
        F.sort_array(F.collect_list(value)).alias("distinct_values")
    )
    profile = _include_empty_columns(
        _join_column_stats(summary, value_lists, "left"),
        columns,
        ["n_values", "n_distinct", "top_count"],
    )
    return profile.withColumn(
        "distinct_values",
        F.when(is_low_cardinality, F.coalesce("distinct_values", F.array())),
    )


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and relative frequency of each non-null value in the given string columns."""
    counts = checkpoint(
        value_counts(df, {name: F.col(name) for name in columns}).dropna(subset="value")
    )
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("n_total"))
    return _join_column_stats(counts, totals).select(
        "column_name",
        F.col("value").alias("category"),
        F.col("n").alias("n_rows"),
        (F.col("n") / F.col("n_total")).alias("share"),
    )


def histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram from each column's minimum to its maximum, including empty bins."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    range_aggregates = {
        name: {"low": F.min(number(name)), "high": F.max(number(name))}
        for name in columns
    }
    ranges = checkpoint(summarize(df, range_aggregates).dropna())
    last_bin = F.when(high > low, n_bins - 1).otherwise(0)
    bin_index = F.least(
        F.floor(F.try_divide(n_bins * (value - low), high - low)), last_bin
    )
    values = df.select([number(name).alias(name) for name in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    counts = (
        _join_column_stats(values.filter(value.isNotNull()), ranges)
        .groupBy("column_name", bin_index.cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n_values"))
    )

    def get_bin_edge(position: Column) -> Column:
        return F.when(position == n_bins, high).otherwise(
            low + (high - low) * position / n_bins
        )

    bins = ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(0), last_bin)))
    return bins.join(counts, ["column_name", "bin_no"], "left").select(
        "column_name",
        "bin_no",
        get_bin_edge(bin_no).alias("lower_edge"),
        get_bin_edge(bin_no + 1).alias("upper_edge"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


def _row_digest(schema: StructType) -> Column:
    """Return a SHA-256 hash of the row, treating NaN as null and -0.0 as 0.0."""
    numeric_cols = numeric_columns(schema)
    normalized_cols = [
        nan_to_null(field) + 0 if field.name in numeric_cols else F.col(field.name)
        for field in schema
    ]
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*[col.alias(str(i)) for i, col in enumerate(normalized_cols)])
            ),
            256,
        )
    )


def duplicate_counts(df: DataFrame, key_col: str) -> DataFrame:
    """Return one row with the counts of rows, exact duplicates and duplicate keys.

    First occurrences do not count as duplicates. Only the key and a hash of each row are shuffled,
    regardless of row size.
    """
    distinct_rows = df.groupBy(key_col, _row_digest(df.schema).alias("_digest")).agg(
        F.count("*").alias("_copies")
    )
    key_counts = distinct_rows.groupBy(key_col).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("versions")
    )
    n_rows = F.coalesce(F.sum("rows"), F.lit(0))
    return key_counts.agg(
        n_rows.alias("n_rows"),
        (n_rows - F.coalesce(F.sum("versions"), F.lit(0))).alias("n_exact_duplicates"),
        (n_rows - F.count("*")).alias("n_repeated_ids"),
    )


def approximate_quartiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return approximate quartiles and the exact count, min and max per numeric column. Only sketches are shuffled."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        sketch = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        quartiles = {name: sketch[index] for index, name in enumerate(QUARTILES)}
        return {
            "n_values": F.count(value),
            "min_value": F.min(value),
            **quartiles,
            "max_value": F.max(value),
        }

    return summarize(
        df,
        {name: build_aggregates(number(name)) for name in numeric_columns(df.schema)},
    )


def approximate_distinct(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count (within about 1%)."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), sketch_bits
        )
        return {
            "n_values": F.count(value),
            "approx_distinct": F.hll_sketch_estimate(sketch),
        }

    return summarize(
        df,
        {field.name: build_aggregates(missing_to_null(field)) for field in df.schema},
    )
