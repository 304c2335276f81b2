"""Exact medians, quartiles and modes.

Spark's built-in ``percentile`` and ``mode`` collect all of a group's distinct values in one task. These
functions use distributed value counts instead. Small histograms identify the buckets that contain
the target ranks, and only those buckets are sorted.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.values import any_of
from holdfast.operators.lookup import join_lookup
from holdfast.operators.ordering import running_totals
from holdfast.sources.workspace import checkpoint, compact, is_single_partition

# Number of buckets per log-scale unit in each pass.
_RESOLUTIONS = (1 << 6, 1 << 18)


def _value_at_rank(rank: Column) -> Column:
    n_before = F.col("n_before")
    return F.max(
        F.when((n_before <= rank) & (rank < n_before + F.col("n")), F.col("value"))
    )


def _quantile(probability: float) -> Column:
    position = (F.col("n_total") - 1) * float(probability)
    low = _value_at_rank(F.floor(position))
    high = _value_at_rank(F.ceil(position))
    return F.when(low == high, low).otherwise(
        low + (high - low) * F.max(position - F.floor(position))
    )


def _compact_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    resolution: int,
) -> DataFrame:
    """Collapse each bucket that has no target rank into one row, preserving the requested quantiles."""
    counts = counts.withColumn(
        "_bucket", F.floor(F.signum("value") * F.log1p(F.abs("value")) * resolution)
    )
    buckets = counts.groupBy(*group_cols, "_bucket").agg(
        F.min("value").alias("value"), F.sum("n").alias("n")
    )
    group_window = Window.partitionBy(*group_cols)
    end_rank = F.sum("n").over(group_window.orderBy("_bucket"))
    max_rank = F.sum("n").over(group_window) - 1
    has_target_rank = any_of(
        (max_rank * float(p)).between(end_rank - F.col("n") - 1, end_rank)
        for p in probabilities
    )
    buckets = checkpoint(buckets.withColumn("_is_wanted", has_target_rank))
    target_buckets = buckets.filter("_is_wanted").select(
        *group_cols, "_bucket", "_is_wanted"
    )
    target_counts = join_lookup(
        counts, target_buckets, [*group_cols, "_bucket"]
    ).filter("_is_wanted")
    return target_counts.unionByName(buckets.filter(~F.col("_is_wanted"))).drop(
        "_bucket", "_is_wanted"
    )


def quantiles_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
    size: str | None = None,
) -> DataFrame:
    """Compute named quantiles from value counts (``value``, ``n``), with one row per group and one column per quantile.

    The quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    Nulls are ignored, and an all-null group has null quantiles. ``size`` names an optional output
    column for the non-null count. ``counts`` is read several times, so materialize it first.
    """
    n_non_null = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    counts = counts.select(*group_cols, "value", n_non_null.alias("n"))
    for resolution in _RESOLUTIONS:
        if not is_single_partition(counts):
            counts = compact(
                _compact_counts(
                    counts, group_cols, list(probabilities.values()), resolution
                )
            )
    ranked = running_totals(counts, group_cols, ["value"], ["n"])
    aggregates = [_quantile(p).alias(name) for name, p in probabilities.items()]
    if size:
        aggregates.append(F.sum("n").alias(size))
    return ranked.groupBy(*group_cols).agg(*aggregates)


def medians(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the median of an expression for each group."""
    counts = df.groupBy(*group_cols, value.alias("value")).agg(F.count("*").alias("n"))
    return quantiles_from_counts(checkpoint(counts), group_cols, {output_col: 0.5})


def median(df: DataFrame, value: Column) -> float | None:
    """Return the median of an expression over all rows, or None if there are no non-null values."""
    rows = medians(
        df.withColumn("_all", F.lit(True)), ["_all"], value, "median"
    ).collect()
    return rows[0]["median"] if rows else None


def mode(df: DataFrame, column: str) -> Any:
    """Return a column's most frequent non-null value (the lowest on ties), or None if there is none."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    mode_row = counts.orderBy(F.desc("count"), column).first()
    return mode_row[column] if mode_row else None
