"""Running totals and rankings that avoid moving a whole table or group into a single task.

Rows are split into evenly sized range partitions, identified by ``_slice``. Each partition is
processed independently, and only per-partition subtotals are exchanged.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.sources.workspace import checkpoint, is_single_partition


def _running_sums(window: WindowSpec, weight_cols: Sequence[str]) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_sums = {
        f"{w}_before": F.sum(w).over(window) - F.col(w) for w in weight_cols
    }
    return preceding_sums | {
        f"{w}_total": F.sum(w).over(unbounded_window) for w in weight_cols
    }


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the sum over the group's preceding rows and the group total for each integer weight column ``w``.

    The new columns are ``w_before`` and ``w_total``. ``order_cols`` must uniquely identify rows within a group.
    """
    df = checkpoint(df)
    if is_single_partition(df):
        return df.withColumns(
            _running_sums(
                Window.partitionBy(*group_cols).orderBy(*order_cols), weight_cols
            )
        )

    # Range boundaries are sampled, so checkpoint to give both downstream reads the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "_slice").agg(
        *[F.sum(w).alias(w) for w in weight_cols]
    )
    # Prepend one offset row per group and partition, holding the sum of the preceding partitions.
    offset_rows = subtotals.withColumns(
        _running_sums(Window.partitionBy(*group_cols).orderBy("_slice"), weight_cols)
    ).select(
        *group_cols,
        "_slice",
        F.lit(True).alias("_opener"),
        *[F.col(f"{w}_before").alias(w) for w in weight_cols],
        *[f"{w}_total" for w in weight_cols],
    )
    preceding_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(F.desc("_opener"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {f"{w}_before": F.sum(w).over(preceding_window) for w in weight_cols}
    totals = {
        f"{w}_total": F.max(f"{w}_total").over(preceding_window) for w in weight_cols
    }
    combined = partitioned.withColumn("_opener", F.lit(False)).unionByName(
        offset_rows, allowMissingColumns=True
    )
    return (
        combined.withColumns(sums | totals)
        .filter(~F.col("_opener"))
        .drop("_slice", "_opener")
    )


def with_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_cols`` must uniquely identify each row."""
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order_cols).withColumns(helper_cols))
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_id, _), first_row_number in zip(
        partition_stats, accumulate((s[2] for s in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_row_number - min_id
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_slice")
    ]
    return partitioned.withColumn(output_col, F.col("_place") + offset).drop(
        *helper_cols
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies a limit on ``row_number`` in every task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def top_overall(
    df: DataFrame, order_cols: Sequence[str | Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps its local top ``k``, avoiding a full sort."""
    return (
        df.orderBy(*order_cols)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    )
