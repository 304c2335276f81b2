"""Single-pass, pairwise-complete Pearson correlation of all numeric columns.

Spark's correlation matrix routine drops rows with a missing value in any column, and one ``corr`` per pair
means hundreds of aggregates per row. Instead, each partition accumulates its moments with a few matrix
products, and Spark merges one row per partition and column pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ordering import top_overall
from holdfast.schemas import numeric_columns

PERFECT_CORRELATION_TOLERANCE = 1e-12

_COLUMN_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = "a long, b long, n long, products double, " + ", ".join(
    f"{stat}_{side} double" for side in "ab" for stat in _COLUMN_STATS
)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], n_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise moments. Matrix entry ``[i, j]`` covers column ``i`` on rows where ``j`` is not missing."""
    n, sums, squares, products = np.zeros((4, n_cols, n_cols))
    mins = np.full((n_cols, n_cols), np.inf)
    maxs = np.full((n_cols, n_cols), -np.inf)
    shift = np.full(n_cols, np.nan)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns],
            dtype=float,
        )
        is_present = ~np.isnan(values)
        # Shift by a typical value to preserve precision in columns with a large offset, such as IDs.
        for i in np.flatnonzero(np.isnan(shift) & is_present.any(axis=1)):
            shift[i] = np.median(values[i, is_present[i]])
        centered = np.where(is_present, values - shift[:, None], 0.0)
        mask = is_present.astype(float)
        n += mask @ mask.T
        sums += centered @ mask.T
        squares += (centered * centered) @ mask.T
        products += centered @ centered.T
        # Min and max are only used to detect constant columns, so skip pairs already known to vary.
        for j in range(n_cols):
            constant = np.flatnonzero(mins[:, j] >= maxs[:, j])
            pair_values = values[constant][:, is_present[j]]
            mins[constant, j] = np.fmin(
                mins[constant, j], np.fmin.reduce(pair_values, axis=1, initial=np.inf)
            )
            maxs[constant, j] = np.fmax(
                maxs[constant, j], np.fmax.reduce(pair_values, axis=1, initial=-np.inf)
            )
    mean = sums / np.maximum(n, 1)
    stat_matrices = (
        mean + np.nan_to_num(shift)[:, None],
        squares - sums * mean,
        mins,
        maxs,
    )
    a, b = np.triu_indices(n_cols, 1)
    moments = {
        "a": a,
        "b": b,
        "n": n[a, b].astype(np.int64),
        "products": (products - sums * mean.T)[a, b],
    }
    for side, indices in {"a": (a, b), "b": (b, a)}.items():
        moments |= {
            f"{stat}_{side}": matrix[indices]
            for stat, matrix in zip(_COLUMN_STATS, stat_matrices)
        }
    yield pa.RecordBatch.from_pydict(moments)


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Return the correlation of each numeric column pair, or null if either is constant where both are present."""
    columns = sorted(numeric_columns(df.schema))
    n_cols, n = len(columns), F.col("n")
    moments_df = df.select(*columns).mapInArrow(
        lambda batches: _compute_partition_moments(batches, n_cols), _MOMENTS_SCHEMA
    )
    window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    norm_a, norm_b = (
        F.sqrt(F.sum(F.col(f"squares_{s}") + n * F.col(f"gap_{s}") ** 2)) for s in "ab"
    )
    varies_a, varies_b = (F.min(f"low_{s}") < F.max(f"high_{s}") for s in "ab")
    raw_corr = F.try_divide(
        F.sum(F.col("products") + n * F.col("gap_a") * F.col("gap_b")), norm_a * norm_b
    )
    clipped_corr = F.when(F.abs(raw_corr) > 1, F.signum(raw_corr)).otherwise(raw_corr)
    correlations_df = (
        moments_df.filter(n > 0)
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n_pairs"),
            F.when(varies_a & varies_b & ~F.isnan(raw_corr), clipped_corr).alias(
                "correlation"
            ),
        )
    )
    b_index = F.explode(F.sequence(F.col("id") + 1, F.lit(n_cols - 1)))
    pairs_df = df.sparkSession.range(n_cols - 1, numPartitions=1).select(
        F.col("id").alias("a"), b_index.alias("b")
    )
    column_names = F.lit(columns).cast("array<string>")
    return pairs_df.join(correlations_df, ["a", "b"], "left").select(
        column_names[F.col("a")].alias("column_a"),
        column_names[F.col("b")].alias("column_b"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        "correlation",
    )


def top_correlated_pairs(correlations_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pairs by absolute correlation, excluding undefined and perfect correlations."""
    pairs_df = correlations_df.select(
        "column_a", "column_b", F.abs("correlation").alias("abs_correlation")
    )
    pairs_df = pairs_df.filter(
        F.col("abs_correlation") < 1 - PERFECT_CORRELATION_TOLERANCE
    )
    ranked_df = top_overall(
        pairs_df, [F.desc("abs_correlation"), "column_a", "column_b"], k, "pair_rank"
    )
    return ranked_df.select("pair_rank", *pairs_df.columns)
