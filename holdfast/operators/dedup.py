"""Deduplicate a DataFrame to one row per key.

These operators use aggregations instead of window functions. Partial aggregation runs before the shuffle,
so even a heavily skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.sources.workspace import compact, is_well_partitioned_parquet

MAX_BROADCAST_KEYS = 2_000_000


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in df.columns if name not in key])
    deduped_df = df.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return deduped_df.select(*key, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` for each key. Null keys are grouped together."""
    return _deduplicate_by_key(df, key, order, F.min_by)


def first_per_mostly_unique_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate like :func:`first_per_key`, optimised for wide tables with mostly unique keys.

    For a large Parquet table, duplicate keys are found by scanning only the key column. If there are few enough to
    broadcast, only their rows are shuffled and sorted; otherwise all are. Shuffled rows pass through ``materialize``.
    """
    if is_well_partitioned_parquet(df):
        dup_keys_df = compact(
            df.groupBy(key)
            .agg((F.count("*") > 1).alias("_repeats"))
            .filter("_repeats")
            .select(key)
        )
        if dup_keys_df.count() <= MAX_BROADCAST_KEYS:
            keyed_df = df.filter(F.col(key).isNotNull())
            null_key_df = df.filter(F.col(key).isNull())
            unique_df, duplicates_df = (
                keyed_df.join(F.broadcast(dup_keys_df), key, how)
                for how in ("left_anti", "left_semi")
            )
            deduped_df = materialize(
                first_per_key(duplicates_df.unionByName(null_key_df), [key], order)
            )
            return unique_df.unionByName(deduped_df).select(*df.columns)
    return materialize(first_per_key(df, [key], order))


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order`` for each key. Null keys are grouped together."""
    return _deduplicate_by_key(df, key, order, F.max_by)


def deduplicate_by_id(
    df: DataFrame, id_col: str, columns: Sequence[str | Column]
) -> DataFrame:
    """Select the ID and ``columns`` and drop duplicates, assuming rows with the same ID are identical.

    Only the selected columns are shuffled.
    """
    return df.select(id_col, *columns).distinct()
