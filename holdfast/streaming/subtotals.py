"""Partition-level pre-aggregation of micro-batches before they are written or shuffled.

A streaming ``groupBy`` can append to a file sink only after a watermark has finalized a group, and these
jobs never finalize one. Instead they append partial aggregates, a few rows per task and micro-batch, and
merge them when the table is refreshed. Refresh cost therefore scales with the new rows rather than the
full history, and no single task has to process all rows of a month or employee.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

MAX_PENDING_ROWS = 20_000


def _reduce_partitions(
    df: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``reduce_fn`` incrementally to each partition, flushing when the result exceeds ``MAX_PENDING_ROWS``."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            reduced = (
                reduce_fn(pa.Table.from_batches([*pending, batch]))
                .select(batch.schema.names)
                .cast(batch.schema)
            )
            pending = reduced.to_batches()
            if reduced.num_rows > MAX_PENDING_ROWS:
                yield from pending
                pending = []
        yield from pending

    return df.mapInArrow(
        reduce_batches,
        StructType([StructField(field.name, field.dataType) for field in df.schema]),
    )


def _aggregate(table: pa.Table, key_cols: Sequence[str], agg_func: str) -> pa.Table:
    value_cols = [name for name in table.column_names if name not in key_cols]
    grouped = table.group_by(list(key_cols), use_threads=False).aggregate(
        [(name, agg_func) for name in value_cols]
    )
    return grouped.rename_columns({f"{name}_{agg_func}": name for name in value_cols})


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by ID, assuming that rows with the same ID are identical.

    Streaming deduplication shuffles every row by its ID. Deduplicating within each partition
    first prevents skew when a single row is redelivered many times.
    """

    def deduplicate_batch(table: pa.Table) -> pa.Table:
        return table.take(np.unique(table[id_col].to_numpy(), return_index=True)[1])

    return _reduce_partitions(stream_df, deduplicate_batch).dropDuplicates([id_col])


def partial_sums(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute partial sums per key within each partition. All non-key columns must be BIGINT or DOUBLE."""
    return _reduce_partitions(df, lambda table: _aggregate(table, key_cols, "sum"))


def partial_latest(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate each partition, preserving the latest row per key. Rows must not contain nulls."""
    sort_keys = [(name, "ascending") for name in order_cols]
    return _reduce_partitions(
        df, lambda table: _aggregate(table.sort_by(sort_keys), key_cols, "last")
    )
