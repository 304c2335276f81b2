"""Shared DataFrame utilities for the corpus operators: row keys, skew-tolerant joins and text batching."""

import string
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sentinel for a null ``doc_id``, so that nulls sort last.
MAX_ID = 2**63 - 1
ROW_KEY = ["doc_key", "text_key"]
SLICE_BYTES = 1 << 20
FILTER_BITS_PER_KEY, MAX_FILTER_BITS = 32, 1 << 28

Columns = Mapping[str, np.ndarray | pa.Array]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_key() -> Column:
    """Return ``doc_id`` with nulls replaced by :data:`MAX_ID`."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))


def row_key() -> dict[str, Column]:
    """Return a composite key of id and text hash that identifies documents even with null or duplicate ids."""
    return {"doc_key": doc_key(), "text_key": F.xxhash64(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its name, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_per_key(
    df: DataFrame, per_key_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key values onto ``df`` with a null-safe sort-merge join.

    Both sides grow with the corpus, so neither is ever broadcast. Each side gets its own shuffle,
    which lets adaptive query execution split a skewed key across many tasks.
    """
    right_keys = {name: f"_their_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(right_name))
        for name, right_name in right_keys.items()
    ]
    return df.join(
        per_key_df.withColumnsRenamed(right_keys).hint("merge"), conditions, how
    ).drop(*right_keys.values())


def annotate(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add columns to a wide DataFrame with a left join that shuffles it once and does not sort it.

    ``lookup_df`` is narrow and has at most one row per join key. ``build_columns`` receives that row as a struct
    (null if unmatched), so the column names of ``lookup_df`` cannot collide with those of ``df``.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    # Compute the key before the shuffle, so text needed only for the key is not shuffled.
    keyed = df.withColumn(key_col, F.struct(*alias_columns(join_keys)))
    lookup_structs = lookup_df.select(F.struct("*").alias(match_col)).hint(
        "shuffle_hash"
    )
    conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(match_col)[name]) for name in join_keys
    ]
    return (
        keyed.join(lookup_structs, conditions, "left")
        .withColumns(dict(build_columns(F.col(match_col))))
        .drop(key_col, match_col)
    )


def build_membership_filter(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate on the columns named in ``keys``, with few false positives and no false negatives.

    Applied before a join, it avoids shuffling most wide rows. The bitmap is capped at 32 MB, so the false
    positive rate rises beyond tens of millions of keys, but the join still determines the exact result.
    """
    bitmap = np.zeros(
        min(FILTER_BITS_PER_KEY * keys.count(), MAX_FILTER_BITS) // 64 + 1, np.int64
    )
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * len(bitmap)))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    word_indices, words = (
        keys.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(mask)).toArrow().columns
    )
    bitmap[word_indices.to_numpy()] = words.to_numpy()
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        word_index, bit_offset = np.divmod(bit_indices.to_numpy(), 64)
        return pa.array((broadcast_bitmap.value[word_index] >> bit_offset) & 1 == 1)

    # Mark as nondeterministic so the optimizer does not copy the predicate to the other side of the join.
    return F.arrow_udf(is_set, "boolean").asNondeterministic()(bit_index)


def text_slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``max_bytes`` of ``text``, to bound memory usage."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a vectorized function to slices of a DataFrame with a ``text`` column; its output must match ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(dict(batch_fn(chunk)), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def passthrough_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return all columns of a batch except ``text``."""
    return {name: batch[name] for name in batch.schema.names if name != "text"}
