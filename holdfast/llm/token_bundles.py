"""Pack tokenized texts into bundles and route their tokens to the language model's partitions.

A bundle is one row holding a few megabytes of distinct texts. Words are dictionary-encoded, so it is smaller than the
raw texts, and routing from it repeatedly is much cheaper than tokenizing and hashing them on every pass.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import maxent
from holdfast.llm.maxent import (
    CACHED_TOKENS,
    N_OWN_SLOTS,
    N_SLOTS,
    block_slices,
    compress_array,
    take_rows,
    decompress_array,
)
from holdfast.llm.tables import Columns, text_or_empty
from holdfast.llm.words import combine, differs_from_previous

BUNDLE_BYTES = 4 << 20
# Sentinel ``owner`` for tokens of training-only texts, which are not scored.
NO_OWNER = -1

# ``copies`` is a token's training weight (its text's training row count); ``owner`` is that text's index in the bundle.
TOKEN_DTYPE = np.dtype(
    [
        ("word", "i8"),
        ("earlier", "u4", maxent.CONTEXT_LENGTH),
        ("owner", "i4"),
        ("copies", "u4"),
    ]
)
_TEXT_DTYPE = np.dtype(
    [("start", "i4"), ("length", "i4"), ("owner", "i4"), ("copies", "u4")]
)
BUNDLE_SCHEMA = "bundle binary, texts binary, words binary, slots binary, places binary, turns binary"
ROUTED_TOKEN_SCHEMA = "bundle binary, part int, items binary"


def text_digest() -> Column:
    """Return the SHA-256 digest that identifies a text after bundling."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def deduplicate_texts(scored_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Return each distinct ``text`` of both inputs with its ``digest``, ``is_scored`` flag and training ``copies``."""

    def tag_texts(docs: DataFrame, is_scored: bool) -> DataFrame:
        return docs.select(
            text_digest(),
            text_or_empty().alias("text"),
            F.lit(is_scored).alias("is_scored"),
        )

    usage_aggs = F.bool_or("is_scored").alias("is_scored"), F.count_if(
        ~F.col("is_scored")
    ).alias("copies")
    combined_df = tag_texts(scored_df, True).union(tag_texts(training_df, False))
    return combined_df.groupBy("digest").agg(F.first("text").alias("text"), *usage_aggs)


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which NumPy runs several times faster for a scalar divisor."""
    return values - values // divisor * divisor


def _assign_refinements(context_hashes: np.ndarray, n_refinements: int) -> np.ndarray:
    """Return each token's refinement partition id. Ids start at :data:`N_SLOTS` because trees use their slot number."""
    part_ids = np.empty(
        context_hashes.shape[1], np.min_scalar_type(N_SLOTS + n_refinements)
    )
    for block in block_slices(len(part_ids), CACHED_TOKENS):
        part_ids[block] = N_SLOTS + _fast_mod(
            combine(context_hashes[0, block], context_hashes[1, block]), n_refinements
        )
    return part_ids


def build_bundle(
    batch: pa.RecordBatch,
    tokens: np.ndarray,
    bounds: np.ndarray,
    own_slot_words: np.ndarray,
    n_refinements: int,
    n_passes: int,
) -> Columns:
    """Build one :data:`BUNDLE_SCHEMA` row from a batch of :func:`deduplicate_texts` output and its tokens."""
    texts = np.empty(len(batch), _TEXT_DTYPE)
    pass_ids = np.empty(0)
    texts["start"], texts["length"], texts["copies"] = (
        bounds[:-1],
        np.diff(bounds),
        batch["copies"].to_numpy(),
    )
    texts["owner"] = np.where(batch["is_scored"], np.arange(len(batch)), NO_OWNER)
    encoded = pa.array(tokens).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    word_indices = encoded.indices.to_numpy()
    if n_refinements:
        context_hashes = maxent.preceding_hashes(
            take_rows(maxent.short_hashes(words), word_indices), bounds
        )
        pass_ids = _fast_mod(
            _assign_refinements(context_hashes, n_refinements), n_passes
        )
    return {
        "bundle": [hashlib.sha256(b"".join(batch["digest"].to_pylist())).digest()[:16]],
        "texts": [texts.tobytes()],
        "words": [words.tobytes()],
        "slots": [maxent.assign_slots(words, own_slot_words).astype("u2").tobytes()],
        "places": [compress_array(word_indices)],
        "turns": [compress_array(pass_ids.astype("u1"))],
    }


def records_to_binary(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one Arrow binary value per range of records, without copying the records."""
    buffers = [
        None,
        pa.py_buffer(bounds * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _group_by_part(
    bundle_id: bytes, records: np.ndarray, part_ids: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        part_ids.astype(np.min_scalar_type(part_ids.max())), kind="stable"
    )
    starts = np.flatnonzero(differs_from_previous(take_rows(part_ids, order)))
    items = records_to_binary(take_rows(records, order), np.append(starts, len(order)))
    return pa.record_batch(
        {
            "bundle": pa.repeat(bundle_id, len(starts)),
            "part": part_ids[order[starts]].astype("i4"),
            "items": items,
        }
    )


def _route_bundle(
    bundle: dict[str, bytes], n_refinements: int, pass_id: int, n_passes: int
) -> Iterator[pa.RecordBatch]:
    texts = np.frombuffer(bundle["texts"], _TEXT_DTYPE)
    words = np.frombuffer(bundle["words"], "i8")
    slots = np.frombuffer(bundle["slots"], "u2")
    word_indices = decompress_array(bundle["places"], "i4")
    hashes = maxent.short_hashes(words)
    bounds = np.append(texts["start"], len(word_indices))

    def build_records(positions: np.ndarray) -> np.ndarray:
        records = np.empty(len(positions), TOKEN_DTYPE)
        tokens_per_text = np.diff(positions.searchsorted(bounds))
        owners, copies, starts = (
            texts[name].repeat(tokens_per_text) for name in ("owner", "copies", "start")
        )
        for block in block_slices(len(positions), CACHED_TOKENS):
            chunk = records[block]
            chunk_positions = positions[block]
            chunk["word"], chunk["owner"], chunk["copies"] = (
                take_rows(words, take_rows(word_indices, chunk_positions)),
                owners[block],
                copies[block],
            )
            for lag, context_hashes in enumerate(chunk["earlier"].T, 1):
                context_hashes[:] = take_rows(
                    hashes, take_rows(word_indices, chunk_positions - lag)
                )
        near_start = np.flatnonzero(positions < starts + maxent.CONTEXT_LENGTH)
        for lag, context_hashes in enumerate(records["earlier"].T, 1):
            context_hashes[
                near_start[positions[near_start] - lag < starts[near_start]]
            ] = maxent.BEGIN
        return records

    positions = np.flatnonzero(
        take_rows(
            (slots >= N_OWN_SLOTS) & (_fast_mod(slots, n_passes) == pass_id),
            word_indices,
        )
    )
    if len(positions):
        yield _group_by_part(
            bundle["bundle"],
            build_records(positions),
            take_rows(slots, take_rows(word_indices, positions)),
        )
    positions = np.flatnonzero(decompress_array(bundle["turns"], "u1") == pass_id)
    if len(positions):
        records = build_records(positions)
        yield _group_by_part(
            bundle["bundle"],
            records,
            _assign_refinements(records["earlier"].T, n_refinements),
        )


def route_tokens(
    bundles: DataFrame, n_refinements: int, pass_id: int = 0, n_passes: int = 1
) -> DataFrame:
    """Route token records to this pass's model partitions, as one row of ``items`` per ``bundle`` and ``part``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _route_bundle(
                    batch.slice(row, 1).to_pylist()[0], n_refinements, pass_id, n_passes
                )

    return bundles.select(
        "bundle", "texts", "words", "slots", "places", "turns"
    ).mapInArrow(route_batches, ROUTED_TOKEN_SCHEMA)
