"""Sequence packing: pack documents into training windows that each match the target source mixture.

Each source is a token queue, and deficit round-robin interleaves the queues into one stream that is
split into windows. A document's position is derived from its queue offset, computed as a distributed
running total, so a dominant source is spread across all tasks and causes no skew.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.llm.round_robin import RoundRobinScheduler
from holdfast.llm.tables import passthrough_columns, text_slices, text_or_empty
from holdfast.llm.tokens import Encoder, choose_id_dtype, read_vocabulary
from holdfast.llm.words import counts_to_bounds
from holdfast.operators.ordering import running_totals
from holdfast.operators.parallel import spread
from holdfast.sources.tables import create_small_df
from holdfast.sources.workspace import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
MIN_TURN_TOKENS = 16
PLACEMENT_BATCH_ROWS = 1_000

_TOKENIZED_SCHEMA = (
    "doc_id long, source string, repeat long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def _to_binary_array(token_ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * token_ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(token_ids)]
    )


def _tokenize_documents(
    docs: DataFrame, vocabulary: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Materialize each row's token ids with a unique ``row_id``. ``repeat`` distinguishes rows sharing a ``doc_id``."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in (chunk for batch in batches for chunk in text_slices(batch)):
            if encoder is None:
                encoder = Encoder(broadcast_vocabulary.value, id_dtype)
            token_ids = [
                encoder.encode(text) + encoder.pack([end_id])
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            doc_ids = chunk["doc_id"].fill_null(0).to_pandas()
            occurrence = doc_ids.groupby(doc_ids).cumcount()
            n_tokens = [len(encoded) // id_dtype.itemsize for encoded in token_ids]
            token_columns = {
                "repeat": occurrence,
                "doc_tokens": n_tokens,
                "ids": token_ids,
            }
            yield pa.RecordBatch.from_pydict(passthrough_columns(chunk) | token_columns)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        text_or_empty().alias("text"),
    )
    tokenized = spread(texts).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    return materialize(tokenized.withColumn("row_id", F.monotonically_increasing_id()))


def _assign_queues(tokenized: DataFrame, sources: list[str | None]) -> DataFrame:
    """Add ``queue``, the 1-based index of each row's source in ``sources``, or 0 for unlisted sources."""
    queues = create_small_df(
        tokenized.sparkSession,
        list(enumerate(sources, 1)),
        "queue int, queued_source string",
    )
    join_condition = F.col("source").eqNullSafe(F.col("queued_source"))
    return tokenized.join(F.broadcast(queues), join_condition, "left").fillna(
        0, "queue"
    )


def _count_source_tokens(tokenized: DataFrame) -> dict[str | None, int]:
    """Return the token count per source, in descending order."""
    token_counts = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    return dict(token_counts.orderBy(F.desc("size"), "source").collect())


def _compute_target_shares(
    queue_sizes: np.ndarray, weights: Mapping[str | None, float] | None
) -> np.ndarray:
    """Return each queue's relative share of a window by token count; weighted queues split theirs by ``weights``."""
    shares = np.maximum(queue_sizes, 1.0)
    if weights:
        weight_values = np.array(list(weights.values()), dtype=float)
        weighted_queues = slice(1, len(weight_values) + 1)
        shares[weighted_queues] = (
            shares[weighted_queues].sum() * weight_values / weight_values.sum()
        )
    return shares


def _split_into_pieces(
    batch: pa.RecordBatch, scheduler: RoundRobinScheduler, id_dtype: np.dtype
) -> pa.RecordBatch:
    pieces = scheduler.place(
        *[
            batch[name].to_numpy()
            for name in ("queue", "doc_tokens_before", "doc_tokens")
        ]
    )
    token_ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype).astype(
        "<u4"
    )
    sequence_ids, offsets = np.divmod(pieces.positions, scheduler.window)
    return pa.RecordBatch.from_pydict(
        {
            name: batch[name].take(pieces.rows)
            for name in ("doc_id", "source", "doc_tokens")
        }
        | {
            "start": pieces.starts,
            "length": pieces.lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        | {"ids": _to_binary_array(token_ids, counts_to_bounds(pieces.lengths))}
    )


def pack_documents(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    min_turn: int = MIN_TURN_TOKENS,
    max_queues: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split documents into pieces and assign each a position in a sequence of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` and
    ``length`` in its document, its ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian
    uint32 values. Every token is packed exactly once, and only the last sequence can be incomplete.

    By default each window contains the sources in proportion to their token counts, so the mixture is constant
    across sequences. Each source has its own queue unless ``max_queues`` is set, in which case the smallest sources
    beyond the limit share one. Sources listed in ``weights`` (which must be positive) get those proportions until
    one is exhausted. A larger ``min_turn`` gives longer pieces and meets the proportions over several windows instead.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. Duplicate rows are
    packed once per occurrence, null is a valid source and id, and extra columns are ignored. If ids are
    unique, the result depends on ``seed`` but not on the input's partitioning or row order.
    """
    if (
        window < 1
        or min_turn < 1
        or any(weight <= 0 for weight in (weights or {}).values())
    ):
        raise ValueError("The window, the least turn and all weights must be positive")
    vocabulary = read_vocabulary(tokenizer_path)
    id_dtype = choose_id_dtype(vocabulary, end_id)
    tokenized = _tokenize_documents(docs, vocabulary, end_id, id_dtype)

    token_counts, weights = _count_source_tokens(tokenized), weights or {}
    n_queues = None if max_queues is None else max(max_queues, len(weights))
    sources = list(dict.fromkeys([*weights, *token_counts]))[:n_queues]
    sort_key = KeyedRandom("doc_id", "repeat", seed=seed).ticket("queue order")
    queued = _assign_queues(tokenized, sources).select(
        "row_id", "doc_tokens", "queue", sort_key.alias("ticket")
    )
    source_sizes = [token_counts.get(source, 0) for source in sources]
    queue_sizes = np.array(
        [sum(token_counts.values()) - sum(source_sizes), *source_sizes]
    )
    scheduler = RoundRobinScheduler(
        queue_sizes, _compute_target_shares(queue_sizes, weights), window, min_turn
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PLACEMENT_BATCH_ROWS):
                yield _split_into_pieces(
                    batch.slice(start, PLACEMENT_BATCH_ROWS), scheduler, id_dtype
                )

    offsets = running_totals(queued, ["queue"], ["ticket", "row_id"], ["doc_tokens"])
    offsets = offsets.select("row_id", "queue", "doc_tokens_before").hint(
        "shuffle_hash"
    )
    return (
        tokenized.drop("repeat")
        .join(offsets, "row_id")
        .mapInArrow(split_documents, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, the ``piece_offsets`` at which attention should be reset, and
    ``ids``. A short sequence is padded to ``window`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(token_ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little")))
    piece_offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", piece_offsets, padded.alias("ids")
    )
