"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

Training makes one pass over the corpus, split into a few rounds. In each round, shards run gradient
descent in parallel from the same initial weights, and their deltas are averaged by tree aggregation
(McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010).
Weights are transferred as float16; tasks compute in float32. An additional pass trains the sharded
weights, which are too large to broadcast (:mod:`holdfast.llm.model_parts`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.maxent import (
    N_OWN_SLOTS,
    N_SHARED_SLOTS,
    N_SLOTS,
    PSEUDO_COUNT,
    WIDTH,
    MaxEnt,
    choose_hash_bits,
    allocate_aligned_rows,
    to_float16,
    compress_array,
    assign_slots,
    tokenize_texts,
    decompress_array,
    to_float32,
    zero_weights,
)
from holdfast.llm.model_parts import fit_parts, compute_part_sums, count_rounds
from holdfast.llm.tables import (
    Columns,
    doc_key,
    join_per_key,
    map_texts,
    text_slices,
    text_or_empty,
)
from holdfast.llm.token_bundles import (
    BUNDLE_BYTES,
    BUNDLE_SCHEMA,
    build_bundle,
    deduplicate_texts,
    text_digest,
)
from holdfast.operators.parallel import spread
from holdfast.sources.workspace import cleanup_shuffle_files, compact_and_cleanup

MIN_HASH_BITS = 14
REFINEMENT_TOKENS = 400_000
FAN_IN = 256
N_BLOCKS = 256
COUNTING_BYTES = 16 << 20

_CHANGES = "shard int, block int, uses binary, change binary"
_SCORING_BUNDLES = (
    f"{BUNDLE_SCHEMA}, digests array<binary>, lengths array<long>, sums binary"
)
_TEXT_SCORES = (
    "digest binary, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class Training:
    """Model size and training configuration.

    Each feature has ``2 ** hash_bits`` weight rows for classes and as many for slots. The default scales with the
    token count. Rows beyond ``max_broadcast_bits`` (64 MB at 17) are sharded. Each round uses at least
    ``min_shards`` shards, adding more to keep each at about ``shard_tokens`` tokens. Words with a relative
    frequency above ``1 / max_common_words`` are collected to the driver and may get a dedicated slot, so fewer
    than ``max_common_words`` are collected.

    The sharded weights are several times the size of the corpus. If ``store_parts`` is false, they are never written
    to disk: on every scoring run, each part is trained in the task that applies it. The scores are identical.
    """

    hash_bits: int | None = None
    rounds: int = 2
    min_shards: int = 6
    shard_tokens: int = 4_000_000
    max_common_words: int = 2_000_000
    max_broadcast_bits: int = 17
    store_parts: bool = True


class LanguageModel(NamedTuple):
    """A fitted model: broadcast and sharded weights, common and rare word counts, and corpus totals.

    ``parts`` holds the sharded weights or, if those are not stored, the training texts needed to recompute them.
    """

    maxent: MaxEnt
    n_refinements: int
    parts: DataFrame
    common_words: np.ndarray
    common_counts: np.ndarray
    rare_counts: DataFrame
    n_tokens: int
    n_words: int

    @property
    def smoothed_total(self) -> float:
        """The denominator that converts a smoothed count to a unigram probability."""
        return self.n_tokens + PSEUDO_COUNT * (self.n_words + 1)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                ["word", "n"],
                np.unique(tokenize_texts(batch["text"])[0], return_counts=True),
            )
        )

    counts = map_texts(
        spread(texts.select("text")), count_batch, "word long, n long", COUNTING_BYTES
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _serialize_initial_state(model: MaxEnt, prior_uses: np.ndarray) -> tuple:
    blocks = [compress_array(block) for block in np.split(model.weights, N_BLOCKS)]
    return model.own_words, model.slot_counts, blocks, compress_array(prior_uses)


def _train_shard(
    batches: Iterator[pa.RecordBatch], start: tuple
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield its weight deltas.

    Weights are decompressed and diffed block by block, so a task holds only one full copy in memory.
    """
    shard = pa.Table.from_batches(batches).sort_by("ticket").combine_chunks()
    pa.default_memory_pool().release_unused()
    own_words, slot_counts, blocks, prior_uses = start
    prior_uses = decompress_array(prior_uses, "f8")
    local_model = MaxEnt(own_words, slot_counts, allocate_aligned_rows(len(prior_uses)))
    uses = prior_uses.copy()
    block_states = list(
        zip(blocks, local_model.weights.reshape(N_BLOCKS, -1), np.split(uses, N_BLOCKS))
    )
    for initial_weights, weights, _ in block_states:
        weights[:] = to_float32(decompress_array(initial_weights, "f2"))
    for batch in shard.to_batches():
        for batch_slice in text_slices(batch):
            local_model.descend(*tokenize_texts(batch_slice["text"]), uses)
    np.rint(np.subtract(uses, prior_uses, out=uses), out=uses)
    for block_id, (initial_weights, weights, block_uses) in enumerate(block_states):
        delta = weights - to_float32(decompress_array(initial_weights, "f2"))
        yield from _build_delta_row(
            shard["shard"][0].as_py(), block_id, block_uses, delta
        ).to_batches()


def _compute_shard_deltas(
    texts: DataFrame, broadcast_state: Broadcast, n_shards: int
) -> DataFrame:
    """Train a copy of the model on each ``shard`` and return one delta row per shard and weight block."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _train_shard(batches, broadcast_state.value)

    return (
        texts.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train, _CHANGES)
    )


def _build_delta_row(
    shard: int, block: int, uses: np.ndarray, change: np.ndarray
) -> pa.Table:
    key_columns = {
        "shard": pa.array([shard], pa.int32()),
        "block": pa.array([block], pa.int32()),
    }
    return pa.table(
        key_columns
        | {
            "uses": [compress_array(uses.astype("f4"))],
            "change": [compress_array(to_float16(change))],
        }
    )


def _stack_deltas(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    uses = np.array(
        [decompress_array(data, "f4") for data in changes["uses"].to_pylist()]
    )
    return uses, np.array(
        [decompress_array(data, "f2") for data in changes["change"].to_pylist()]
    ).reshape(*uses.shape, WIDTH)


def _average_deltas(changes: pa.Table) -> pa.Table:
    """Average one block's deltas across a group of shards, weighting each row by the shard's usage count."""
    uses, deltas = _stack_deltas(changes.sort_by("shard"))
    mean_delta = np.einsum(
        "sr,srw->rw", uses / np.maximum(uses.sum(axis=0), 1), to_float32(deltas)
    )
    return _build_delta_row(
        changes["parent"][0].as_py(),
        changes["block"][0].as_py(),
        uses.sum(axis=0),
        mean_delta,
    )


def _apply_deltas(
    changes: pa.Table, weights: np.ndarray, prior_uses: np.ndarray, n_shards: int
) -> None:
    for block_id, uses, delta in zip(
        changes["block"].to_pylist(), changes["uses"], changes["change"]
    ):
        weights.reshape(N_BLOCKS, -1)[block_id] += decompress_array(delta.as_py(), "f2")
        prior_uses.reshape(N_BLOCKS, -1)[block_id] += (
            decompress_array(uses.as_py(), "f4") / n_shards
        )


def _train(
    texts: DataFrame, model: MaxEnt, n_tokens: int, training: Training
) -> MaxEnt:
    n_shards = max(
        training.min_shards,
        math.ceil(n_tokens / (training.rounds * training.shard_tokens)),
    )
    bucket = F.pmod("ticket", F.lit(training.rounds * n_shards)).cast("int")
    texts = texts.withColumn("ticket", F.xxhash64("doc_key", "text"))
    prior_uses = np.zeros(len(model.weights))
    for round_no in range(training.rounds):
        round_texts = texts.filter(F.floor(bucket / n_shards) == round_no).select(
            (bucket % n_shards).alias("shard"), "ticket", "text"
        )
        broadcast_state = texts.sparkSession.sparkContext.broadcast(
            _serialize_initial_state(model, prior_uses)
        )
        deltas = _compute_shard_deltas(round_texts, broadcast_state, n_shards)
        n_groups = n_shards
        while n_groups > 1:
            deltas = deltas.withColumn("parent", F.floor(F.col("shard") / FAN_IN))
            deltas = deltas.groupBy("parent", "block").applyInArrow(
                _average_deltas, _CHANGES
            )
            n_groups = -(-n_groups // FAN_IN)
        _apply_deltas(deltas.toArrow(), model.weights, prior_uses, n_shards)
        cleanup_shuffle_files(deltas)
        broadcast_state.destroy(blocking=True)
    return model


def _choose_model_size(n_tokens: int, training: Training) -> tuple[int, int]:
    """Return the hash bits for the broadcast weights and the number of sharded refinements."""
    if training.hash_bits is not None:
        return training.hash_bits, 0
    target_bits = max(choose_hash_bits(n_tokens), MIN_HASH_BITS)
    if target_bits <= training.max_broadcast_bits:
        return target_bits, 0
    return training.max_broadcast_bits, math.ceil(n_tokens / REFINEMENT_TOKENS)


def fit_language_model(
    docs: DataFrame, training: Training = Training()
) -> LanguageModel:
    """Compute corpus word counts and train the model on all tokens.

    Tokens are words with A to Z lowercased, plus one end-of-text token per text. A null or empty text has only
    that token. Duplicate rows are counted each time. The model does not depend on the input partitioning.
    """
    texts = docs.select(doc_key().alias("doc_key"), text_or_empty().alias("text"))
    word_counts = compact_and_cleanup(_count_words(texts))
    slot = N_OWN_SLOTS + F.pmod("word", F.lit(N_SHARED_SLOTS))
    slot_counts = np.full(N_SLOTS, PSEUDO_COUNT)
    n_tokens = 0
    n_words = 0
    for slot_id, n_slot_tokens, n_slot_words in (
        word_counts.groupBy(slot).agg(F.sum("n"), F.count("*")).collect()
    ):
        slot_counts[slot_id] += n_slot_tokens + PSEUDO_COUNT * n_slot_words
        n_tokens = n_tokens + n_slot_tokens
        n_words = n_words + n_slot_words

    is_common = F.col("n") > n_tokens / training.max_common_words
    words, counts = (
        column.to_numpy()
        for column in word_counts.filter(is_common).toArrow().sort_by("word").columns
    )
    top_indices = np.argsort(-counts, kind="stable")[:N_OWN_SLOTS]
    np.subtract.at(
        slot_counts,
        N_OWN_SLOTS + words[top_indices] % N_SHARED_SLOTS,
        counts[top_indices] + PSEUDO_COUNT,
    )
    slot_counts[: len(top_indices)] = counts[top_indices] + PSEUDO_COUNT

    hash_bits, n_refinements = _choose_model_size(n_tokens, training)
    maxent = _train(
        texts,
        MaxEnt(words[top_indices], slot_counts, zero_weights(hash_bits)),
        n_tokens,
        training,
    )
    parts = (
        fit_parts(texts, maxent, n_refinements)
        if training.store_parts
        else texts.select("text")
    )
    return LanguageModel(
        maxent,
        n_refinements,
        parts,
        words,
        counts,
        word_counts.filter(~is_common),
        n_tokens,
        n_words,
    )


def _build_scoring_bundles(
    texts: DataFrame, model: LanguageModel, broadcast_model: Broadcast
) -> DataFrame:
    """Build bundles with per-text ``digests``, ``lengths`` and the partial ``sums`` that need no sharded weights."""
    own_words = model.maxent.own_words
    n_refinements = model.n_refinements
    total = model.smoothed_total
    slot_log_probs = np.log10(model.maxent.slot_counts / total)
    n_rounds = count_rounds(n_refinements)
    own_slot_log_probs = np.where(np.arange(N_SLOTS) < N_OWN_SLOTS, slot_log_probs, 0)

    def bundle_batch(batch: pa.RecordBatch) -> Columns:
        tokens, bounds = tokenize_texts(batch["text"])
        slots = assign_slots(tokens, own_words)
        if n_refinements:
            log_ratios = -slot_log_probs.take(slots)
        else:
            log_ratios = broadcast_model.value.log10_chance_per_count(
                tokens, bounds
            ) + math.log10(total)
        sums = [
            np.add.reduceat(values, bounds[:-1])
            for values in (log_ratios, own_slot_log_probs.take(slots))
        ]
        return build_bundle(
            batch, tokens, bounds, own_words, n_refinements, n_rounds
        ) | {
            "digests": [batch["digest"].to_pylist()],
            "lengths": [np.diff(bounds)],
            "sums": [np.column_stack([*sums, np.zeros(len(batch))]).tobytes()],
        }

    return map_texts(texts, bundle_batch, _SCORING_BUNDLES, BUNDLE_BYTES)


def _aggregate_text_scores(turns: pa.Table) -> pa.Table:
    """Add each round's partial sums to a bundle's base sums and return one row of scores per text."""
    base_row, *round_rows = turns.sort_by("turn").to_pylist()
    totals = np.frombuffer(base_row["sums"]).copy()
    for sums in (np.frombuffer(row["sums"]) for row in round_rows):
        totals[: len(sums)] += sums
    (log_ratios, unigram_scores, n_unknown), n_tokens = totals.reshape(
        len(base_row["digests"]), -1
    ).T, np.array(base_row["lengths"])
    columns = {
        "digest": base_row["digests"],
        "n_tokens": n_tokens,
        "n_known": n_tokens - n_unknown.astype(np.int64),
    }
    return pa.table(
        columns
        | {"unigram_score": unigram_scores, "score": unigram_scores + log_ratios}
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each row's full text.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``unigram_score`` (using only word counts
    smoothed by :data:`PSEUDO_COUNT`), the model's ``score`` and its ``perplexity``. An out-of-vocabulary word
    gets only the pseudo-count. A null or empty text is scored as a single end-of-text token. Duplicate rows
    and ids each produce an output row, and extra columns are ignored. A model fitted on empty input has an
    empty vocabulary but can still score texts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.maxent)
    parts, training_texts = (
        (model.parts, docs.limit(0))
        if "weights" in model.parts.columns
        else (None, model.parts)
    )
    bundles = compact_and_cleanup(
        _build_scoring_bundles(
            deduplicate_texts(docs, training_texts), model, broadcast_model
        )
    )
    sums = bundles.select(
        "bundle", F.lit(-1).alias("turn"), "sums", "digests", "lengths"
    )
    for round_no in range(count_rounds(model.n_refinements)):
        round_sums = compute_part_sums(
            bundles,
            broadcast_model,
            model.n_refinements,
            parts,
            model.smoothed_total,
            round_no,
        )
        sums = sums.unionByName(round_sums, allowMissingColumns=True)
    scores = sums.groupBy("bundle").applyInArrow(_aggregate_text_scores, _TEXT_SCORES)
    scored_docs = join_per_key(
        docs.select(F.col("doc_id").cast("long"), text_digest()),
        scores,
        ["digest"],
        "left",
    )
    return scored_docs.drop("digest").withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
