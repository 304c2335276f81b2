"""The sharded parts of the language model, which grow with the corpus.

Each shared slot has a tree of hashed softmaxes with a leaf for each of its words, however rare. When
classes and slots need more weights than can be broadcast, the two-word contexts are partitioned across refinements.
A token uses at most one part of each kind, so tokens are shuffled to the parts. Parts are stored as table rows,
sized by their own token counts, and are never broadcast or collected.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import maxent
from holdfast.llm.maxent import (
    BATCH_TOKENS,
    CACHED_ROWS,
    CACHED_TOKENS,
    CONTEXT_OFFSETS,
    N_SLOTS,
    PSEUDO_COUNT,
    WIDTH,
    SoftmaxBatch,
    TreeLevel,
    MaxEnt,
    block_slices,
    take_rows,
)
from holdfast.llm.tables import Columns, map_texts
from holdfast.llm.token_bundles import (
    BUNDLE_BYTES,
    BUNDLE_SCHEMA,
    ROUTED_TOKEN_SCHEMA,
    NO_OWNER,
    TOKEN_DTYPE,
    records_to_binary,
    build_bundle,
    route_tokens,
    deduplicate_texts,
)
from holdfast.llm.words import (
    STEP,
    counts_to_bounds,
    combine,
    differs_from_previous,
    row_sums,
    mix64,
)
from holdfast.sources.workspace import materialize, compact_and_cleanup

# Tokens with their contexts are many times the size of the texts, so a large model's parts are processed in rounds.
N_TURNS = 6
# A small part still takes MIN_STEPS gradient steps, provided each step gets at least MIN_STEP_TOKENS tokens.
MIN_STEPS, MIN_STEP_TOKENS = 16, 16
# A refinement caches the shared model's logits up to this token count (96 MB); above it, each use recomputes them.
MAX_KEPT_TOKENS = 750_000

SUMS = "bundle binary, turn int, sums binary"
_TREE_GAIN = np.dtype([("owner", "i4"), ("gain", "f4"), ("count", "u4")])
_SLOT_GAIN = np.dtype([("owner", "i4"), ("gain", "f4")])
_PARTS = "part int, words binary, counts binary, weights binary"

# Maps token indices, or a slice of tokens, to the softmax batches for those tokens.
SoftmaxBatchFactory = Callable[[np.ndarray | slice], Iterator[SoftmaxBatch]]


def _deduplicate_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens, ordered independently of the input order, and each input token's index among them."""
    hashes = np.empty(len(tokens), np.uint64)
    index_mask = np.uint64((1 << len(tokens).bit_length()) - 1)
    keys = np.arange(len(tokens), dtype=np.uint64)
    for block in block_slices(len(tokens), CACHED_TOKENS):
        hashes[block] = reduce(
            combine, tokens["earlier"][block].T, tokens["word"][block]
        )
        keys[block] |= hashes[block] & ~index_mask
    # Sorting packed keys is much faster than argsort, and the truncated hashes rarely require a second sort.
    keys.sort()
    order = np.bitwise_and(keys, index_mask, out=keys).view(np.int64)
    hashes = take_rows(hashes, order)
    if (hashes[1:] < hashes[:-1]).any():
        exact_order = np.argsort(hashes, kind="stable")
        order = take_rows(order, exact_order)
        hashes = take_rows(hashes, exact_order)
    is_first = differs_from_previous(hashes)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return take_rows(tokens, order.compress(is_first)), inverse


def _plan_batches(copies: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a token ordering and the training batches as indices into that ordering.

    Token copies are assigned to batches round-robin. Tokens whose first copy falls in the same batch are placed
    next to each other, so that a batch reads contiguous memory instead of scattered locations.
    """
    n_copies = int(copies.sum())
    n_batches = max(
        -(-n_copies // BATCH_TOKENS), min(MIN_STEPS, n_copies // MIN_STEP_TOKENS)
    )
    first_batch = (np.cumsum(copies) - copies) % max(n_batches, 1)
    order = np.argsort(first_batch.astype(np.min_scalar_type(n_batches)), kind="stable")
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    repeated_indices = inverse.repeat(copies)
    return order, [repeated_indices[start::n_batches] for start in range(n_batches)]


def _take_batch(
    batch: np.ndarray | slice, *token_arrays: np.ndarray
) -> list[np.ndarray]:
    if isinstance(batch, slice):
        return [values[..., batch] for values in token_arrays]
    return [values.take(batch, -1, mode="wrap") for values in token_arrays]


class ModelPart(ABC):
    """A shard of the model's weights, trained by a single task on all the tokens that use it."""

    weights: np.ndarray

    @abstractmethod
    def _factors(self, tokens: np.ndarray) -> list[Callable[[], SoftmaxBatchFactory]]:
        """Return a batch factory builder for each group of softmaxes that shares no weights with the others."""

    @abstractmethod
    def _log_gains(self, choices: SoftmaxBatch) -> np.ndarray:
        """Return this part's contribution to the natural log probability of each outcome."""

    def _descend(
        self, batch_factory: SoftmaxBatchFactory, batches: list[np.ndarray]
    ) -> None:
        usage_counts = np.zeros(len(self.weights))
        for batch in batches:
            for softmaxes in batch_factory(batch.copy()):
                softmaxes.step(self.weights, usage_counts)

    def descend(self, tokens: np.ndarray) -> None:
        """Run gradient descent on all tokens, in an order independent of the input order."""
        distinct_tokens, inverse = _deduplicate_tokens(tokens)
        self.learn_and_score(distinct_tokens, np.bincount(inverse), np.arange(0))

    def log10_gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return this part's contribution to the log10 probability of each token."""
        return self.learn_and_score(
            tokens, np.zeros(len(tokens), np.int64), np.arange(len(tokens))
        )

    def learn_and_score(
        self, tokens: np.ndarray, copies: np.ndarray, score_indices: np.ndarray
    ) -> np.ndarray:
        """Train on each token ``copies`` times, then return per-token log10 gains, zero outside ``score_indices``.

        Trained weights are rounded to half precision, so storing them does not change any score.
        """
        (order, batches), is_scored = _plan_batches(copies), np.zeros(len(tokens), bool)
        is_scored[score_indices] = True
        reordered_indices = take_rows(is_scored, order).nonzero()[0]
        log_gains = np.zeros(len(reordered_indices))

        def fit_and_score_factor(batch_factory: SoftmaxBatchFactory) -> None:
            if batches:
                self._descend(batch_factory, batches)
                maxent.round_to_half(self.weights)
            for block in block_slices(len(reordered_indices), CACHED_TOKENS):
                batch = (
                    block
                    if len(reordered_indices) == len(tokens)
                    else reordered_indices[block]
                )
                log_gains[block] += sum(
                    self._log_gains(softmaxes).astype(float)
                    for softmaxes in batch_factory(batch)
                )

        for build_factory in self._factors(take_rows(tokens, order)):
            fit_and_score_factor(build_factory())
        gains = np.zeros(len(tokens))
        gains[take_rows(order, reordered_indices)] = log_gains / np.log(10)
        return gains


class WordTree(ModelPart):
    """A hierarchical softmax over the sorted ``words`` of one slot, plus one out-of-vocabulary word.

    With zero weights, probabilities follow ``counts``. The gain is a word's log-likelihood ratio against that baseline.
    """

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, weights: np.ndarray | None = None
    ) -> None:
        depth = next(depth for depth in count(1) if WIDTH**depth > len(words))
        self.words = words
        self._width = next(width for width in count(2, 2) if width**depth > len(words))
        self.counts = counts
        smoothed = np.append(counts, 0) + PSEUDO_COUNT
        self._leaves = np.argsort(np.argsort(-smoothed, kind="stable"))
        self._bits = maxent.choose_hash_bits(int(counts.sum()))
        node_counts = np.bincount(self._leaves, smoothed, self._width**depth)
        self._levels = []
        for height in range(depth):
            child_counts = np.maximum(node_counts, np.finfo(np.float32).tiny).reshape(
                -1, self._width
            )
            node_counts = child_counts.sum(axis=1)
            multipliers = mix64(
                STEP
                * np.arange(len(node_counts), 2 * len(node_counts), dtype=np.uint64)
            ) | np.uint64(1)
            log_priors = np.log(child_counts / node_counts[:, None]).astype(np.float32)
            self._levels.append(
                TreeLevel(log_priors, multipliers, self._width**height, self._bits)
            )
        shape = len(CONTEXT_OFFSETS) << self._bits, self._width
        self.weights = (
            np.zeros(shape, np.float32)
            if weights is None
            else weights.astype(np.float32).reshape(shape)
        )

    def counts_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the training count of each token's word."""
        return np.append(self.counts, 0)[
            maxent.lookup_word_indices(tokens["word"], self.words)
        ]

    def _factors(self, tokens: np.ndarray) -> list[Callable[[], SoftmaxBatchFactory]]:
        leaves = self._leaves[maxent.lookup_word_indices(tokens["word"], self.words)]
        return [
            partial(self._chooser, maxent.context_hashes(tokens["earlier"].T), leaves)
        ]

    def _chooser(self, contexts: np.ndarray, leaves: np.ndarray) -> SoftmaxBatchFactory:
        """Return a factory for the softmaxes on the path from each token's leaf to the root."""

        def build_softmaxes(batch: np.ndarray | slice) -> Iterator[SoftmaxBatch]:
            inputs = _take_batch(batch, contexts, leaves)
            return (level.choices(*inputs) for level in self._levels)

        return build_softmaxes

    def _log_gains(self, choices: SoftmaxBatch) -> np.ndarray:
        log_priors = take_rows(
            choices.log_priors.ravel(), self._width * choices.nodes + choices.outcomes
        )
        return np.log(choices.chances(self.weights)) - log_priors


class Refinement(ModelPart):
    """Additional class and slot weights that are added to those of ``shared_model``.

    The gain is the full log probability of a token's slot, so the shared model need not be applied again.
    """

    def __init__(self, shared_model: MaxEnt, weights: np.ndarray) -> None:
        self._shared = shared_model
        self.weights = maxent.copy_aligned(weights.reshape(-1, WIDTH))

    def _factors(self, tokens: np.ndarray) -> list[Callable[[], SoftmaxBatchFactory]]:
        inputs = maxent.context_hashes(tokens["earlier"].T), maxent.assign_slots(
            tokens["word"], self._shared.own_words
        )
        levels = zip(
            self._shared.levels(), self._shared._replace(weights=self.weights).levels()
        )
        return [
            partial(self._chooser, shared_level, part_level, *inputs)
            for shared_level, part_level in levels
        ]

    def _shared_logits(self, choices: SoftmaxBatch, out: np.ndarray) -> np.ndarray:
        scratch = maxent.allocate_aligned_rows(CACHED_ROWS)
        for block in block_slices(len(out)):
            choices.logits(self._shared.weights, block, out[block], scratch)
        return out

    def _chooser(
        self,
        shared_level: TreeLevel,
        part_level: TreeLevel,
        contexts: np.ndarray,
        slots: np.ndarray,
    ) -> SoftmaxBatchFactory:
        cached_logits, indices = None, np.arange(len(slots))

        def build_softmaxes(batch: np.ndarray | slice) -> Iterator[SoftmaxBatch]:
            logits, (*inputs, nodes) = cached_logits, _take_batch(
                batch, contexts, slots, indices
            )
            if cached_logits is None:
                logits = self._shared_logits(
                    shared_level.choices(*inputs),
                    maxent.allocate_aligned_rows(len(nodes)),
                )
                nodes = indices[: len(nodes)]
            yield part_level.choices(*inputs)._replace(log_priors=logits, nodes=nodes)

        if len(slots) <= MAX_KEPT_TOKENS:
            cached_logits = maxent.allocate_aligned_rows(len(slots))
            for block in block_slices(len(slots), CACHED_TOKENS):
                self._shared_logits(
                    shared_level.choices(contexts[:, block], slots[block]),
                    cached_logits[block],
                )
        return build_softmaxes

    def _log_gains(self, choices: SoftmaxBatch) -> np.ndarray:
        return np.log(choices.chances(self.weights))


def count_rounds(n_refinements: int) -> int:
    """Return the number of rounds in which a model's parts are applied."""
    return N_TURNS if n_refinements else 1


def _concat_buffers(column: pa.ChunkedArray, record: np.dtype | str) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in column), record)


def _decode_routed_tokens(
    routed: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a part's distinct tokens, their training counts, and each record's distinct-token index and owner."""
    records = _concat_buffers(routed["items"], TOKEN_DTYPE)
    tokens, inverse = _deduplicate_tokens(records)
    return (
        tokens,
        np.bincount(inverse, records["copies"]).astype(np.int64),
        inverse,
        records["owner"].copy(),
    )


def _init_part(
    part_id: int, tokens: np.ndarray, copies: np.ndarray, model_broadcast: Broadcast
) -> ModelPart:
    if part_id >= N_SLOTS:
        return Refinement(
            model_broadcast.value,
            maxent.zero_weights(maxent.choose_hash_bits(int(copies.sum()))),
        )
    encoded = pa.array(tokens["word"]).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    counts = np.bincount(encoded.indices, copies).astype(np.int64)
    order = np.argsort(words)
    vocab_indices = order[counts[order] > 0]
    return WordTree(words[vocab_indices], counts[vocab_indices])


def _load_part(stored_part: pa.Table, model_broadcast: Broadcast) -> ModelPart:
    weights = _concat_buffers(stored_part["weights"], "f2")
    if stored_part["part"][0].as_py() >= N_SLOTS:
        return Refinement(model_broadcast.value, weights)
    return WordTree(
        _concat_buffers(stored_part["words"], "i8"),
        _concat_buffers(stored_part["counts"], "i8"),
        weights,
    )


def fit_parts(texts: DataFrame, model: MaxEnt, n_refinements: int) -> DataFrame:
    """Train every ``part`` that has tokens.

    Returns one row per part with its ``weights`` and, for a tree, its ``words`` and ``counts``.
    """
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        model if n_refinements else None
    )
    own_words = model.own_words

    def tokenize_and_bundle(batch: pa.RecordBatch) -> Columns:
        return build_bundle(
            batch, *maxent.tokenize_texts(batch["text"]), own_words, n_refinements, 1
        )

    def fit_part(routed: pa.Table) -> pa.Table:
        tokens, copies = _decode_routed_tokens(routed)[:2]
        part = _init_part(routed["part"][0].as_py(), tokens, copies, model_broadcast)
        part.learn_and_score(tokens, copies, np.arange(0))
        words, counts = (
            (part.words, part.counts)
            if isinstance(part, WordTree)
            else np.empty((2, 0))
        )
        arrays = {
            "words": words,
            "counts": counts,
            "weights": part.weights.astype("f2"),
        }
        return pa.table(
            {"part": routed["part"][:1]}
            | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    bundles = map_texts(
        deduplicate_texts(texts.limit(0), texts),
        tokenize_and_bundle,
        BUNDLE_SCHEMA,
        BUNDLE_BYTES,
    )
    return materialize(
        route_tokens(bundles, n_refinements)
        .groupBy("part")
        .applyInArrow(fit_part, _PARTS)
    )


def _compute_gains(
    routed: pa.Table, stored_part: pa.Table | None, model_broadcast: Broadcast
) -> pa.Table:
    """Replace the tokens in one part's rows with their gains. If the part is not stored, train it on them first."""
    tokens, copies, inverse, owners = _decode_routed_tokens(routed)
    part = (
        _load_part(stored_part, model_broadcast)
        if stored_part
        else _init_part(routed["part"][0].as_py(), tokens, copies, model_broadcast)
    )
    has_owner = owners != NO_OWNER
    is_tree = isinstance(part, WordTree)
    inverse = inverse[has_owner]
    owners = owners[has_owner]
    gains = np.empty(len(inverse), _TREE_GAIN if is_tree else _SLOT_GAIN)
    gains["owner"] = owners
    gains["gain"] = part.learn_and_score(
        tokens, copies, np.flatnonzero(np.bincount(inverse))
    ).take(inverse)
    if is_tree:
        gains["count"] = part.counts_of(tokens).take(inverse)
    n_scored = row_sums(
        has_owner,
        counts_to_bounds(
            pc.binary_length(routed["items"]).to_numpy() // TOKEN_DTYPE.itemsize
        ),
    )
    return (
        routed.drop_columns("items")
        .append_column("items", records_to_binary(gains, counts_to_bounds(n_scored)))
        .filter(n_scored > 0)
    )


def _sum_gains(gains: pa.Table, smoothed_total: float) -> np.ndarray:
    # Sum in part order so that floating-point results are identical across runs.
    gains = gains.sort_by("part")
    n_trees = np.searchsorted(gains["part"].to_numpy(), N_SLOTS)
    tree_gains = _concat_buffers(gains["items"][:n_trees], _TREE_GAIN)
    slot_gains = _concat_buffers(gains["items"][n_trees:], _SLOT_GAIN)
    owners = tree_gains["owner"].astype(np.int64)
    n_texts = 1 + max(owners.max(initial=0), slot_gains["owner"].max(initial=0))
    metrics = (
        tree_gains["gain"],
        np.log10((tree_gains["count"] + PSEUDO_COUNT) / smoothed_total),
        tree_gains["count"] == 0,
    )
    sums = np.column_stack(
        [np.bincount(owners, values, n_texts) for values in metrics]
    ).astype(float)
    sums[:, 0] += np.bincount(slot_gains["owner"], slot_gains["gain"], n_texts)
    return sums


def compute_part_sums(
    bundles: DataFrame,
    model_broadcast: Broadcast,
    n_refinements: int,
    parts: DataFrame | None,
    smoothed_total: float,
    turn: int,
) -> DataFrame:
    """Aggregate the scores from the parts in round ``turn`` for each ``bundle``, up to its last text that uses them.

    ``sums`` holds three doubles per text: its log10 gain, the unigram log10 probability of its words that are in trees,
    and how many of those are out of vocabulary. ``parts`` is the output of :func:`fit_parts`; if it is ``None``, the
    parts are trained on the bundles.
    """

    def fit_and_score_part(routed: pa.Table) -> pa.Table:
        return _compute_gains(routed, None, model_broadcast)

    def score_part(routed: pa.Table, stored_part: pa.Table) -> pa.Table:
        return (
            _compute_gains(routed, stored_part, model_broadcast)
            if routed.num_rows
            else routed
        )

    def sum_bundle_gains(gains: pa.Table) -> pa.Table:
        sums = _sum_gains(gains, smoothed_total).tobytes()
        return pa.table(
            {
                "bundle": gains["bundle"][:1],
                "turn": pa.array([turn], pa.int32()),
                "sums": [sums],
            }
        )

    tokens_by_part = route_tokens(
        bundles, n_refinements, turn, count_rounds(n_refinements)
    ).groupBy("part")
    if parts is None:
        scored = tokens_by_part.applyInArrow(fit_and_score_part, ROUTED_TOKEN_SCHEMA)
    else:
        round_parts = parts.filter(F.col("part") % count_rounds(n_refinements) == turn)
        scored = tokens_by_part.cogroup(round_parts.groupBy("part")).applyInArrow(
            score_part, ROUTED_TOKEN_SCHEMA
        )
    return compact_and_cleanup(
        scored.groupBy("bundle").applyInArrow(sum_bundle_gains, SUMS)
    )
