"""Numerical kernels for a hashed maximum-entropy language model, applied to one batch of tokens at a time.

The next-word probability has three factors: the word's class, its slot within the class, and the word within
the slot. The first two are softmaxes whose weights are looked up by hashing n-gram and skip-gram
contexts (Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models", 2011).
The third is handled by :mod:`holdfast.llm.model_parts`. With all weights zero, this reduces to the unigram model.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.tables import text_slices
from holdfast.llm.words import STEP, Texts, counts_to_bounds, mix64

# Backward word offsets for each feature: a bigram, a trigram and two skip-bigrams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
CONTEXT_LENGTH = max(map(max, CONTEXT_OFFSETS))
# Number of classes, and number of slots per class.
WIDTH = 32
N_SLOTS = WIDTH * WIDTH
# The most frequent words get a dedicated slot; all others are hashed to the remaining slots.
N_OWN_SLOTS = N_SHARED_SLOTS = N_SLOTS // 2
END, BEGIN = 1, 2
PSEUDO_COUNT = 0.1
BATCH_TOKENS = 4096
LEARNING_RATE = 0.6
# Added to each row's usage count when decaying its learning rate, which damps updates from one-off contexts.
INITIAL_ACCUMULATOR = 30.0
# Block sizes (weight rows, tokens, bytes of text) that fit in the CPU cache along with their intermediate results.
CACHED_ROWS = 2048
CACHED_TOKENS = 8192
CACHED_BYTES = 128 << 10
# Compensates for the difference between the float32 and float16 exponent biases.
_HALF_SCALE = np.float32(2.0 ** (127 - 15))
_ROW_BYTES = WIDTH * np.float32().itemsize
# Multiply-shift hashing maps a context to its weight row, with a separate multiplier for each class.
_CLASS_MULTIPLIERS = mix64(STEP * np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(
    1
)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ASCII-lowercased words, terminated by :data:`END`, and the text bounds."""
    tokens = [np.empty(0, np.int64)]
    lengths = [np.empty(0, np.int64)]
    for batch in text_slices(
        pa.record_batch({"text": pc.ascii_lower(texts)}), CACHED_BYTES
    ):
        words = Texts(batch["text"]).words()
        tokens.append(np.insert(words.hashes.view(np.int64), words.bounds[1:], END))
        lengths.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), counts_to_bounds(np.concatenate(lengths))


def lookup_word_indices(tokens: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each token's index in a vocabulary of distinct words, or -1 if it is missing."""
    return pc.index_in(pa.array(tokens), pa.array(vocabulary)).fill_null(-1).to_numpy()


def assign_slots(tokens: np.ndarray, own_words: np.ndarray) -> np.ndarray:
    """Return each token's slot. ``own_words`` lists the words with a dedicated slot, in order of frequency."""
    indices = lookup_word_indices(tokens, own_words)
    return np.where(indices < 0, N_OWN_SLOTS + tokens % N_SHARED_SLOTS, indices)


def block_slices(n_items: int, block_size: int = CACHED_ROWS) -> list[slice]:
    """Split ``n_items`` items into consecutive slices of at most ``block_size``."""
    return [
        slice(start, min(start + block_size, n_items))
        for start in range(0, n_items, block_size)
    ]


def take_rows(
    values: np.ndarray, indices: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather the rows at ``indices`` in wrap mode, which is faster than bounds checking and fills ``out`` directly."""
    return values.take(indices, 0, out, "wrap")


class RowUsage:
    """The distinct weight ``rows`` used by a batch of tokens, and their ``counts``.

    The input may be 2-D (features by tokens), provided that no two features share a weight row.
    Sums are computed in a buffer of ``height`` entries that starts with one entry per token.
    ``sources`` holds the buffer index of each weight row's sum.
    """

    def __init__(self, rows: np.ndarray) -> None:
        self._n_tokens = rows.shape[-1]
        token_bits = (self._n_tokens - 1).bit_length()
        # 32-bit keys sort about three times as fast as 64-bit keys.
        keys = rows.astype(
            np.uint32 if int(rows.max()) << token_bits < 1 << 32 else np.int64
        )
        keys <<= token_bits
        keys |= np.arange(self._n_tokens, dtype=keys.dtype)
        keys.sort()
        rows = keys.ravel() >> token_bits
        self._tokens = keys.ravel()
        self._tokens &= (1 << token_bits) - 1
        is_boundary = np.ones(len(rows) + 1, bool)
        np.not_equal(rows[1:], rows[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        self.rows = take_rows(rows, bounds[:-1]).astype(np.int64)
        self.counts = bounds[1:] - bounds[:-1]
        repeated = (self.counts > 1).nonzero()[0]
        count_keys = take_rows(self.counts, repeated) << 32 | repeated
        count_keys.sort()
        self.repeated = count_keys & 0xFFFFFFFF
        self.repeats = count_keys >> 32
        self._starts, self.height = (
            take_rows(bounds, self.repeated),
            self._n_tokens + len(count_keys) + 1,
        )
        self.sources = take_rows(self._tokens, bounds[:-1])
        self.sources[self.repeated] = np.arange(
            self._n_tokens, self.height - 1, dtype=keys.dtype
        )

    def add_up(self, buffer: np.ndarray) -> None:
        """Fill the rest of the buffer with the sums for repeated rows, adding in token order.

        Rows with similar repeat counts are zero-padded and reduced together, because scatter-add is slow.
        """
        padding_index = self.height - 1
        sums = buffer[self._n_tokens :]
        start = 0
        buffer[padding_index] = 0
        while start < len(self.repeats):
            end = self.repeats.searchsorted(2 * self.repeats[start] - 1)
            offsets = np.arange(self.repeats[end - 1])[:, None]
            indices = take_rows(self._tokens, self._starts[start:end] + offsets)
            np.putmask(indices, offsets >= self.repeats[start:end], padding_index)
            np.add.reduce(
                take_rows(buffer, indices), 0, out=sums[start:end], initial=None
            )
            start = end


def sum_by_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``rows``, their counts, and the sums of their ``values``; see :class:`RowUsage`."""
    usage = RowUsage(rows)
    buffer = np.resize(values, (usage.height, values.shape[1]))
    usage.add_up(buffer)
    return usage.rows, usage.counts, take_rows(buffer, usage.sources)


def choose_hash_bits(n_tokens: int) -> int:
    """Return the number of hash bits that gives a feature one weight row per :data:`WIDTH` training tokens."""
    return max(n_tokens // WIDTH, 1).bit_length()


def zero_weights(hash_bits: int) -> np.ndarray:
    """Return zero-initialised class and slot weights."""
    return np.zeros((2 * len(CONTEXT_OFFSETS) << hash_bits, WIDTH), np.float16)


def allocate_aligned_rows(
    n_rows: int, dtype: str | np.dtype = "f4", width: int = WIDTH
) -> np.ndarray:
    """Allocate uninitialised, cache-aligned weight rows, so reading a row touches as few cache lines as possible."""
    buffer = np.empty(n_rows * width * np.dtype(dtype).itemsize + _ROW_BYTES, np.uint8)
    return np.ndarray((n_rows, width), dtype, buffer, -buffer.ctypes.data % _ROW_BYTES)


def _to_scaled_float32(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Convert finite float16 values to float32 divided by :data:`_HALF_SCALE`, using only bit operations."""
    bits = out.view(np.int32)
    bits[...] = values.view(np.int16)
    bits <<= 13
    bits &= ~(0b111 << 28)
    return out


def to_float32(values: np.ndarray) -> np.ndarray:
    """Convert finite values to float32. For float16, shifting bits is about three times as fast as casting."""
    if values.dtype != np.float16:
        return values.astype(np.float32, copy=False)
    converted = _to_scaled_float32(values, np.empty(values.shape, np.float32))
    converted *= _HALF_SCALE
    return converted


def copy_aligned(weights: np.ndarray) -> np.ndarray:
    """Copy weight rows into a float32 array allocated by :func:`allocate_aligned_rows`."""
    aligned = allocate_aligned_rows(len(weights))
    for block in block_slices(len(weights)):
        aligned[block] = to_float32(weights[block])
    return aligned


def _exponent_bits(values: np.ndarray) -> np.ndarray:
    """Return the exponent bits of float32 values, clamped below to those of the smallest normal float16."""
    bits = values.view(np.int32) & (0xFF << 23)
    return np.maximum(bits, np.full_like(bits, (127 - 14) << 23), out=bits)


def round_to_half(weights: np.ndarray) -> None:
    """Round float32 weights in place to the nearest values representable in float16."""
    for block in block_slices(len(weights)):
        # Adding a number 2 ** 13 times as large rounds off the 13 significand bits that float16 lacks.
        rounding_offset = _exponent_bits(weights[block]).view(np.float32)
        rounding_offset *= 1.5 * 2**13
        weights[block] += rounding_offset
        weights[block] -= rounding_offset


def to_float16(values: np.ndarray) -> np.ndarray:
    """Convert float32 values within the float16 range to the nearest float16. Casting is slow for tiny values."""
    offset_bits = _exponent_bits(values)
    magnitudes = np.abs(values)
    offset_bits += 13 << 23
    magnitudes += offset_bits.view(np.float32)
    # The sum's low bits are now the float16 significand, whose leading one carries into the exponent.
    bits = magnitudes.view(np.int32)
    bits += (offset_bits >> 13) - ((127 + 13 - 14) << 10)
    bits |= (values.view(np.int32) >> 16) & 0x8000
    return bits.astype(np.int16).view(np.float16)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array losslessly. A byte shuffle is applied first, since the high bytes vary little."""
    planes = np.concatenate(
        list(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    )
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_array(data: bytes, dtype: str) -> np.ndarray:
    """Decompress the output of :func:`compress_array` into a flat array."""
    planes = pa.decompress(
        memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd"
    )
    return (
        np.column_stack(
            np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
        )
        .view(dtype)
        .ravel()
    )


def short_hashes(tokens: np.ndarray) -> np.ndarray:
    """Return the 32-bit hashes that represent words in contexts."""
    return mix64(tokens.view(np.uint64)).astype(np.uint32)


def preceding_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one column per token: hashes of the previous :data:`CONTEXT_LENGTH` words in its text, nearest first."""
    history = np.empty((CONTEXT_LENGTH, len(hashes)), hashes.dtype)
    for row, previous_row in zip(history, [hashes, *history]):
        row[1:] = previous_row[:-1]
        row[bounds[:-1]] = BEGIN
    return history


def context_hashes(history: np.ndarray) -> np.ndarray:
    """Return one column per token, with a hash of the words in each context of :data:`CONTEXT_OFFSETS`."""
    hashes = np.empty((len(CONTEXT_OFFSETS), history.shape[1]), np.uint64)
    for block in block_slices(history.shape[1], CACHED_TOKENS):
        words_by_offset = {
            offset: mix64(row.astype(np.uint64))
            for offset, row in enumerate(history[:, block], 1)
        }
        for row, offsets in zip(hashes, CONTEXT_OFFSETS):
            row[block] = reduce(
                lambda acc, word_hash: acc * STEP + word_hash,
                map(words_by_offset.get, offsets),
            )
    return hashes


class SoftmaxBatch(NamedTuple):
    """One softmax per token: the weight rows of its contexts, its row of ``log_priors``, and its observed outcome."""

    rows: np.ndarray
    log_priors: np.ndarray
    nodes: np.ndarray
    outcomes: np.ndarray

    def _cells(self) -> np.ndarray:
        """Return the flat indices of the observed outcomes in a tokens-by-outcomes matrix."""
        width = self.log_priors.shape[1]
        return np.arange(0, width * len(self.outcomes), width) + self.outcomes

    def logits(
        self, weights: np.ndarray, block: slice, out: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Compute each outcome's logit for a ``block`` of tokens, writing the result to ``out``."""
        rows = self.rows[:, block]
        scratch = scratch[: len(out)]
        take_rows(self.log_priors, self.nodes[block], out)
        if weights.dtype == np.float16:
            out *= 1 / _HALF_SCALE
            for feature_weights in take_rows(weights, rows):
                out += _to_scaled_float32(feature_weights, scratch)
            out *= _HALF_SCALE
        else:
            for feature_rows in rows:
                out += take_rows(weights, feature_rows, scratch)
        return out

    def _odds(
        self, weights: np.ndarray, block: slice, out: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Write each outcome's unnormalised probability to ``out`` and return each softmax's normalising constant."""
        self.logits(weights, block, out, scratch)
        if out.min() < -40 or out.max() > 40:
            out.clip(-40, 40, out=out)
        return np.einsum("ij->i", np.exp(out, out=out))

    def chances(self, weights: np.ndarray) -> np.ndarray:
        """Return the probability of each observed outcome."""
        width = weights.shape[1]
        flat_indices = self._cells()
        probs = np.empty(len(self.outcomes), np.float32)
        exp_logits, scratch = allocate_aligned_rows(
            2 * CACHED_ROWS, width=width
        ).reshape(2, -1, width)
        for block in block_slices(len(flat_indices)):
            totals = self._odds(
                weights, block, exp_logits[: block.stop - block.start], scratch
            )
            np.divide(
                take_rows(
                    exp_logits.ravel(), flat_indices[block] - width * block.start
                ),
                totals,
                out=probs[block],
            )
        return probs

    def step(self, weights: np.ndarray, usage_counts: np.ndarray) -> None:
        """Take one gradient step on the log loss, updating ``weights`` and ``usage_counts`` in place."""
        width = weights.shape[1]
        usage = RowUsage(self.rows)
        rates = _update_learning_rates(usage, usage_counts)
        buffer = allocate_aligned_rows(CACHED_ROWS + usage.height, width=width)
        scratch = buffer[:CACHED_ROWS]
        gradients = buffer[CACHED_ROWS:]
        for block in block_slices(len(self.outcomes)):
            probs = gradients[block]
            probs /= (
                self._odds(weights, block, probs, scratch)
                .repeat(width)
                .reshape(-1, width)
            )
        gradients.ravel()[self._cells()] -= 1
        usage.add_up(gradients)
        row_dtype = np.dtype((np.void, weights.strides[0]))
        weights_view = weights.view(row_dtype)[:, 0]
        scratch_view = scratch.view(row_dtype)[:, 0]
        for block in block_slices(len(rates)):
            rows = usage.rows[block]
            steps = rates[block].repeat(width).reshape(-1, width)
            updated = scratch[: len(rows)]
            steps *= take_rows(gradients, usage.sources[block], updated)
            np.subtract(take_rows(weights, rows, updated), steps, out=updated)
            weights_view[rows] = scratch_view[: len(rows)]


def _update_learning_rates(usage: RowUsage, usage_counts: np.ndarray) -> np.ndarray:
    """Add a batch's row counts to ``usage_counts`` and return the learning rates of those rows."""
    rates = take_rows(usage_counts, usage.rows)
    rates += usage.counts
    usage_counts[usage.rows] = rates
    rates += INITIAL_ACCUMULATOR
    np.divide(LEARNING_RATE, np.sqrt(rates, out=rates), out=rates)
    # Cap the rate so that a row repeated within a batch moves by at most the mean of its gradients.
    rates[usage.repeated] = np.minimum(
        take_rows(rates, usage.repeated), 1 / usage.repeats
    )
    return rates.astype(np.float32)


class TreeLevel(NamedTuple):
    """One level of a hierarchical softmax: each node's log-priors and hash multiplier.

    Each outcome covers ``span`` leaves. Each feature has a region of ``2 ** bits`` weight rows.
    """

    log_priors: np.ndarray
    multipliers: np.ndarray
    span: int
    bits: int
    first_region: int = 0

    def choices(self, contexts: np.ndarray, leaves: np.ndarray) -> SoftmaxBatch:
        """Build this level's softmax on the path to each token's leaf; ``contexts`` has one column per token."""
        width = self.log_priors.shape[1]
        children = leaves // self.span
        nodes = children // width
        rows = contexts * take_rows(self.multipliers, nodes)
        rows >>= 64 - self.bits
        for feature in range(len(rows)):
            rows[feature] += (self.first_region + feature) << self.bits
        return SoftmaxBatch(
            rows.view(np.int64), self.log_priors, nodes, children - width * nodes
        )


class MaxEnt(NamedTuple):
    """A maximum-entropy model: the words with a dedicated slot, each slot's smoothed count, and the hashed weights."""

    own_words: np.ndarray
    slot_counts: np.ndarray
    weights: np.ndarray

    def __reduce__(self) -> tuple:
        return _rebuild_model, tuple(self)

    def levels(self) -> tuple[TreeLevel, TreeLevel]:
        """Return the tree levels that predict a token's class and its slot within the class."""
        counts = self.slot_counts.reshape(WIDTH, WIDTH)
        class_counts = counts.sum(axis=1, keepdims=True)
        bits = (len(self.weights) // (2 * len(CONTEXT_OFFSETS)) - 1).bit_length()
        return (
            TreeLevel(
                np.log(class_counts.T / counts.sum()).astype(np.float32),
                np.array([STEP]),
                WIDTH,
                bits,
            ),
            TreeLevel(
                np.log(counts / class_counts).astype(np.float32),
                _CLASS_MULTIPLIERS,
                1,
                bits,
                len(CONTEXT_OFFSETS),
            ),
        )

    def batches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[slice, SoftmaxBatch]]:
        """Yield the class softmaxes, then the slot softmaxes, for strided batches drawn from across the texts."""
        history = preceding_hashes(short_hashes(tokens), bounds)
        slots = assign_slots(tokens, self.own_words)
        n_batches = -(-len(slots) // BATCH_TOKENS)
        batches = [slice(start, None, n_batches) for start in range(n_batches)]
        inputs = [
            (context_hashes(history[:, batch]), slots[batch].copy())
            for batch in batches
        ]
        for level in self.levels():
            yield from zip(batches, starmap(level.choices, inputs))

    def log10_chance_per_count(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return ``log10(probability in context / smoothed count)`` for each token."""
        log_ratios = -np.log10(self.slot_counts)[assign_slots(tokens, self.own_words)]
        for batch, softmaxes in self.batches(tokens, bounds):
            log_ratios[batch] += np.log10(softmaxes.chances(self.weights))
        return log_ratios

    def descend(
        self, tokens: np.ndarray, bounds: np.ndarray, usage_counts: np.ndarray
    ) -> None:
        """Run gradient descent on the log loss of the texts, updating ``weights`` and ``usage_counts`` in place."""
        for _, softmaxes in self.batches(tokens, bounds):
            softmaxes.step(self.weights, usage_counts)


def _rebuild_model(
    own_words: np.ndarray, slot_counts: np.ndarray, weights: np.ndarray
) -> MaxEnt:
    """Rebuild a pickled model in a task, with its weights aligned by :func:`allocate_aligned_rows`."""
    model = MaxEnt(
        own_words, slot_counts, allocate_aligned_rows(len(weights), weights.dtype)
    )
    model.weights[:] = weights
    return model
