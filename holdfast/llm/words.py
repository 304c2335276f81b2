"""Vectorised word splitting and hashing for batches of texts.

A word is a sequence of characters other than ASCII whitespace. Ragged arrays are stored flat, with offsets
in ``bounds``: row ``i`` holds the items from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_BREAK = ord("\n")
# The increment and the two multipliers of the SplitMix64 generator.
STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of values."""
    return mix64(
        first.astype(np.uint64, copy=False) * STEP
        + second.astype(np.uint64, copy=False)
    )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert per-row item counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-row item counts into each item's row index and position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - counts_to_bounds(counts)[row_indices],
    )


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the items of each row, returning 0 for empty rows."""
    cumulative = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, cumulative.dtype), cumulative])[bounds])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the items covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def look_up(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a lookup table, indexed by byte value, that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each range of ``hashes``."""
    range_indices, positions = expand(ends - starts)
    return row_sums(
        combine(positions, hashes[starts[range_indices] + positions]),
        counts_to_bounds(ends - starts),
    )


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range, reading it in eight-byte chunks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    n_chunks = (ends - starts + 7) >> 3
    range_indices, chunk_indices = expand(n_chunks)
    offsets = starts[range_indices] + 8 * chunk_indices
    excess_bits = 8 * np.maximum(offsets + 8 - ends[range_indices], 0).astype(np.uint64)
    return combine(
        ends - starts,
        row_sums(
            combine(chunk_indices, uint64_view[offsets] << excess_bits),
            counts_to_bounds(n_chunks),
        ),
    )


class Words(NamedTuple):
    """Byte ranges and hashes of the words in a batch of texts, with the word offsets of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each sliding window of ``width`` words within a text."""
        text_indices, positions = expand(
            np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
        window_starts = self.bounds[text_indices] + positions
        return text_indices, window_starts, self.window_hashes(window_starts, width)

    def window_hashes(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the windows of ``width`` words that begin at ``window_starts``."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(width):
            hashes = hashes * STEP + self.hashes[window_starts + offset]
        return mix64(hashes)


class Texts:
    """A batch of texts stored in one UTF-8 byte array, with a newline appended to each text."""

    def __init__(self, texts: pa.Array) -> None:
        empty, line_break = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(""), empty, line_break
        )
        self.bounds = np.frombuffer(
            terminated.buffers()[1], np.int64, len(terminated) + 1
        )
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])

    def words(self) -> Words:
        """Split the texts on ASCII whitespace."""
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return Words(
            starts,
            ends,
            hash_bytes(self.data, starts, ends),
            np.searchsorted(starts, self.bounds),
        )

    def line_bounds(self) -> np.ndarray:
        """Return the byte offsets of all lines, each including its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_BREAK) + 1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))
