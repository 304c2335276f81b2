"""Shingle sets and their tensored MinHash keys.

Standard LSH banding computes new minhashes for every hash table. Tensoring (Andoni and Indyk, 2006) computes a
small collection of half-keys and builds a table from every pair of them, so the number of minhashes
grows only with the square root of the number of tables.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.words import (
    STEP,
    Texts,
    counts_to_bounds,
    combine,
    differs_from_previous,
    hash_ranges,
    row_sums,
    mix64,
)


class ShingleSets(NamedTuple):
    """The sorted hashes of each text's distinct shingles."""

    hashes: np.ndarray
    bounds: np.ndarray

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        hash_sums = np.column_stack(
            [
                row_sums(hashes, self.bounds)
                for hashes in (self.hashes, mix64(self.hashes))
            ]
        )
        return pa.array([digest.tobytes() for digest in hash_sums], pa.binary())


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of shingles of ``shingle_size`` ASCII-lowercased words.

    A shorter text yields a single shingle, and a text with no words yields an empty set.
    """
    words = Texts(pc.ascii_lower(texts)).words()
    text_ids, _, hashes = words.windows(shingle_size)
    n_words = np.diff(words.bounds)
    short_ids = np.flatnonzero((n_words > 0) & (n_words < shingle_size))
    insert_at = np.searchsorted(text_ids, short_ids)
    hashes = np.insert(
        hashes,
        insert_at,
        hash_ranges(words.hashes, words.bounds[short_ids], words.bounds[short_ids + 1]),
    )
    text_ids = np.insert(text_ids, insert_at, short_ids)
    for text_hashes in np.split(
        hashes, np.searchsorted(text_ids, np.arange(1, len(texts)))
    ):
        text_hashes.sort()
    is_first = differs_from_previous(text_ids, hashes)
    return ShingleSets(
        hashes[is_first],
        counts_to_bounds(np.bincount(text_ids[is_first], minlength=len(texts))),
    )


@dataclass(frozen=True)
class TensoredBands:
    """``n_halves`` half-keys of ``half_rows`` minhashes each. The defaults give 190 hash tables from 60 minhashes."""

    n_halves: int = 20
    half_rows: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the false-negative probability for two sets with the given Jaccard similarity.

        Two sets collide in no hash table when they match on at most one half-key.
        """
        p_match = similarity**self.half_rows
        return sum(
            math.comb(self.n_halves, n)
            * p_match**n
            * (1 - p_match) ** (self.n_halves - n)
            for n in (0, 1)
        )

    def half_keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one row of half-keys per set. Each half-key's hash includes its index in the row."""
        is_nonempty = np.diff(shingle_sets.bounds) > 0
        starts = shingle_sets.bounds[:-1][is_nonempty]
        multipliers = mix64(
            STEP * np.arange(1, self.n_halves * self.half_rows + 1, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.zeros((len(is_nonempty), self.n_halves), np.uint64)
        for key_index, key_multipliers in enumerate(
            multipliers.reshape(self.n_halves, self.half_rows)
        ):
            key = np.full(len(starts), key_index)
            for multiplier in key_multipliers:
                key = combine(
                    key, np.minimum.reduceat(shingle_sets.hashes * multiplier, starts)
                )
            keys[is_nonempty, key_index] = key
        return keys.view(np.int64)


def table_keys(half_keys: Column) -> Column:
    """Return one LSH bucket key for every pair of a document's half-keys, which must be in a fixed order."""

    def hash_with_preceding(second: Column, index: Column) -> Column:
        return F.transform(
            F.slice(half_keys, 1, index), lambda first: F.xxhash64(first, second)
        )

    return F.flatten(F.transform(half_keys, hash_with_preceding))
