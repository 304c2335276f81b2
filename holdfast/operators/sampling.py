"""Random samples, splits and folds of exact size, without shuffling or sorting the table."""

import math
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, KeyedRandom
from holdfast.functions.values import any_of, first_match, holds

LABELS = (0, 1)
N_FOLDS = 5
TEST_FRACTION = Fraction(1, 5)

_BITS_PER_PASS = 10
_FIRST_SHIFT = 64 - _BITS_PER_PASS

Histogram = list[tuple[int, int]]
Quota = tuple[Hashable, int]


class _Bucket(NamedTuple):
    """A bucket of ``size`` random keys that share ``prefix``, of which the lowest ``wanted`` are sampled."""

    prefix: int
    shift: int
    size: int
    wanted: int

    @property
    def is_settled(self) -> bool:
        return self.wanted == self.size or self.shift == 0

    @property
    def next_shift(self) -> int:
        return (
            0
            if self.size <= 1 << _BITS_PER_PASS
            else max(self.shift - _BITS_PER_PASS, 0)
        )

    @property
    def last_ticket(self) -> int:
        return ((self.prefix + 1) << self.shift) - 1

    def subdivide(self, random_key: Column) -> Column:
        in_bucket = F.shiftright(random_key, self.shift) == self.prefix
        return F.when(in_bucket, F.shiftright(random_key, self.next_shift))


def _find_cutoff_bucket(histogram: Histogram, shift: int, n_remaining: int) -> _Bucket:
    for prefix, size in histogram:
        if n_remaining <= size:
            return _Bucket(prefix, shift, size, n_remaining)
        n_remaining -= size
    raise ValueError("Cannot draw more rows than the pool holds")


class ExactSampler:
    """Samples an exact number of rows from each named pool.

    A pool is an expression that returns a random 64-bit key for eligible rows and null for all
    others. The rows with the ``n`` lowest keys are selected. The cutoff key is found ten bits at a time
    from histograms of at most 1,024 counts, with all pools sharing each pass: two passes for a million
    rows, four for a trillion. Selection is then a per-row comparison against the cutoff.
    """

    def __init__(self, df: DataFrame, pools: Mapping[Hashable, Column]) -> None:
        self._df = df
        self._pools = pools
        prefixes = {
            pool: F.shiftright(random_key, _FIRST_SHIFT)
            for pool, random_key in pools.items()
        }
        self._first_pass = self._histograms(prefixes)
        self.sizes = {
            pool: sum(size for _, size in self._first_pass[pool]) for pool in pools
        }

    def winners(self, quotas: Iterable[Quota]) -> list[Column]:
        """Return a predicate for each ``(pool, n)`` that selects exactly ``n`` rows of the pool."""
        quotas = list(quotas)
        buckets = {
            (pool, n): _find_cutoff_bucket(self._first_pass[pool], _FIRST_SHIFT, n)
            for pool, n in quotas
            if n > 0
        }
        while unresolved := {
            quota: bucket for quota, bucket in buckets.items() if not bucket.is_settled
        }:
            histograms = self._histograms(
                {
                    q: bucket.subdivide(self._pools[q[0]])
                    for q, bucket in unresolved.items()
                }
            )
            for quota, bucket in unresolved.items():
                buckets[quota] = _find_cutoff_bucket(
                    histograms[quota], bucket.next_shift, bucket.wanted
                )
        return [
            (
                holds(self._pools[pool] <= buckets[pool, n].last_ticket)
                if n > 0
                else F.lit(False)
            )
            for pool, n in quotas
        ]

    def _histograms(
        self, prefixes: Mapping[Hashable, Column]
    ) -> dict[Hashable, Histogram]:
        names = list(prefixes)
        exploded = self._df.select(
            F.posexplode(F.array(*prefixes.values())).alias("position", "prefix")
        )
        histograms = {name: [] for name in names}
        for position, prefix, size in sorted(
            exploded.dropna().groupBy("position", "prefix").count().collect()
        ):
            histograms[names[position]].append((prefix, size))
        return histograms


def _build_stratified_sampler(
    df: DataFrame, random_key: Column, label_col: str
) -> ExactSampler:
    return ExactSampler(
        df, {label: F.when(F.col(label_col) == label, random_key) for label in LABELS}
    )


def allocate_proportionally(
    total: int, sizes: Mapping[Hashable, int]
) -> dict[Hashable, int]:
    """Split ``total`` into integers proportional to ``sizes``, using the largest remainder method."""
    shares = {
        name: Fraction(total * size, sum(sizes.values()) or 1)
        for name, size in sizes.items()
    }
    allocation = {name: math.floor(share) for name, share in shares.items()}
    by_remainder = sorted(
        shares, key=lambda name: shares[name] - allocation[name], reverse=True
    )
    for name in by_remainder[: total - sum(allocation.values())]:
        allocation[name] += 1
    return allocation


def stratified_sample(
    df: DataFrame,
    key_col: str,
    size: int,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
) -> DataFrame:
    """Sample exactly ``size`` rows, stratified by the 0/1 label, or return all rows if there are fewer."""
    sampler = _build_stratified_sampler(
        df, KeyedRandom(key_col, seed=seed).ticket("sample"), label_col
    )
    return df.filter(
        any_of(
            sampler.winners(
                allocate_proportionally(
                    min(size, sum(sampler.sizes.values())), sampler.sizes
                ).items()
            )
        )
    )


def with_split(
    df: DataFrame,
    key_col: str,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add a train/test ``data_split`` stratified by the 0/1 label. The test size is an exact fraction, rounded up."""
    sampler = _build_stratified_sampler(
        df, KeyedRandom(key_col, seed=seed).ticket("split"), label_col
    )
    n_test = math.ceil(sum(sampler.sizes.values()) * test_fraction)
    test_predicates = sampler.winners(
        allocate_proportionally(n_test, sampler.sizes).items()
    )
    return df.withColumn(
        "data_split",
        first_match(((predicate, "test") for predicate in test_predicates), "train"),
    )


def with_folds(
    df: DataFrame,
    key_col: str,
    seed: int = DEFAULT_SEED,
    label_col: str = "label",
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most 1, overall and within each 0/1 label."""
    sampler = _build_stratified_sampler(
        df, KeyedRandom(key_col, seed=seed).ticket("fold"), label_col
    )
    quotas, folds, n_assigned = [], [], 0
    for label, size in sampler.sizes.items():
        # Resume the round-robin allocation where the previous label stopped to balance overall fold sizes.
        fold_sizes = [
            len(range((fold - n_assigned) % n_folds, size, n_folds))
            for fold in range(n_folds - 1)
        ]
        quotas += [(label, end) for end in accumulate(fold_sizes)]
        folds += range(1, n_folds)
        n_assigned += size
    return df.withColumn(
        "fold", first_match(zip(sampler.winners(quotas), folds), n_folds)
    )
