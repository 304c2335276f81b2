"""Per-task tree training for the search: fit one candidate on binned features and score the held-out rows.

The algorithm follows Spark ML, which performs the final fit: weighted variance splits, Poisson bootstrap,
sqrt(n_terms) terms per forest node, and gradient boosting on the log loss. No model is stored; held-out
rows are routed through each tree with zero weight.
"""

import math
from typing import NamedTuple

import numpy as np

N_BINS = 32
_FLOAT_TOLERANCE = 1e-10
# Avoids 0 / 0 when a split has an empty child, giving a gain of about 0 instead.
_MIN_CHILD_WEIGHT = 1e-4


class BinnedFeatures(NamedTuple):
    """``bins[feature, row]`` is a bin index that is global across features, with 0 for a null category.

    Each row of ``terms`` is (feature, first bin, last bin) for a numeric feature or a single category.
    """

    bins: np.ndarray
    terms: np.ndarray


class TreeLevel(NamedTuple):
    """Training rows at one tree depth, with their nodes and statistics (weight, weighted target and count).

    ``parents`` are the nodes split at the previous depth. Their smaller children come first, then the larger ones.
    """

    rows: np.ndarray
    nodes: np.ndarray
    amounts: np.ndarray
    totals: np.ndarray
    parents: np.ndarray


def _cumulative_histograms(
    bin_indices: np.ndarray, stats: np.ndarray, size: int
) -> np.ndarray:
    histograms = [
        np.bincount(bin_indices.ravel(), np.tile(stat, len(bin_indices)), size)
        for stat in stats
    ]
    return np.cumsum(histograms, axis=1)


def _compute_split_gains(
    left: np.ndarray, totals: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Compute each split's variance reduction from its left-child sums and the node totals."""
    gains = np.square(left[1] - totals[1] / totals[0] * left[0])
    gains /= left[0] * (totals[0] - left[0]) + _MIN_CHILD_WEIGHT
    return (
        gains * (np.minimum(left[2], totals[2] - left[2]) >= min_leaf)
        if min_leaf > 1
        else gains
    )


class ExhaustiveSplitter:
    """Evaluates every split of every term, using histogram subtraction (parent minus sibling) for larger children."""

    def __init__(self, data: BinnedFeatures) -> None:
        self._bins = data.bins
        self._width = int(data.bins.max()) + 1
        splits = [
            (feature, first, end)
            for feature, first, last in data.terms
            for end in range(first, last + 1)
        ]
        self._splits, self._left = np.array(splits), None

    def best_splits(
        self, level: TreeLevel, min_leaf: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best gain and split: the feature and the bin range of the left child."""
        n_histograms = max(len(level.parents), 1)
        scan_indices = np.flatnonzero(level.nodes < n_histograms)
        bin_indices = (
            self._bins.take(level.rows[scan_indices], axis=1)
            + self._width * level.nodes[scan_indices]
        )
        stats = level.amounts[: 2 + (min_leaf > 1), scan_indices]
        cumulative = _cumulative_histograms(
            bin_indices, stats, n_histograms * self._width
        ).reshape(-1, n_histograms, self._width)
        left = cumulative.take(self._splits[:, 2], axis=2) - cumulative.take(
            self._splits[:, 1] - 1, axis=2
        )
        self._left = (
            np.concatenate([left, self._left[:, level.parents] - left], 1)
            if len(level.parents)
            else left
        )
        gains = _compute_split_gains(self._left, level.totals[..., None], min_leaf)
        best = gains.argmax(axis=1)
        return gains[np.arange(len(best)), best], self._splits[best]


class RandomSubsetSplitter:
    """Evaluates splits on a random subset of terms, resampled at each node."""

    def __init__(self, data: BinnedFeatures, chance: np.random.Generator) -> None:
        self._terms = data.terms
        self._chance = chance
        self._n_drawn = math.ceil(math.sqrt(len(data.terms)))
        # Reserve one extra bin per term for rows in other categories.
        self._sizes = data.terms[:, 2] - data.terms[:, 1] + 2
        self._places = np.empty((len(data.terms), data.bins.shape[1]), np.uint8)
        for local_bins, (feature, first, last) in zip(self._places, data.terms):
            local_bins[:] = (
                np.where(
                    data.bins[feature] < first,
                    last + 1,
                    np.minimum(data.bins[feature], last + 1),
                )
                - first
            )

    def best_splits(
        self, level: TreeLevel, min_leaf: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best gain and split: the feature and the bin range of the left child."""
        random_keys = self._chance.random(
            (level.totals.shape[1], len(self._terms)), np.float32
        )
        sampled_terms = random_keys.argpartition(self._n_drawn - 1, axis=1)[
            :, : self._n_drawn
        ]
        sizes = self._sizes[sampled_terms]
        offsets = sizes.cumsum().reshape(sizes.shape) - sizes
        local_bins = self._places.take(
            (sampled_terms.T * self._places.shape[1]).take(level.nodes, axis=1)
            + level.rows
        )
        cumulative = _cumulative_histograms(
            local_bins + (offsets.T + 1).take(level.nodes, axis=1),
            level.amounts,
            sizes.sum() + 1,
        )
        left = cumulative[:, 1:] - np.repeat(
            cumulative[:, offsets.ravel()], sizes.ravel(), axis=1
        )
        bins_per_node = sizes.sum(axis=1)
        gains = _compute_split_gains(
            left, np.repeat(level.totals, bins_per_node, axis=1), min_leaf
        )
        max_gains = np.maximum.reduceat(gains, offsets[:, 0])
        max_indices = np.flatnonzero(gains == np.repeat(max_gains, bins_per_node))
        best = max_indices[max_indices.searchsorted(offsets[:, 0])]
        term_positions = offsets.ravel().searchsorted(best, side="right") - 1
        splits = self._terms[sampled_terms.ravel()[term_positions]]
        splits[:, 2] = splits[:, 1] + best - offsets.ravel()[term_positions]
        return max_gains, splits


def fit_predict_tree(
    data: BinnedFeatures,
    splitter: ExhaustiveSplitter | RandomSubsetSplitter,
    target: np.ndarray,
    weight: np.ndarray,
    sample_counts: np.ndarray,
    max_depth: int,
    min_leaf: int = 1,
    min_split: int = 2,
) -> np.ndarray:
    """Fit a regression tree, counting each row ``sample_counts`` times, and return every row's leaf value."""
    stats = np.array(
        [sample_counts * weight, sample_counts * weight * target, sample_counts]
    )
    is_train = sample_counts > 0
    predictions = np.zeros(len(target))
    rows = np.arange(len(target))
    nodes, parents = np.zeros_like(rows), rows[:0]
    for depth in range(max_depth + 1):
        train_indices = np.flatnonzero(is_train[rows])
        train_rows, train_nodes = rows[train_indices], nodes[train_indices]
        train_stats = stats.take(train_rows, axis=1)
        totals = np.array([np.bincount(train_nodes, stat) for stat in train_stats])
        predictions[rows] = (totals[1] / totals[0])[nodes]
        if depth == max_depth:
            break
        gains, splits = splitter.best_splits(
            TreeLevel(train_rows, train_nodes, train_stats, totals, parents), min_leaf
        )
        is_split = (gains > _FLOAT_TOLERANCE) & (totals[2] >= min_split)
        if not is_split.any():
            break
        parents = np.flatnonzero(is_split)
        active_indices = np.flatnonzero(is_split[nodes])
        rows = rows[active_indices]
        nodes = (is_split.cumsum() - 1)[nodes[active_indices]]
        features, first_bins, last_bins = splits[parents].T.take(nodes, axis=1)
        row_bins = data.bins.take(features * len(target) + rows)
        goes_left = (row_bins >= first_bins) & (row_bins <= last_bins)
        is_left_larger = np.bincount(nodes, goes_left - 0.5) > 0
        nodes += len(parents) * (goes_left == is_left_larger[nodes])
    return predictions
