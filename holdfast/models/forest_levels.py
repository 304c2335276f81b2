"""Distributed level-wise random forest training, with one pass over the data per level across all trees.

Rows are binned once and stored in blocks. In each pass, every task builds label histograms by node, sampled term and
bin; the histograms are aggregated by tree, and only the selected splits are collected. The method follows Spark ML:
Poisson bootstrap, square-root term subsampling per node, quantile bins and weighted variance. Counts are integers
and row sampling is derived from a hash of each row's values, so the forest does not depend on partitioning.

Large nodes use histogram subtraction: only the smaller sibling is counted, for all terms. The other sibling's
histogram is the difference from the parent's, which is stored in a table between passes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.matrices import to_matrix
from holdfast.models.encoding import NUMBER, Term, group_by_feature
from holdfast.models.forest_counts import NO_SPLIT, BootstrapSample, TaskRows
from holdfast.models.tree_growth import N_BINS
from holdfast.sources.workspace import (
    checkpoint,
    cleanup_shuffle_files,
    compact_and_cleanup,
)

# Approximate sample size for computing quantile bin edges. All rows are still binned and counted.
EDGE_ROWS = 20_000
MAX_CELLS_PER_TASK = 64 << 20
MIN_GAIN = 1e-12
# Histogram subtraction counts all terms, so it only pays off while a task has at least this many rows per node.
# The last level that uses it has at most 128 parents.
MIN_ROWS_TO_SUBTRACT = 300
MAX_SUBTRACTED_LEVELS = 9

# Lookup table from a 16-bit random value to a row's bootstrap count, Poisson-distributed with mean 1.
_COPIES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
NODE_FIELDS = (
    "tree",
    "depth",
    "place",
    "term",
    "bin",
    "stayers",
    "leavers",
    "left_stayers",
    "left_leavers",
)
NODE_SCHEMA = ", ".join(f"{name} long" for name in NODE_FIELDS)


class GrowthConfig(NamedTuple):
    """Training settings shared by all nodes of a model. A standalone tree uses every row once and all terms."""

    n_bins: np.ndarray
    weights: np.ndarray
    min_leaf: int
    min_split: int
    is_forest: bool
    seed: int

    def draw(self, n_nodes: int, *seed_keys: int) -> BootstrapSample:
        """Sample each node's candidate terms and return them with their bin counts and histogram offsets."""
        terms = np.tile(np.arange(len(self.n_bins)), (n_nodes, 1))
        if self.is_forest:
            sort_keys = np.random.default_rng([abs(self.seed), *seed_keys]).random(
                terms.shape
            )
            terms = sort_keys.argsort(axis=1)[
                :, : math.ceil(math.sqrt(len(self.n_bins)))
            ].copy()
        sizes = self.n_bins[terms]
        return terms, sizes, sizes.cumsum().reshape(sizes.shape) - sizes

    def copies(self, tickets: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's bootstrap count for a tree, derived from the row hashes in ``tickets``."""
        if not self.is_forest:
            return np.ones(len(tickets), np.uint8)
        multiplier = np.random.default_rng([abs(self.seed), tree]).integers(
            1 << 64, dtype=np.uint64
        ) | np.uint64(1)
        return _COPIES.take((tickets * multiplier >> 48).view(np.int64))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the edges of at most :data:`N_BINS` quantile bins, each midway between two distinct values."""
    unique_values, counts = np.unique(values, return_counts=True)
    edge_idx = np.arange(len(unique_values) - 1)
    if len(unique_values) > N_BINS:
        quantile_idx = counts.cumsum().searchsorted(
            np.arange(1, N_BINS) * len(values) / N_BINS
        )
        edge_idx = np.unique(np.minimum(quantile_idx, len(unique_values) - 2))
    return unique_values[edge_idx] / 2 + unique_values[edge_idx + 1] / 2


def bin_rows(
    df: DataFrame, terms: Sequence[Term], key: str, n_rows: int
) -> tuple[DataFrame, list[np.ndarray]]:
    """Bin the labeled rows and return them as packed blocks, along with each term's bin edges.

    A block holds ``tickets`` (row hashes) and ``cells`` (``2 * bin + label`` for each row and term).
    """
    row_hash = F.xxhash64(key, "label", *group_by_feature(terms)).alias("ticket")
    df = df.where(F.col("label").isin(0, 1))
    df = df.select(
        "label", row_hash, F.array(*[term.raw() for term in terms]).alias("values")
    )
    sample = (
        df.where(F.pmod("ticket", F.lit(n_rows)) < EDGE_ROWS)
        .select("values")
        .toArrow()["values"]
    )
    sample = to_matrix(sample.combine_chunks()).reshape(-1, len(terms))
    edges = [
        _compute_bin_edges(values) if term.kind == NUMBER else np.array([0.5])
        for term, values in zip(terms, sample.T)
    ]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = np.column_stack(
                [e.searchsorted(x) for e, x in zip(edges, to_matrix(batch["values"]).T)]
            )
            cells = (2 * bins + batch["label"].to_numpy()[:, None]).astype(np.uint8)
            yield pa.record_batch(
                {
                    "tickets": [batch["ticket"].to_numpy().tobytes()],
                    "cells": [cells.tobytes()],
                }
            )

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(
        n_rows * len(terms) / MAX_CELLS_PER_TASK / n_cores
    )
    return (
        checkpoint(
            df.mapInArrow(pack_blocks, "tickets binary, cells binary").repartition(
                n_partitions
            )
        ),
        edges,
    )


def build_growth_config(
    edges: list[np.ndarray],
    label_counts: Mapping[int, int],
    min_leaf: int,
    min_split: int,
    is_forest: bool,
    seed: int,
) -> GrowthConfig:
    """Build a :class:`GrowthConfig` with balanced class weights."""
    class_weights = 1 / np.array([label_counts[0], label_counts[1]])
    n_bins = np.array([len(e) + 1 for e in edges])
    return GrowthConfig(n_bins, class_weights, min_leaf, min_split, is_forest, seed)


def best_splits(
    counts: np.ndarray, term_sample: BootstrapSample, config: GrowthConfig
) -> list[np.ndarray]:
    """Find the highest-gain split for each node.

    Return the split term and the last bin that goes left (both -1 for a leaf), followed by the label counts of the
    node and of its left child.
    """
    (sampled_terms, sizes, offsets), class_weights, min_leaf = (
        term_sample,
        config.weights,
        config.min_leaf,
    )
    cum_counts = np.vstack([[0, 0], counts.reshape(-1, 2).cumsum(axis=0)])
    bins_per_node = sizes.sum(axis=1)
    totals = cum_counts[offsets[:, 0] + sizes[:, 0]] - cum_counts[offsets[:, 0]]
    left = cum_counts[1:] - np.repeat(
        cum_counts[offsets.ravel()], sizes.ravel(), axis=0
    )
    right = np.repeat(totals, bins_per_node, axis=0) - left
    is_valid = np.minimum(left.sum(axis=1), right.sum(axis=1)) >= max(min_leaf, 1)
    gains = np.zeros(len(left))
    weighted_counts = np.array([left[is_valid], right[is_valid]]) * class_weights
    child_weights = weighted_counts.sum(axis=2)
    gains[is_valid] = child_weights.prod(axis=0) * np.square(
        np.subtract(*weighted_counts[..., 1] / child_weights)
        / child_weights.sum(axis=0)
    )
    max_gains = np.maximum.reduceat(gains, offsets[:, 0])
    max_gain_idx = np.flatnonzero(gains == np.repeat(max_gains, bins_per_node))
    best_idx = max_gain_idx[max_gain_idx.searchsorted(offsets[:, 0])]
    term_idx = offsets.ravel().searchsorted(best_idx, side="right") - 1
    is_split = (max_gains >= MIN_GAIN) & (totals.sum(axis=1) >= config.min_split)
    return [
        *np.where(
            is_split,
            [sampled_terms.ravel()[term_idx], best_idx - offsets.ravel()[term_idx]],
            -1,
        ),
        *totals.T,
        *left[best_idx].T,
    ]


def node_rows(
    tree: int, depth: int, places: np.ndarray, splits: list[np.ndarray]
) -> pa.Table:
    """Convert the output of :func:`best_splits` to an Arrow table with the columns :data:`NODE_FIELDS`."""
    return pa.table(
        [np.full(len(places), tree), np.full(len(places), depth), places, *splits],
        list(NODE_FIELDS),
    )


def _level_nodes(
    blocks_df: DataFrame,
    config: GrowthConfig,
    trees: list[int],
    split_rules: list[np.ndarray],
) -> pd.DataFrame:
    rules_bc = blocks_df.sparkSession.sparkContext.broadcast(split_rules)
    depth = len(split_rules)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TaskRows(batches, config.n_bins)
        for tree in trees if len(rows.tickets) else []:
            term_sample = config.draw(1 << depth, tree, depth + 1)
            counts = rows.drawn_counts(
                config.copies(rows.tickets, tree),
                [r[tree] for r in rules_bc.value],
                term_sample,
            )
            yield pa.record_batch({"tree": [tree], "counts": [counts.tobytes()]})

    def select_splits(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        counts = sum(
            np.frombuffer(blob.as_buffer(), np.int32).astype(np.int64)
            for blob in group["counts"]
        )
        splits = best_splits(counts, config.draw(1 << depth, tree, depth + 1), config)
        return node_rows(tree, depth, np.arange(1 << depth), splits).filter(
            splits[2] + splits[3] > 0
        )

    histograms_df = blocks_df.mapInArrow(build_histograms, "tree long, counts binary")
    nodes_df = histograms_df.groupBy("tree").applyInArrow(select_splits, NODE_SCHEMA)
    nodes = nodes_df.toArrow().to_pandas()
    cleanup_shuffle_files(nodes_df)
    return nodes


def _derive_sibling_histograms(
    smaller_counts: np.ndarray, parents: pa.Table, smaller_sides: np.ndarray
) -> np.ndarray:
    siblings = np.zeros((len(smaller_counts), 2, smaller_counts.shape[1]), np.int64)
    for i, blob in zip(parents["place"].to_pylist(), parents["counts"].to_pylist()):
        side = smaller_sides[i]
        parent_counts = np.frombuffer(blob, f"u{len(blob) // smaller_counts.shape[1]}")
        siblings[i, side], siblings[i, 1 - side] = (
            smaller_counts[i],
            parent_counts.astype(np.int64) - smaller_counts[i],
        )
    return siblings.reshape(-1, smaller_counts.shape[1])


def _grow_level_by_subtraction(
    blocks_df: DataFrame,
    config: GrowthConfig,
    trees: list[int],
    split_rules: list[np.ndarray],
    parents_df: DataFrame | None,
    is_last: bool,
) -> DataFrame:
    """Compute a level's nodes by histogram subtraction from the previous level, ``parents_df``.

    Unless ``is_last`` is set, split nodes keep their histograms for all terms in ``counts`` for the next level.
    """
    rules_bc = blocks_df.sparkSession.sparkContext.broadcast(split_rules)
    depth = len(split_rules)
    n_bins = config.n_bins

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = TaskRows(batches, n_bins)
        for tree in trees if len(rows.tickets) else []:
            counts = rows.lighter_counts(
                partial(config.copies, tree=tree), [r[tree] for r in rules_bc.value]
            )
            yield pa.record_batch(
                {"tree": [tree], "place": [-1], "counts": [counts.tobytes()]}
            )

    def select_splits(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        is_parent = group["place"].to_numpy() >= 0
        node_idx = np.arange(1 << depth)
        partial_counts = (
            np.frombuffer(blob.as_buffer(), np.int32)
            for blob in group["counts"].filter(~is_parent)
        )
        counts = sum(
            histogram.astype(np.int64) for histogram in partial_counts
        ).reshape(-1, 2 * n_bins.sum())
        if depth:
            counts = _derive_sibling_histograms(
                counts, group.filter(is_parent), rules_bc.value[-1][tree, 2]
            )
        sampled_terms, sizes, offsets = term_sample = config.draw(
            len(node_idx), tree, depth + 1
        )
        shifts = (
            node_idx[:, None] * n_bins.sum()
            + (n_bins.cumsum() - n_bins)[sampled_terms]
            - offsets
        )
        sampled_bin_idx = np.repeat(shifts.ravel(), sizes.ravel()) + np.arange(
            sizes.sum()
        )
        splits = best_splits(
            counts.reshape(-1, 2)[sampled_bin_idx], term_sample, config
        )
        count_blobs = [
            (
                b""
                if is_last or term < 0
                else histogram.astype(np.min_scalar_type(histogram.max())).tobytes()
            )
            for term, histogram in zip(splits[0], counts)
        ]
        return (
            node_rows(tree, depth, node_idx, splits)
            .append_column("counts", [count_blobs])
            .filter(counts.any(axis=1))
        )

    histograms_df = blocks_df.mapInArrow(
        build_histograms, "tree long, place long, counts binary"
    )
    if parents_df is not None:
        histograms_df = histograms_df.unionByName(
            parents_df.where(F.col("term") >= 0).select(*histograms_df.columns)
        )
    return compact_and_cleanup(
        histograms_df.groupBy("tree").applyInArrow(
            select_splits, f"{NODE_SCHEMA}, counts binary"
        )
    )


def _build_child_nodes(splits: pd.DataFrame) -> pd.DataFrame:
    left_counts = splits[["left_stayers", "left_leavers"]].to_numpy()
    sides = enumerate(
        [left_counts, splits[["stayers", "leavers"]].to_numpy() - left_counts]
    )
    leaves = splits.assign(term=-1, bin=-1, depth=splits["depth"] + 1)
    return pd.concat(
        leaves.assign(place=2 * splits["place"] + i, stayers=c[:, 0], leavers=c[:, 1])
        for i, c in sides
    )


def grow_levels(
    blocks_df: DataFrame,
    config: GrowthConfig,
    n_rows: int,
    n_trees: int,
    max_depth: int,
    min_rows: int = 0,
) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """Grow trees level by level and return their nodes and each level's split rules.

    Growth stops at ``max_depth``, or once no node has more than ``min_rows`` rows.
    """
    frontier = pd.DataFrame({"tree": range(n_trees), "place": 0})
    split_rules = []
    levels = []
    max_subtraction_nodes = (
        n_rows // max(blocks_df.rdd.getNumPartitions(), 1) // MIN_ROWS_TO_SUBTRACT
    )
    subtraction_depth = min(
        max_subtraction_nodes.bit_length(), MAX_SUBTRACTED_LEVELS, max_depth
    )
    level_df = None
    while True:
        trees = frontier["tree"].unique().tolist()
        if len(split_rules) < subtraction_depth:
            level_df = _grow_level_by_subtraction(
                blocks_df,
                config,
                trees,
                split_rules,
                level_df,
                len(split_rules) + 1 == subtraction_depth,
            )
            nodes = level_df.drop("counts").toArrow().to_pandas()
        else:
            nodes = _level_nodes(blocks_df, config, trees, split_rules)
        # Rows in a leaf are still routed to deeper levels, so join with the frontier to drop nonexistent nodes.
        levels.append(nodes.merge(frontier[["tree", "place"]]))
        splits = levels[-1][levels[-1]["term"] >= 0]
        split_rules.append(
            np.tile(
                np.array([[0], [NO_SPLIT], [0]], np.int16),
                (n_trees, 1, 1 << len(split_rules)),
            )
        )
        smaller_side = (
            2 * (splits["left_stayers"] + splits["left_leavers"])
            > splits["stayers"] + splits["leavers"]
        )
        level_rules = np.column_stack(
            [splits["term"], 2 * splits["bin"] + 1, smaller_side]
        )
        split_rules[-1][splits["tree"], :, splits["place"]] = level_rules
        frontier = _build_child_nodes(splits)
        if (
            len(split_rules) >= max_depth
            or (frontier["stayers"] + frontier["leavers"] <= min_rows).all()
        ):
            return pd.concat([*levels, frontier], ignore_index=True), split_rules


def finalize_nodes(
    nodes: pd.DataFrame, edges: list[np.ndarray], weights: np.ndarray
) -> pd.DataFrame:
    """Compute node IDs, thresholds and risks. ``term`` is the split term's index, or the term count for a leaf."""
    is_split = nodes["term"] >= 0
    id_offset = (nodes["tree"] + 1) * 2**32
    heap_idx = 2 ** nodes["depth"] + nodes["place"]
    thresholds = np.array([np.pad(e, (0, N_BINS - len(e))) for e in edges])
    return pd.DataFrame(
        {
            "node_id": id_offset + heap_idx,
            "tree_id": nodes["tree"] + 1,
            "left_id": id_offset + np.where(is_split, 2 * heap_idx, heap_idx),
            "right_id": id_offset + np.where(is_split, 2 * heap_idx + 1, heap_idx),
            "cover": nodes["stayers"] + nodes["leavers"],
            "term": nodes["term"].where(is_split, len(edges)),
            "threshold": thresholds[nodes["term"], nodes["bin"]],
            "node_risk": nodes["leavers"]
            / (nodes["leavers"] + nodes["stayers"] * weights[0] / weights[1]),
        }
    )


def grow_forest(
    df: DataFrame,
    terms: Sequence[Term],
    key: str,
    label_counts: Mapping[int, int],
    n_trees: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> pd.DataFrame:
    """Train a class-balanced random forest and return its nodes in the format of :func:`finalize_nodes`."""
    n_rows = sum(label_counts.values())
    blocks_df, edges = bin_rows(df, terms, key, n_rows)
    config = build_growth_config(edges, label_counts, min_leaf, 0, True, seed)
    return finalize_nodes(
        grow_levels(blocks_df, config, n_rows, n_trees, max_depth)[0],
        edges,
        config.weights,
    )
