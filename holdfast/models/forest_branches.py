"""Distributed training of deep trees. The node count grows with the data, so nodes stay in a Spark DataFrame.

The upper levels are grown one pass at a time, until every node is small enough. Rows are then grouped by tree and
node, and a single task finishes each subtree (Panda et al., "PLANET: Massively Parallel Learning of Tree
Ensembles", 2009).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.models.forest_counts import NO_SPLIT, TaskRows
from holdfast.models.forest_levels import (
    NODE_SCHEMA,
    GrowthConfig,
    best_splits,
    grow_levels,
    node_rows,
)
from holdfast.operators.reshape import stack
from holdfast.sources.workspace import compact_and_cleanup

BRANCH_ROWS = 200_000
# Each level allocates histograms for every possible node, so subtrees start by this depth regardless of their size.
MAX_UPPER_LEVELS = 14
# Each tree needs its own copy of the rows, so trees are trained in batches that each shuffle about this many cells.
CELLS_PER_TURN = 1 << 29


def _split_rows_by_branch(
    task_rows: TaskRows, copies: np.ndarray, tree: int, split_rules: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch of the task's rows for each subtree rooted just below ``split_rules``."""
    row_idx, node_idx = map(np.concatenate, zip(*task_rows.placed(copies, split_rules)))
    order = np.argsort(node_idx, kind="stable")
    node_idx, group_starts = np.unique(node_idx[order], return_index=True)
    for root_idx, group in zip(
        node_idx.tolist(), np.split(row_idx[order], group_starts[1:])
    ):
        if split_rules[-1][1, root_idx // 2] != NO_SPLIT:
            data = {
                "cells": [task_rows.cells.take(group, axis=0).tobytes()],
                "copies": [copies.take(group).tobytes()],
            }
            yield pa.record_batch({"tree": [tree], "place": [root_idx]} | data)


def _grow_branch(
    cells: np.ndarray,
    copies: np.ndarray,
    config: GrowthConfig,
    tree: int,
    place: int,
    depths: range,
) -> pa.Table:
    """Grow the subtree rooted at node index ``place`` of level ``depths[0]`` and return its nodes."""
    row_offsets = np.arange(0, len(cells), len(config.n_bins))
    row_nodes = np.zeros(len(copies), np.intp)
    node_idx, levels = np.array([place]), []
    for depth in depths:
        sampled_terms, sizes, offsets = term_sample = config.draw(
            len(node_idx), tree, depth + 1, place + 1
        )
        counts = np.zeros(2 * sizes.sum(), np.int64)
        for terms, term_offsets in zip(sampled_terms.T, 2 * offsets.T):
            np.add.at(
                counts,
                term_offsets.take(row_nodes)
                + cells.take(row_offsets + terms.take(row_nodes)),
                copies,
            )
        terms, split_bins, *label_counts = best_splits(counts, term_sample, config)
        is_split = (terms >= 0) & (depth < depths[-1])
        levels.append(
            node_rows(
                tree,
                depth,
                node_idx,
                [*np.where(is_split, [terms, split_bins], -1), *label_counts],
            )
        )
        if not is_split.any():
            break
        active_idx = np.flatnonzero(is_split.take(row_nodes))
        row_offsets = row_offsets.take(active_idx)
        copies = copies.take(active_idx)
        row_nodes = row_nodes.take(active_idx)
        is_right = cells.take(
            row_offsets + terms.take(row_nodes)
        ) // 2 > split_bins.take(row_nodes)
        row_nodes = (2 * is_split.cumsum() - 2).take(row_nodes) + is_right
        node_idx = (2 * node_idx[is_split, None] + [0, 1]).ravel()
    return pa.concat_tables(levels).combine_chunks()


def grow_deep_trees(
    blocks_df: DataFrame,
    config: GrowthConfig,
    n_rows: int,
    n_trees: int,
    max_depth: int,
) -> DataFrame:
    """Train ``n_trees`` trees on binned rows and return their nodes with the schema :data:`NODE_SCHEMA`."""
    spark = blocks_df.sparkSession
    upper_nodes, split_rules = grow_levels(
        blocks_df,
        config,
        n_rows,
        n_trees,
        min(max_depth, MAX_UPPER_LEVELS),
        BRANCH_ROWS,
    )
    rules_bc = spark.sparkContext.broadcast(split_rules)
    depths = range(len(split_rules), max_depth + 1)

    def grow_subtree(group: pa.Table) -> pa.Table:
        cells, copies = (
            np.frombuffer(b"".join(group[name].to_pylist()), np.uint8)
            for name in ("cells", "copies")
        )
        tree = group["tree"][0].as_py()
        root_idx = group["place"][0].as_py()
        return _grow_branch(
            cells, copies.astype(np.int64), config, tree, root_idx, depths
        )

    def grow_tree_batch(trees: range) -> DataFrame:
        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = TaskRows(batches, config.n_bins)
            for tree in trees if len(rows.tickets) else []:
                yield from _split_rows_by_branch(
                    rows,
                    config.copies(rows.tickets, tree),
                    tree,
                    [r[tree] for r in rules_bc.value],
                )

        routed_df = blocks_df.mapInArrow(
            route_rows, "tree long, place long, cells binary, copies binary"
        )
        return compact_and_cleanup(
            routed_df.groupBy("tree", "place").applyInArrow(grow_subtree, NODE_SCHEMA)
        )

    batch_size = max(CELLS_PER_TURN // (n_rows * len(config.n_bins)), 1)
    subtree_dfs = [
        grow_tree_batch(range(n_trees)[i : i + batch_size])
        for i in range(0, n_trees, batch_size)
    ]
    upper_nodes = pa.Table.from_pandas(
        upper_nodes[upper_nodes["depth"] < len(split_rules)], preserve_index=False
    )
    return stack([spark.createDataFrame(upper_nodes, NODE_SCHEMA), *subtree_dfs])
