import gc
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions.matrices import map_to_arrays
from holdfast.models import tree_paths
from holdfast.models.tree_paths import TreeNodes, compute_shapley_values


def make_unbalanced_tree(depth: int, n_columns: int) -> TreeNodes:
    rng = np.random.default_rng(depth)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    is_leaf = (node_ids >= 2**depth - 1) | (
        (node_ids > 1) & (rng.random(len(node_ids)) < 0.15)
    )
    children = np.where(
        is_leaf[:, None], node_ids[:, None], 2 * node_ids[:, None] + [1, 2]
    )
    cover = rng.integers(1, 50, len(node_ids)).astype(float)
    for node_id in node_ids[~is_leaf][::-1]:
        cover[node_id] = cover[children[node_id]].sum()
    threshold, value = rng.random((2, len(node_ids)))
    return TreeNodes(
        node_ids[:1],
        children,
        rng.integers(2 * n_columns, size=len(node_ids)),
        threshold,
        cover,
        value,
        depth,
    )


def test_batch_arrays_are_freed_without_garbage_collection():
    nodes = make_unbalanced_tree(3, 4)
    x = np.random.default_rng(0).random((20, 4))
    gc.disable()
    try:
        array_refs = weakref.ref(x), weakref.ref(compute_shapley_values(nodes, x).base)
        del x
        assert all(ref() is None for ref in array_refs)
    finally:
        gc.enable()


@pytest.mark.parametrize("depth", [1, 2, 3, 6, 9])
def test_shapley_lookup_matches_tree_traversal_for_large_batches(depth, monkeypatch):
    nodes = make_unbalanced_tree(depth, 5)
    x = np.random.default_rng(0).random((12_000, 5))
    x[x < 0.05] = np.nan
    row_counts, original_cases = [], tree_paths._cases
    monkeypatch.setattr(
        tree_paths,
        "_cases",
        lambda acc, right: row_counts.append(len(right)) or original_cases(acc, right),
    )
    lookup_values = compute_shapley_values(nodes, x)
    n_rows_with_lookups = sum(row_counts)
    monkeypatch.setattr(tree_paths, "MAX_LOOKUP_DEPTH", 0)
    np.testing.assert_allclose(
        lookup_values, compute_shapley_values(nodes, x), atol=1e-13
    )
    assert n_rows_with_lookups < sum(row_counts) / 10


def test_small_batches_are_concatenated_and_results_stay_aligned_with_rows(
    spark, many_batches
):
    input_col = F.array(F.col("id").cast("double"))
    result_col = map_to_arrays(
        input_col, lambda x: np.column_stack([x, np.full(len(x), len(x))]), 50
    )
    rows = spark.range(0, 110, 1, 1).select("id", result_col).collect()
    assert [tuple(row) for row in rows] == [
        (n, [n, 51 if n < 102 else 8]) for n in range(110)
    ]
