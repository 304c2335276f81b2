"""Per-batch helpers that compute predictions and Shapley values for fitted trees."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

NEGLIGIBLE = 1e-12
# One tree's lookup tables use up to 46 MB at this depth and grow fourfold with each additional level.
MAX_LOOKUP_DEPTH = 10
# Records per traversal chunk, sized so that the working arrays fit in the CPU cache.
CHUNK_ROWS = 5000
# Bitset scoring evaluates every condition and node for every record, so it suits shallow trees with shared conditions.
MAX_FULL_DEPTH = 10
MAX_FULL_TREES = 4096
MAX_SHARED_TESTS = 8192


class TreeNodes(NamedTuple):
    """Trees stored as parallel arrays.

    ``children`` holds the indices of each node's left and right child; a leaf points to itself.
    ``input_row`` is twice the node's split column index, plus 1 if missing values go right.
    """

    roots: np.ndarray
    children: np.ndarray
    input_row: np.ndarray
    threshold: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    depth: int


def _encode_missing_values(x: np.ndarray) -> np.ndarray:
    """Encode each column of ``x`` as two rows, replacing NaN with -inf in the first and +inf in the second."""
    is_missing = np.isnan(x.T)
    return np.stack(
        [np.where(is_missing, -np.inf, x.T), np.where(is_missing, np.inf, x.T)], axis=1
    ).reshape(-1, len(x))


def leaf_sums(nodes: TreeNodes, x: np.ndarray) -> np.ndarray:
    """Sum each record's leaf values across all trees."""
    flat_inputs = _encode_missing_values(x).ravel()
    record_indices = np.arange(len(x))
    sums = np.zeros(len(x))
    for root in nodes.roots:
        node_ids = np.full(len(x), root)
        for _ in range(nodes.depth):
            goes_right = (
                flat_inputs[nodes.input_row[node_ids] * len(x) + record_indices]
                > nodes.threshold[node_ids]
            )
            node_ids = nodes.children.ravel()[2 * node_ids + goes_right]
        sums += nodes.value[node_ids]
    return sums


class PaddedTrees(NamedTuple):
    """Trees padded to a uniform depth, with their deduplicated split conditions.

    ``tests`` has one array per level, listing each tree's nodes with all left children before all right children.
    """

    input_row: np.ndarray
    threshold: np.ndarray
    tests: list[np.ndarray]
    values: np.ndarray

    def leaf_sums(self, x: np.ndarray) -> np.ndarray:
        """Compute the same result as :func:`leaf_sums`, tracking the records at each node in a bitset."""
        inputs = np.ascontiguousarray(_encode_missing_values(x))
        depth = len(self.tests)
        sums = np.zeros(len(x))
        outcomes = np.array(
            [
                np.packbits(inputs[row] > threshold)
                for row, threshold in zip(self.input_row, self.threshold)
            ]
        )
        node_masks, path_bits = (
            np.empty((n, outcomes.shape[1]), np.uint8) for n in (1 << depth, depth)
        )
        powers = 2 ** np.arange(depth, dtype=np.float32)
        for tree, leaf_values in enumerate(self.values):
            node_masks[0] = 0xFF
            for level, condition_ids in enumerate(self.tests):
                left = node_masks[: 1 << level]
                right = node_masks[1 << level : 2 << level]
                outcomes.take(condition_ids[tree], axis=0, out=right, mode="clip")
                right &= left
                left ^= right
                np.bitwise_or.reduce(right, out=path_bits[level])
            leaf_indices = powers @ np.unpackbits(
                path_bits, axis=1, count=len(x)
            ).astype(np.float32)
            sums += leaf_values.take(leaf_indices.astype(np.intp))
        return sums


def build_padded_trees(nodes: TreeNodes) -> PaddedTrees | None:
    """Pad the trees for bitset scoring, or return None if they have no splits or exceed the size limits."""
    if not 0 < nodes.depth <= MAX_FULL_DEPTH or len(nodes.roots) > MAX_FULL_TREES:
        return None
    thresholds, ranks = np.unique(nodes.threshold, return_inverse=True)
    conditions, condition_ids = np.unique(
        nodes.input_row * len(thresholds) + ranks, return_inverse=True
    )
    if len(conditions) > MAX_SHARED_TESTS:
        return None
    node_ids = nodes.roots[:, None]
    level_conditions = []
    for _ in range(nodes.depth):
        level_conditions.append(condition_ids[node_ids])
        node_ids = np.hstack([nodes.children[node_ids, 0], nodes.children[node_ids, 1]])
    return PaddedTrees(
        conditions // len(thresholds),
        thresholds[conditions % len(thresholds)],
        level_conditions,
        nodes.value[node_ids],
    )


def _compute_cover_fractions(
    nodes: TreeNodes, root: int, n_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each split, and the cover fraction that meets all conditions on its column before and after it."""
    level = np.array([root])
    fractions = np.ones((1, n_columns))
    results = []
    while len(level):
        is_split = nodes.children[level, 0] != level
        level = level[is_split]
        fractions = fractions[is_split]
        indices = np.arange(len(level))
        columns = nodes.input_row[level] // 2
        children = nodes.children[level]
        before = fractions[indices, columns]
        after = nodes.cover[children] * (before / nodes.cover[level])[:, None]
        results.append((level, before, after))
        fractions = np.repeat(fractions[:, None], 2, axis=1)
        fractions[indices, :, columns] = after
        level = children.ravel()
        fractions = fractions.reshape(children.size, n_columns)
    return tuple(map(np.concatenate, zip(*results)))


def _build_split_tables(
    nodes: TreeNodes, root: int, n_columns: int, t: np.ndarray, weights: np.ndarray
) -> dict[int, tuple]:
    """Build each split's path probability factors and the contribution coefficients for its column.

    Both depend only on whether the record goes left, goes right, or failed an earlier condition on the column.
    """
    splits, before, after = _compute_cover_fractions(nodes, root, n_columns)
    before = before[:, None, None, None]
    after = after[:, None, :, None]
    match_before = np.array([1.0, 1.0, 0.0])[:, None, None]
    match_after = np.eye(3, 2)[..., None]
    old_factor = t * match_before + (1 - t) * before
    new_factor = t * match_after + (1 - t) * after
    children = nodes.children[splits]
    leaf_values = np.where(
        nodes.children[children, 0] == children, nodes.value[children], 1.0
    )[:, None, :, None]
    coeffs = weights * (
        (match_after - after) / new_factor - (match_before - before) / old_factor
    )
    shape = len(splits), 3, 2 * len(t)
    return dict(
        zip(
            splits.tolist(),
            zip(
                (leaf_values * new_factor / old_factor).reshape(shape),
                coeffs.reshape(shape),
            ),
        )
    )


class _TreeTraversal(NamedTuple):
    """Traversal of one tree, with callbacks that return a split's branch decisions and contribution accumulator."""

    nodes: TreeNodes
    tables: dict[int, tuple]
    goes_right: Callable[[int], np.ndarray]
    credited: Callable[[int], np.ndarray]

    def visit(
        self, node: int, path_probs: np.ndarray, path_matches: dict[int, np.ndarray]
    ) -> None:
        """Accumulate a subtree's contributions and overwrite ``path_probs`` with its probability-weighted leaf sum."""
        (factors, coeffs), column = (
            self.tables[node],
            int(self.nodes.input_row[node]) // 2,
        )
        indicators = _cases(path_matches.get(column, 1.0), self.goes_right(node))
        flat_values = factors.T @ indicators
        child_values = flat_values.reshape(2, *path_probs.shape)
        child_values *= path_probs
        for side, child in enumerate(self.nodes.children[node].tolist()):
            if child in self.tables:
                self.visit(
                    child, child_values[side], path_matches | {column: indicators[side]}
                )
        self.credit(node, np.einsum("cr,cr->r", coeffs @ flat_values, indicators))
        np.add(*child_values, out=path_probs)

    def credit(self, node: int, contributions: np.ndarray) -> None:
        acc = self.credited(node)
        acc += contributions


def _cases(so_far: np.ndarray | float, goes_right: np.ndarray) -> np.ndarray:
    """Return indicators for going left, going right, and having failed an earlier condition on the column."""
    indicators = np.empty((3, len(goes_right)))
    np.multiply(so_far, goes_right, out=indicators[1])
    indicators[0], indicators[2] = so_far - indicators[1], 1 - so_far
    return indicators


def _build_record_traversal(
    nodes: TreeNodes,
    tables: dict[int, tuple],
    inputs: np.ndarray,
    contributions: np.ndarray,
) -> _TreeTraversal:
    input_rows = nodes.input_row
    return _TreeTraversal(
        nodes,
        tables,
        lambda split: inputs[input_rows[split]] > nodes.threshold[split],
        lambda split: contributions[input_rows[split] // 2],
    )


def _get_shallow_subtree(
    nodes: TreeNodes, tables: dict[int, tuple], node: int
) -> list[int] | None:
    """Return the splits of the subtree rooted at ``node``, or None if they span more than two levels."""
    if node not in tables:
        return []
    child_splits = [child for child in nodes.children[node].tolist() if child in tables]
    return (
        None
        if any(
            child in tables for child in nodes.children[child_splits].ravel().tolist()
        )
        else [node, *child_splits]
    )


def _build_subtree_tables(
    nodes: TreeNodes,
    tables: dict[int, tuple],
    node: int,
    path_probs: np.ndarray,
    path_coeffs: np.ndarray,
    path_matches: dict,
) -> dict[int, tuple]:
    """Map each shallow subtree to its splits and a lookup table of ancestor and subtree contributions by pattern.

    A pattern has one decision bit per split, with the root as the least significant bit. For each ancestor pattern,
    ``path_probs`` holds the probabilities of reaching ``node`` and ``path_coeffs`` holds the fraction of the
    subtree's value attributed to each ancestor.
    """
    n_ancestors, n_points, n_patterns = path_coeffs.shape
    if (splits := _get_shallow_subtree(nodes, tables, node)) is not None:
        subtree_bits, ancestor_bits = np.divmod(
            np.arange(n_patterns << len(splits)), n_patterns
        )
        table = np.zeros((nodes.depth + 1, len(subtree_bits)))
        path_probs = path_probs.take(ancestor_bits, axis=1)
        columns = path_matches.keys() & set((nodes.input_row[splits] // 2).tolist())
        if bit_index := {split: bit for bit, split in enumerate(splits)}:
            traversal = _TreeTraversal(
                nodes,
                tables,
                lambda split: subtree_bits >> bit_index[split] & 1,
                lambda split: table[n_ancestors + bit_index[split]],
            )
            traversal.visit(
                node,
                path_probs,
                {
                    column: path_matches[column][
                        ancestor_bits % len(path_matches[column])
                    ]
                    for column in columns
                },
            )
        contributions = np.einsum(
            "stp,top->sop", path_coeffs, path_probs.reshape(n_points, -1, n_patterns)
        )
        table[:n_ancestors] = contributions.reshape(n_ancestors, len(subtree_bits))
        return {node: (splits, table.T.copy())}
    column = int(nodes.input_row[node]) // 2
    subtree_tables = {}
    match_before = (
        np.resize(path_matches[column], 2 * n_patterns)
        if column in path_matches
        else 1.0
    )
    indicators = _cases(match_before, np.arange(2 * n_patterns) >= n_patterns)
    factors, contributions = (
        (matrix.T @ indicators).reshape(2, n_points, -1) for matrix in tables[node]
    )
    path_probs = np.concatenate([path_probs, path_probs], axis=1)
    path_coeffs = np.concatenate([path_coeffs, path_coeffs], axis=2)
    for side, child in enumerate(nodes.children[node].tolist()):
        child_state = path_probs * factors[side], np.concatenate(
            [path_coeffs, contributions[side, None]]
        )
        subtree_tables |= _build_subtree_tables(
            nodes,
            tables,
            child,
            *child_state,
            path_matches | {column: indicators[side]},
        )
    return subtree_tables


def _accumulate_contributions(
    traversal: _TreeTraversal,
    subtree_tables: dict[int, tuple],
    node: int,
    depth: int,
    patterns: np.ndarray | int,
) -> np.ndarray:
    """Accumulate a subtree's contributions. The first ``depth`` columns of the result belong to its ancestors."""
    splits, table = subtree_tables.get(node, ([node], None))
    for bit, split in enumerate(splits, depth):
        patterns = patterns + traversal.goes_right(split) * np.uint16(1 << bit)
    if table is None:
        left, right = traversal.nodes.children[node].tolist()
        contributions = _accumulate_contributions(
            traversal, subtree_tables, left, depth + 1, patterns
        )
        contributions += _accumulate_contributions(
            traversal, subtree_tables, right, depth + 1, patterns
        )
    else:
        contributions = table.take(patterns, axis=0)
    for bit, split in enumerate(splits, depth):
        traversal.credit(split, contributions[:, bit])
    return contributions


def compute_shapley_values(nodes: TreeNodes, x: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values of :func:`leaf_sums` for each record and column of ``x``.

    If each column is observed with probability ``t``, the probability that a record reaches a leaf is a
    product of one factor per column on the path: ``t * match + (1 - t) * fraction``, where ``match``
    indicates whether the record meets all the path's conditions on that column and ``fraction`` is the
    fraction of the training cover that does. A Shapley value is the integral over ``t`` of the derivative
    with respect to that column's probability (Owen, "Multilinear Extensions of Games", 1972). The integrand
    is a polynomial of degree less than the depth, so Gauss-Legendre quadrature with a few points is exact
    and needs one visit per node.

    The contribution of the last two levels of a branch depends only on a record's decisions in that subtree and
    its ancestors. When records far outnumber these decision patterns, contributions are precomputed in lookup tables.
    """
    points, weights = np.polynomial.legendre.leggauss(max((nodes.depth + 1) // 2, 1))
    t, weights = (points + 1) / 2, weights / 2
    shapley_values = np.zeros(x.T.shape)
    boundaries = range(CHUNK_ROWS, len(x), CHUNK_ROWS)
    chunks = list(
        zip(
            map(_encode_missing_values, np.split(x, boundaries)),
            np.split(shapley_values, boundaries, axis=1),
        )
    )
    use_lookup = nodes.depth <= MAX_LOOKUP_DEPTH and len(x) >= 8 << nodes.depth
    for root in nodes.roots.tolist():
        tables = _build_split_tables(nodes, root, x.shape[1], t, weights)
        if tables and use_lookup:
            subtree_tables = _build_subtree_tables(
                nodes, tables, root, np.ones((len(t), 1)), np.ones((0, len(t), 1)), {}
            )
            for inputs, contributions in chunks:
                _accumulate_contributions(
                    _build_record_traversal(nodes, tables, inputs, contributions),
                    subtree_tables,
                    root,
                    0,
                    0,
                )
        elif tables:
            for inputs, contributions in chunks:
                _build_record_traversal(nodes, tables, inputs, contributions).visit(
                    root, np.ones((len(t), contributions.shape[1])), {}
                )
    return shapley_values.T
