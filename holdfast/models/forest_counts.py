"""Per-node label histograms over one task's binned rows.

A tree's ``split_rules`` hold one array per level, with each node's split term, the largest cell value that goes left,
and the side of its smaller child. The node at index ``i`` of a level has its children at ``2 * i`` and ``2 * i + 1``.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Sentinel threshold above every cell value, so all rows go left.
NO_SPLIT = 255
# Rows processed per chunk, sized to fit in the CPU cache.
CHUNK_ROWS = 10_000
MAX_CODES = 256

BootstrapSample = tuple[np.ndarray, np.ndarray, np.ndarray]


def _bundle_terms(
    columns: np.ndarray, n_bins: np.ndarray
) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Group terms into bundles whose cell combinations can be dictionary-encoded in one byte.

    For each bundle, yield the code of every row and a code-to-cell lookup for each term.
    """
    codes, lookups = np.zeros(columns.shape[1], np.uint8), {}
    for term in np.argsort(n_bins, kind="stable").tolist():
        n_cells = 2 * int(n_bins[term])
        joint_codes = codes * np.uint16(n_cells) + columns[term]
        is_seen = np.bincount(joint_codes) > 0
        if is_seen.sum() > MAX_CODES:
            yield codes, lookups
            codes, lookups = columns[term], {term: np.arange(n_cells)}
        else:
            prev_codes, cells = np.divmod(np.flatnonzero(is_seen), n_cells)
            codes = (is_seen.cumsum() - 1).astype(np.uint8)[joint_codes]
            lookups = {
                prev_term: lookup[prev_codes] for prev_term, lookup in lookups.items()
            } | {term: cells}
    yield codes, lookups


class TaskRows:
    """One task's binned rows: ``tickets`` holds row hashes and ``cells`` holds ``2 * bin + label`` for each term."""

    def __init__(self, batches: Iterator[pa.RecordBatch], n_bins: np.ndarray) -> None:
        hash_buffer = bytearray()
        cell_buffer = bytearray()
        for block in (row for batch in batches for row in batch.to_struct_array()):
            hash_buffer += block["tickets"].as_py()
            cell_buffer += block["cells"].as_py()
        self.tickets = np.frombuffer(hash_buffer, np.uint64)
        self._n_bins = n_bins
        self.cells = np.frombuffer(cell_buffer, np.uint8).reshape(-1, len(n_bins))

    def placed(
        self, sample_weights: np.ndarray, split_rules: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route rows with a nonzero weight through ``split_rules``, yielding row and node indices in chunks."""
        split_rules = [
            (level[0].astype(np.intp), level[1].astype(np.uint8))
            for level in split_rules
        ]
        for start in range(0, len(sample_weights), CHUNK_ROWS):
            row_idx = start + np.flatnonzero(
                sample_weights[start : start + CHUNK_ROWS] > 0
            )
            row_offsets = row_idx * len(self._n_bins)
            node_idx = np.zeros_like(row_idx)
            for terms, thresholds in split_rules:
                node_idx += node_idx + (
                    self.cells.take(row_offsets + terms.take(node_idx))
                    > thresholds.take(node_idx)
                )
            yield row_idx, node_idx

    def drawn_counts(
        self,
        sample_weights: np.ndarray,
        split_rules: list[np.ndarray],
        term_sample: BootstrapSample,
    ) -> np.ndarray:
        """Return weighted row counts by node, sampled term, bin and label for the level below ``split_rules``."""
        sampled_terms, sizes, offsets = term_sample
        counts = np.zeros(2 * sizes.sum())
        count_offsets = 2 * offsets.T.copy()
        sampled_terms = sampled_terms.T.copy()
        for row_idx, node_idx in self.placed(sample_weights, split_rules):
            weights = sample_weights.take(row_idx).astype(float)
            row_offsets = row_idx * len(self._n_bins)
            for terms, term_offsets in zip(sampled_terms, count_offsets):
                np.add.at(
                    counts,
                    term_offsets.take(node_idx)
                    + self.cells.take(row_offsets + terms.take(node_idx)),
                    weights,
                )
        return counts.astype(np.int32)

    def lighter_counts(
        self,
        weight_fn: Callable[[np.ndarray], np.ndarray],
        split_rules: list[np.ndarray],
    ) -> np.ndarray:
        """Return weighted row counts by term, bin and label for the smaller child of each last-level split.

        If ``split_rules`` is empty, return the counts for the root.
        """
        (codes, decoders), (row_idx, row_parents) = self._bundled, self._lighter_rows(
            split_rules
        )
        n_parents = 1 << max(len(split_rules) - 1, 0)
        histograms = [
            np.zeros(n_parents * len(indicators)) for _, indicators in decoders
        ]
        for chunk in np.split(
            row_idx, range(2 * CHUNK_ROWS, len(row_idx), 2 * CHUNK_ROWS)
        ):
            sample_weights = weight_fn(self.tickets.take(chunk))
            in_bag_idx = np.flatnonzero(sample_weights > 0)
            chunk = chunk.take(in_bag_idx)
            weights = sample_weights.take(in_bag_idx).astype(float)
            parent_idx = row_parents.take(chunk)
            chunk_codes = codes.take(chunk, axis=0).T.astype(np.uint16, order="C")
            chunk_codes *= n_parents
            chunk_codes += parent_idx
            for histogram, bundle_codes in zip(histograms, chunk_codes):
                histogram += np.bincount(bundle_codes, weights, len(histogram))
        counts = np.empty((2 * self._n_bins.sum(), n_parents), np.int32)
        for histogram, (positions, indicators) in zip(histograms, decoders):
            counts[positions] = indicators.T @ histogram.reshape(-1, n_parents)
        return counts.T

    def _columns(self) -> np.ndarray:
        columns = np.empty(self.cells.T.shape, np.uint8)
        for start in range(0, len(self.cells), CHUNK_ROWS):
            columns[:, start : start + CHUNK_ROWS] = self.cells[
                start : start + CHUNK_ROWS
            ].T
        return columns

    @cached_property
    def _bundled(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Each row's bundle codes, and a decoder per bundle: its histogram positions and code-to-cell indicators."""
        codes = []
        decoders = []
        ends = 2 * self._n_bins.cumsum()
        for bundle_codes, lookups in _bundle_terms(self._columns(), self._n_bins):
            positions = [
                np.arange(ends[term] - 2 * self._n_bins[term], ends[term])
                for term in lookups
            ]
            indicators = [
                np.eye(2 * self._n_bins[term])[cells] for term, cells in lookups.items()
            ]
            codes.append(bundle_codes)
            decoders.append((np.concatenate(positions), np.hstack(indicators)))
        return np.array(codes).T.copy(), decoders

    @cached_property
    def _goes_right(self) -> list[list[np.ndarray]]:
        """A bitmap of the rows that go right, for each term and candidate split bin."""
        columns = zip(self._columns(), self._n_bins.tolist())
        return [
            [np.packbits(cells > 2 * split_bin + 1) for split_bin in range(size - 1)]
            for cells, size in columns
        ]

    def _lighter_rows(
        self, split_rules: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that the last level routes to a smaller child, and every row's node index in that level."""
        n_rows, split_rules = len(self.tickets), [
            level.T.tolist() for level in split_rules
        ]
        row_parents = np.zeros(n_rows, np.uint8)
        bitmaps = np.zeros((len(split_rules), -(-n_rows // 8)), np.uint8)
        if not split_rules:
            return np.arange(n_rows), row_parents
        stack = [(0, 0, ~bitmaps[0])]
        while stack:
            depth, node_idx, row_mask = stack.pop()
            (term, threshold, smaller_side), level_bitmap = (
                split_rules[depth][node_idx],
                bitmaps[depth],
            )
            if threshold != NO_SPLIT:
                right_mask = row_mask & self._goes_right[term][threshold // 2]
                row_mask ^= right_mask
                if depth + 1 < len(split_rules):
                    level_bitmap |= right_mask
                    stack += [
                        (depth + 1, 2 * node_idx, row_mask),
                        (depth + 1, 2 * node_idx + 1, right_mask),
                    ]
                else:
                    level_bitmap |= right_mask if smaller_side else row_mask
        for level_bitmap in bitmaps[:-1]:
            row_parents += row_parents
            row_parents += np.unpackbits(level_bitmap, count=n_rows)
        return (
            np.flatnonzero(np.unpackbits(bitmaps[-1], count=n_rows).view(bool)),
            row_parents,
        )
