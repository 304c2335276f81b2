"""Deficit round-robin over token queues (Shreedhar and Varghese, 1996), computed independently by each task.

In each round, every queue is credited its share of one window and sends as many whole tokens as its credit
covers. The remainder, its deficit, carries over to the next round. When a queue is exhausted, its share is
redistributed to the others. A queue's cumulative credit after any round has a closed form, so a task can
compute the deficits from earlier windows and other partitions without replaying them.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.words import differs_from_previous, expand


class Pieces(NamedTuple):
    """Document pieces: each piece's row index, token range in its document, and position in the packed stream."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray


class RoundRobinScheduler:
    """Deficit round-robin scheduler for token queues with the given sizes and positive weights.

    A queue whose share of a window is below ``min_turn`` tokens accumulates credit until it can send that many.
    """

    def __init__(
        self, sizes: np.ndarray, weights: np.ndarray, window: int, min_turn: int
    ) -> None:
        self.sizes, self.window = sizes, window
        self._shares = weights / weights.sum()
        self._grains = np.where(window * self._shares < min_turn, min_turn, 1)
        self._least_turns = np.maximum(
            self._grains, (window * self._shares).astype(np.int64) - 1
        )
        self._n_rounds = -(-int(sizes.sum()) // window)
        # Credit per unit of share is piecewise linear in the tokens sent, with a breakpoint where a queue is exhausted.
        self._dry_levels = np.unique(np.append(sizes / self._shares, 0.0))
        self._dry_totals = np.minimum(
            np.outer(self._dry_levels, self._shares), sizes
        ).sum(axis=1)

    def sent(self, queues: np.ndarray | int, n_rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent after ``n_rounds`` rounds."""
        return self._sent_at(queues, self._level(n_rounds))

    def _level(self, n_rounds: np.ndarray) -> np.ndarray:
        credit_level = np.interp(
            n_rounds * float(self.window), self._dry_totals, self._dry_levels
        )
        return np.where(n_rounds >= self._n_rounds, np.inf, credit_level)

    def _sent_at(
        self, queues: np.ndarray | int, credit_level: np.ndarray
    ) -> np.ndarray:
        sizes = self.sizes[queues]
        credit = np.minimum(self._shares[queues] * credit_level, sizes).astype(np.int64)
        return np.where(credit == sizes, sizes, credit - credit % self._grains[queues])

    def _round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Binary search for the 0-based round in which each queue sends the token at the given offset."""
        rounds = np.zeros(len(token_offsets), np.int64)
        for bit in reversed(range(self._n_rounds.bit_length())):
            candidate_rounds = rounds + (1 << bit)
            rounds = np.where(
                self.sent(queues, candidate_rounds) <= token_offsets,
                candidate_rounds,
                rounds,
            )
        return rounds

    def _turns(
        self, queues: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split documents into pieces that are each sent in a single turn of their queue."""
        # Sampling tokens with a stride of the queue's shortest turn hits every round in which it sends any.
        strides = self._least_turns[queues]
        rows, steps = expand((lengths - 1) // strides + 2)
        rounds = self._round_of(
            queues[rows],
            doc_offsets[rows] + np.minimum(steps * strides[rows], lengths[rows] - 1),
        )
        is_new_turn = differs_from_previous(rows, rounds)
        rows = rows[is_new_turn]
        rounds = rounds[is_new_turn]

        turn_queues = queues[rows]
        level_before = self._level(rounds)
        level_after = self._level(rounds + 1)
        starts = np.maximum(self._sent_at(turn_queues, level_before), doc_offsets[rows])
        ends = np.minimum(
            self._sent_at(turn_queues, level_after), (doc_offsets + lengths)[rows]
        )
        positions = starts.copy()
        for queue in range(len(self.sizes)):
            positions += np.where(
                queue == turn_queues,
                0,
                self._sent_at(
                    queue, np.where(queue < turn_queues, level_after, level_before)
                ),
            )
        return Pieces(rows, starts - doc_offsets[rows], ends - starts, positions)

    def place(
        self, queues: np.ndarray, doc_offsets: np.ndarray, lengths: np.ndarray
    ) -> Pieces:
        """Split documents, which start at token ``doc_offsets`` in their queues, at turn and window boundaries."""
        turns = self._turns(queues, doc_offsets, lengths)
        first_windows = turns.positions // self.window
        turn_ends = turns.positions + turns.lengths
        turn_ids, window_offsets = expand(
            (turn_ends - 1) // self.window - first_windows + 1
        )
        window_starts = (first_windows[turn_ids] + window_offsets) * self.window
        starts = np.maximum(window_starts, turns.positions[turn_ids])
        ends = np.minimum(window_starts + self.window, turn_ends[turn_ids])
        return Pieces(
            turns.rows[turn_ids],
            turns.starts[turn_ids] + starts - turns.positions[turn_ids],
            ends - starts,
            starts,
        )
