"""Vectorized gapped extension to determine which seeds are part of a passage."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playgauge.llm.arrays import concat_ranges, run_bounds
from playgauge.llm.chaining import MAX_FLANK_DEFICIT
from playgauge.llm.seeds import MatchSettings

_SEEDS_IN_MEMORY = 1 << 12
_DROPPED = -(1 << 24)


class Excerpts:
    """A batch of texts, given as concatenated ``words`` and the offsets (``bounds``) of each text."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, matching: MatchSettings):
        self.matching = matching
        self.edit_cost = 1 / (1 - matching.min_identity)
        padding = max(matching.min_words, 2 * MAX_FLANK_DEFICIT) + 1
        sizes = np.diff(bounds)
        self.starts = bounds[:-1] + padding * np.arange(1, len(bounds))
        # Padding differs between the two copies, so no extension crosses it. Backward extension uses the reversed half.
        padded = np.repeat(
            np.arange(2, dtype=words.dtype)[:, None],
            len(words) + padding * len(bounds),
            axis=1,
        )
        padded[:, concat_ranges(self.starts, sizes)] = words
        self.text, self.source = np.hstack([padded, padded[:, ::-1]])
        self.runs = run_bounds(self.text)

    def have_passage(
        self, pairs: np.ndarray, positions: np.ndarray, in_run: np.ndarray
    ) -> np.ndarray:
        """Return whether each seed is in a passage. The two rows of ``pairs`` and ``positions`` are text and source.

        A seed flagged ``in_run`` represents two runs of one repeated word. They are aligned only at their starts,
        midpoints and ends, since other diagonals just add edits before the words adjacent to the runs.
        """
        positions = self.starts[pairs] + positions
        found = np.zeros(len(in_run), bool)
        found[~in_run] = self._extend_all(*positions[:, ~in_run])
        seeds, (start, end) = np.flatnonzero(in_run), self._run_around(
            positions[:, in_run]
        )
        for anchors in (start, end, (start + end) // 2):
            unresolved = ~found[seeds]
            found[seeds[unresolved]] = self._extend_all(*anchors[:, unresolved])
        return found

    def _extend_all(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(x * len(self.text) + y, return_inverse=True)
        found = np.zeros(len(distinct), bool)
        for offset in range(0, len(distinct), _SEEDS_IN_MEMORY):
            batch = slice(offset, offset + _SEEDS_IN_MEMORY)
            found[batch] = self._extend(*np.divmod(distinct[batch], len(self.text)))
        return found[inverse]

    def _extend(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        n_seeds = len(x)
        min_words = self.matching.min_words
        x, y = (
            np.append(positions, len(self.text) - positions) for positions in (x, y)
        )
        equal = np.equal(*self._windows(x, y, min_words))
        n_equal = np.where(equal.all(1), min_words, equal.argmin(1))
        found = n_equal[:n_seeds] + n_equal[n_seeds:] >= min_words

        text_ahead, source_ahead = self._windows(
            x + n_equal, y + n_equal, MAX_FLANK_DEFICIT + 1
        )
        active = np.flatnonzero(
            (text_ahead[:, :, None] == source_ahead[:, None]).any((1, 2))
            & ~np.tile(found, 2)
        )
        ends = [
            np.stack([np.arange(len(x)), n_equal, np.zeros_like(n_equal)]),
            *self._ends(active, x, y, n_equal),
        ]
        side, length, edits = (ends := np.hstack(ends))[:, np.argsort(ends[0])]

        bounds = side.searchsorted(np.arange(n_seeds, len(x) + 1))
        right_ends = np.flatnonzero(side < n_seeds)
        n_left_ends = np.diff(bounds)[side[right_ends]]
        right = np.repeat(right_ends, n_left_ends)
        left = concat_ranges(bounds[side[right_ends]], n_left_ends)
        # If the text repeats the word at an endpoint, each repeat can be included at the cost of one more edit.
        repeats = self._run_around(x[side] + length - 1)[1] - (x[side] + length)
        n_words = length[right] + length[left]
        n_added = (min_words - n_words).clip(0, repeats[right] + repeats[left])
        found[
            side[
                right[
                    n_words + n_added
                    >= self._words_needed(edits[right] + edits[left] + n_added)
                ]
            ]
        ] = True
        return found

    def _ends(
        self, sides: np.ndarray, x: np.ndarray, y: np.ndarray, n_equal: np.ndarray
    ) -> list[np.ndarray]:
        """Return (side, length, edits) of the furthest endpoint per edit count, using wavefronts as in ``chaining``.

        A passage can end on a seed's tail, or on any match if the flank past the best-scoring core has at least 50%
        identity.
        """
        front = n_equal[sides, None].astype(np.int32)
        core_score, core_flank_score, best_flank_score = np.tile(
            n_equal[sides].astype(float), (3, 1)
        )
        ends = []
        while len(sides):
            edits = len(ends) + 1
            next_front = np.full((len(sides), 2 * edits + 1), _DROPPED, np.int32)
            next_front[:, :-2] = front + 1
            np.maximum(next_front[:, 1:-1], front + 1, out=next_front[:, 1:-1])
            np.maximum(next_front[:, 2:], front, out=next_front[:, 2:])
            front = next_front
            diagonals = np.arange(-edits, edits + 1, dtype=np.int32)
            text_words = self.text.take(x[sides, None] + front, mode="clip")
            rows, columns = np.nonzero(
                text_words
                == self.source.take(y[sides, None] + (front + diagonals), mode="clip")
            )
            start = front[rows, columns]
            diagonal = diagonals[columns]
            min_length = self._words_needed(edits)
            front[rows, columns] = end = self._slide(
                x[sides[rows]], y[sides[rows]] + diagonal, start, min_length
            )

            score = end + diagonal / 2 - self.edit_cost * edits
            flank_score = end + np.maximum(diagonal, 0) - 2 * edits
            can_end = (
                (flank_score >= core_flank_score[rows])
                | (end - start >= self.matching.seed_shape[1])
                | (end >= min_length)
            )
            furthest = np.zeros(len(sides), np.int32)
            np.maximum.at(furthest, rows[can_end], end[can_end])
            ends.append(
                np.stack([sides, furthest, np.full_like(sides, edits)])[:, furthest > 0]
            )
            np.maximum.at(core_score, rows, score)
            is_core = score == core_score[rows]
            core_flank_score[rows[is_core]] = flank_score[is_core]
            np.maximum.at(best_flank_score, rows, flank_score.astype(float))

            cutoff = (best_flank_score + 2 * edits - MAX_FLANK_DEFICIT).astype(np.int32)
            above_cutoff = front + np.maximum(diagonals, 0) > cutoff[:, None]
            active = above_cutoff.any(1) & (furthest < min_length)
            sides = sides[active]
            front = np.where(above_cutoff, front, _DROPPED)[active]
            core_score = core_score[active]
            core_flank_score = core_flank_score[active]
            best_flank_score = best_flank_score[active]
        return ends

    def _slide(
        self, x: np.ndarray, y: np.ndarray, start: np.ndarray, limit: float
    ) -> np.ndarray:
        """Return the end offsets of the exact matches that begin ``start`` words after (x, y), stopping at ``limit``."""
        end, active = start + 1, np.arange(len(start))
        while len(active):
            offset = end[active]
            active = active[
                (self.text[x[active] + offset] == self.source[y[active] + offset])
                & (offset < limit)
            ]
            end[active] += 1
        return end

    def _run_around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        next_run = self.runs.searchsorted(positions, "right")
        return self.runs[next_run - 1], self.runs[next_run]

    def _words_needed(self, edits: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.matching.min_words, edits * self.edit_cost - 1e-9)

    def _windows(
        self, x: np.ndarray, y: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            sliding_window_view(self.text, width)[x],
            sliding_window_view(self.source, width)[y],
        )
