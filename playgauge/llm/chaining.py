"""Align passages from the seeds shared by two texts, using collinear chaining and gapped extension."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

# An exact match: (text start, source start, length).
Anchor = tuple[int, int, int]
# An alignment: (text start, text end, source start, source end, edit count).
Passage = tuple[int, int, int, int, int]

# Chaining penalty per word skipped in either text. A matched word scores 1.
GAP_COST = 0.1
# X-drop threshold: stop extending once the score falls this many edits below the best score.
MAX_UNPAID_EDITS = 6
# Stop extending a flank once its edits outnumber its matches by this many.
MAX_FLANK_DEFICIT = 20


def align_passages(
    text: Sequence[int],
    source: Sequence[int],
    seeds: Iterable[tuple[int, int]],
    k: int,
    min_identity: float,
    min_words: int = 0,
) -> Iterator[Passage]:
    """Chain and extend ``seeds`` into alignments. Seeds are sorted pairs of start positions of matching ``k``-mers."""
    masks = candidate_word_masks(
        np.asarray(text), np.asarray(source), min_identity, min_words
    )
    if masks is None:
        return
    (text_mask, source_mask), edit_cost = map(bytes, masks), 1 / (1 - min_identity)
    text, source = _as_tuples(text, source)
    covered = bytearray(len(text))
    lookahead = max(MAX_FLANK_DEFICIT + 1, _max_lookahead_edits(edit_cost))
    pending = list(chain_anchors(merge_seeds(text, source, seeds, k)))[::-1]
    deferred = []
    while pending or deferred:
        chain = (pending or deferred).pop()
        if not _is_candidate_chain(chain, text_mask, source_mask, covered):
            continue
        if len(chain) == 1 and _is_short_isolated_anchor(
            text, source, chain[0], lookahead, min_words
        ):
            continue
        if pending and _is_superseded(chain, pending[-1], covered):
            deferred.append(chain)
            continue
        for core in _align_chain(text, source, chain, edit_cost):
            start, end, _, _, edits = core
            if edits * edit_cost > end - start + 1e-9:
                # The full alignment has too many edits, but part of it may qualify, so retry each anchor.
                pending += [
                    [anchor]
                    for anchor in chain
                    if len(chain) > 1 and start <= anchor[0] < end
                ]
            elif covered.find(0, start, end) >= 0:
                start, end, *_ = passage = _extend_alignment(
                    text, source, core, edit_cost, min_words
                )
                if end - start >= min_words:
                    covered[start:end] = b"\1" * (end - start)
                    yield passage


def candidate_word_masks(
    text: np.ndarray, source: np.ndarray, min_identity: float, min_words: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a mask per text of the words that could be in a passage, or None if no passage is possible.

    In both texts, a passage starts and ends with shared words, and at least ``min_identity`` of its words are
    shared. This prefilter avoids aligning every diagonal of a short run of one repeated word.
    """
    masks = []
    for words, other, min_length in (
        (text, source, min_words),
        (source, text, min_words * min_identity - 1e-9),
    ):
        sorted_other = np.sort(other)
        positions = np.flatnonzero(
            sorted_other.take(sorted_other.searchsorted(words), mode="clip") == words
        )
        surplus = np.arange(len(positions)) - min_identity * positions
        suffix_max = np.maximum.accumulate(surplus[::-1])
        ends = (
            positions[::-1][
                suffix_max.searchsorted(surplus - (1 - min_identity) - 1e-6)
            ]
            + 1
        )
        long_enough = ends - positions >= min_length
        if not long_enough.any():
            return None
        span_ends = np.zeros(len(words), int)
        span_ends[positions[long_enough]] = ends[long_enough]
        masks.append(np.maximum.accumulate(span_ends) > np.arange(len(words)))
    return tuple(masks)


def merge_seeds(
    text: Sequence[int], source: Sequence[int], seeds: Iterable[tuple[int, int]], k: int
) -> list[Anchor]:
    """Merge seeds on the same diagonal into one anchor when all words between them also match."""
    anchors, last_by_diagonal = [], {}
    for x, y in seeds:
        anchor = last_by_diagonal.get(y - x)
        if (
            anchor
            and text[anchor[0] + anchor[2] : x + k]
            == source[anchor[1] + anchor[2] : y + k]
        ):
            anchor[2] = x + k - anchor[0]
        elif text[x : x + k] == source[y : y + k]:
            anchors.append([x, y, k])
            last_by_diagonal[y - x] = anchors[-1]
    return [tuple(anchor) for anchor in anchors]


def chain_anchors(
    anchors: Sequence[Anchor], gap_cost: float = GAP_COST
) -> Iterator[list[Anchor]]:
    """Yield disjoint collinear chains of anchors, highest score first. ``anchors`` must be sorted by start.

    The gap cost is linear, so the best predecessor is the one with the largest ``score + gap_cost * (x + y)``
    at its end. A sweep over the text inserts each anchor that has ended into a max Fenwick tree indexed by its
    source end, so one prefix query finds that predecessor. Insertion is deferred until an anchor has a possible
    predecessor, so the diagonals of a run of one repeated word never touch the tree.
    """
    source_ends = sorted({y + length for _, y, length in anchors})
    tree = [(float("-inf"), -1)] * (len(source_ends) + 1)
    ends = [x + length for x, _, length in anchors]
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    ended = []
    min_source_end = float("inf")
    scores = [length for _, _, length in anchors]
    predecessors = [-1] * len(anchors)
    for idx, (x, y, _) in enumerate(anchors):
        while pending and ends[pending[-1]] <= x:
            ended.append(pending.pop())
            _, prev_y, prev_length = anchors[ended[-1]]
            if prev_y + prev_length < min_source_end:
                min_source_end = prev_y + prev_length
        if y < min_source_end:
            continue
        while ended:
            prev_idx = ended.pop()
            prev_x, prev_y, prev_length = anchors[prev_idx]
            adjusted_score = scores[prev_idx] + gap_cost * (
                prev_x + prev_y + 2 * prev_length
            )
            _fenwick_update(
                tree,
                bisect_left(source_ends, prev_y + prev_length) + 1,
                (adjusted_score, prev_idx),
            )
        adjusted_score, predecessor = _fenwick_prefix_max(
            tree, bisect_right(source_ends, y)
        )
        gain = adjusted_score - gap_cost * (x + y)
        if gain > 0:
            scores[idx] += gain
            predecessors[idx] = predecessor

    used = {-1}
    for last in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while last not in used:
            used.add(last)
            chain.append(anchors[last])
            last = predecessors[last]
        if chain:
            yield chain[::-1]


def _as_tuples(*texts: Sequence[int]) -> Iterator[tuple[int, ...]]:
    """Convert the texts to tuples of interned words, since slices of identical objects compare much faster."""
    interned = {}
    for text in texts:
        words = np.asarray(text).tolist()
        yield tuple(map(interned.setdefault, words, words))


def _is_candidate_chain(
    chain: Sequence[Anchor], text_mask: bytes, source_mask: bytes, covered: bytearray
) -> bool:
    """Return whether some anchor in the chain could be in a passage and some anchor has an uncovered word."""
    has_candidate = has_uncovered = False
    for x, y, length in chain:
        has_candidate = has_candidate or text_mask[x] == source_mask[y] == 1
        has_uncovered = has_uncovered or covered.find(0, x, x + length) >= 0
    return has_candidate and has_uncovered


def _is_short_isolated_anchor(
    text: Sequence[int],
    source: Sequence[int],
    anchor: Anchor,
    radius: int,
    min_words: int,
) -> bool:
    """Return whether the left-extended anchor is shorter than ``min_words``, with no shared word within ``radius``."""
    x, y, length = anchor
    if length >= min_words:
        return False
    while x and y and text[x - 1] == source[y - 1]:
        x, y, length = x - 1, y - 1, length + 1
    return (
        length < min_words
        and set(text[x + length : x + length + radius]).isdisjoint(
            source[y + length : y + length + radius]
        )
        and set(text[max(x - radius, 0) : x]).isdisjoint(source[max(y - radius, 0) : y])
    )


def _max_lookahead_edits(edit_cost: float) -> int:
    """Return the most edits a wavefront can make without a match, given that each gains at most 1 before its cost."""
    return int(MAX_UNPAID_EDITS * edit_cost / (edit_cost - 1)) + 2


def _is_superseded(
    chain: Sequence[Anchor], next_chain: Sequence[Anchor], covered: bytearray
) -> bool:
    """Return whether ``next_chain`` is a later match of equal length that spans all uncovered words of ``chain``."""
    (x, _, length), (next_x, _, next_length) = chain[0], next_chain[0]
    return (
        len(chain) == len(next_chain) == 1
        and length == next_length
        and x < next_x <= covered.find(0, x)
    )


def _fenwick_update(tree: list, place: int, value: tuple[float, int]) -> None:
    while place < len(tree) and tree[place] < value:
        tree[place] = value
        place += place & -place


def _fenwick_prefix_max(tree: list, place: int) -> tuple[float, int]:
    best = tree[0]
    while place:
        if tree[place] > best:
            best = tree[place]
        place -= place & -place
    return best


def _align_chain(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    edit_cost: float,
) -> Iterator[Passage]:
    """Align the gaps between anchors and extend both ends, splitting the chain at gaps too costly to bridge."""
    targets = [*(anchor[:2] for anchor in chain[1:]), (len(text), len(source))]
    bridged = False
    for idx, ((x, y, length), (target_x, target_y)) in enumerate(
        zip(chain, targets), start=1
    ):
        if not bridged:
            left_x, left_y, edits = _extend(
                text, source, x - 1, y - 1, -1, (x, y), edit_cost, False
            )
            start, source_start = x - left_x, y - left_y
        max_lengths = (target_x - x - length, target_y - y - length)
        has_next = idx < len(chain)
        right_x, right_y, right_edits = _extend(
            text, source, x + length, y + length, 1, max_lengths, edit_cost, has_next
        )
        edits += right_edits
        bridged = has_next and (right_x, right_y) == max_lengths
        if not bridged:
            yield start, x + length + right_x, source_start, y + length + right_y, edits


def _extend(
    text: Sequence[int],
    source: Sequence[int],
    x: int,
    y: int,
    direction: int,
    max_lengths: tuple[int, int],
    edit_cost: float,
    prefer_global: bool,
) -> tuple[int, int, int]:
    """Return (text length, source length, edit count) of the best alignment from (x, y) within ``max_lengths``.

    Each edit advances a wavefront holding the furthest-reaching point on every diagonal (Zhang et al., 2000). With
    ``prefer_global``, an alignment that reaches both ``max_lengths`` is returned even if a shorter one scores higher.
    """
    i, limit = 0, min(max_lengths)
    while i < limit and text[x + direction * i] == source[y + direction * i]:
        i += 1
    if not prefer_global:
        lookahead = _max_lookahead_edits(edit_cost)
        offset = direction * i + (direction < 0)
        if set(_take_words(text, x + offset, direction, lookahead)).isdisjoint(
            _take_words(source, y + offset, direction, lookahead)
        ):
            return i, i, 0
    best_score = 0.0
    best = (0, 0, 0)
    front = {0: i}
    edits = 0
    while front:
        next_front = {}
        for diagonal, i in front.items():
            limit = min(max_lengths[0], max_lengths[1] - diagonal)
            while (
                i < limit
                and text[x + direction * i] == source[y + direction * (i + diagonal)]
            ):
                i += 1
            score = i + diagonal / 2 - edit_cost * edits
            if prefer_global and (i, i + diagonal) == max_lengths:
                return i, i + diagonal, edits
            if score > best_score:
                best_score, best = score, (i, i + diagonal, edits)
            if score > best_score - MAX_UNPAID_EDITS * edit_cost:
                if next_front.get(diagonal, -1) <= i < limit:
                    next_front[diagonal] = i + 1
                if next_front.get(diagonal - 1, -1) <= i < max_lengths[0]:
                    next_front[diagonal - 1] = i + 1
                if next_front.get(diagonal + 1, -1) < i < max_lengths[1] - diagonal:
                    next_front[diagonal + 1] = i
        front, edits = next_front, edits + 1
    return best


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    core: Passage,
    edit_cost: float,
    min_words: int,
) -> Passage:
    """Extend ``core`` into its flanks within the edit budget. Prefer reaching ``min_words``, then the highest score."""
    start, end, source_start, source_end, edits = core
    left_flanks = _align_flanks(text, source, start, source_start, -1)
    right_flanks = _align_flanks(text, source, end, source_end, 1)
    candidates = []
    for left_x, left_y, left_edits in left_flanks:
        for right_x, right_y, right_edits in right_flanks:
            length = end - start + left_x + right_x
            total_edits = edits + left_edits + right_edits
            if total_edits * edit_cost <= length + 1e-9:
                passage = (
                    start - left_x,
                    end + right_x,
                    source_start - left_y,
                    source_end + right_y,
                    total_edits,
                )
                score = max(left_x, left_y) + max(right_x, right_y) - 2 * total_edits
                candidates.append((length >= min_words, score, -total_edits, passage))
    return max(candidates)[-1]


def _take_words(
    words: Sequence[int], place: int, direction: int, n_words: int
) -> tuple[int, ...]:
    """Return up to ``n_words`` words, reading forward from ``place`` or backward from ``place - 1``."""
    return tuple(
        words[place : place + n_words]
        if direction > 0
        else words[max(place - n_words, 0) : place][::-1]
    )


def _align_flanks(
    text: Sequence[int], source: Sequence[int], x: int, y: int, direction: int
) -> list[tuple[int, int, int]]:
    """Return, per edit count, the longest alignment from (x, y) that ends in a match and has at least 50% identity.

    The window grows only as needed, so the diagonals of a run of one repeated word share a cached result.
    """
    flanks, n_words = None, MAX_FLANK_DEFICIT
    while flanks is None:
        n_words *= 2
        flanks = _align_flanks_bounded(
            _take_words(text, x, direction, n_words),
            _take_words(source, y, direction, n_words),
            n_words,
        )
    return flanks


@lru_cache(maxsize=1 << 10)
def _align_flanks_bounded(
    text: tuple[int, ...], source: tuple[int, ...], n_words: int
) -> list[tuple[int, int, int]] | None:
    """Align flanks from the start of both texts. Return None if they could depend on more than ``n_words`` words."""
    flanks = [(0, 0, 0)]
    best_score = 0
    n_text = len(text)
    n_source = len(source)
    common = set(text[: MAX_FLANK_DEFICIT + 1]).intersection(
        source[: MAX_FLANK_DEFICIT + 1]
    )
    if not common:
        return flanks
    # Skip ahead to the nearest match: until then, the wavefront advances only one word per edit.
    edits = min(
        n_text,
        n_source,
        *(max(text.index(word), source.index(word)) for word in common),
    )
    front = {
        diagonal: edits - max(diagonal, 0)
        for diagonal in sorted(range(-edits, edits + 1), key=abs)
    }
    while front:
        next_front, longest = {}, None
        for diagonal, start in front.items():
            i = start
            while (
                i < n_text
                and i + diagonal < n_source
                and text[i] == source[i + diagonal]
            ):
                i += 1
            n_read = i + diagonal if diagonal > 0 else i
            if n_read >= n_words:
                return None
            score = n_read - 2 * edits
            if i > start and score >= 0 and (not longest or i > longest[0]):
                longest = (i, i + diagonal, edits)
                best_score = max(best_score, score)
            if score > best_score - MAX_FLANK_DEFICIT:
                source_has_next = i + diagonal < n_source
                if i < n_text:
                    if source_has_next and i >= next_front.get(diagonal, -1):
                        next_front[diagonal] = i + 1
                    if i >= next_front.get(diagonal - 1, -1):
                        next_front[diagonal - 1] = i + 1
                if source_has_next and i > next_front.get(diagonal + 1, -1):
                    next_front[diagonal + 1] = i
        if longest:
            flanks.append(longest)
        front, edits = next_front, edits + 1
    return flanks
