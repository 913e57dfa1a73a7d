"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays."""

from __future__ import annotations

import numpy as np

from playgauge.llm.arrays import (
    lengths_to_offsets,
    uint64_prefixes,
    concat_ranges,
    run_bounds,
)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes with zero padding.

    Only S-type suffixes (those smaller than the next suffix) are sorted directly. They fill the tail of the bucket
    for their first byte. The rest are L-type (larger than the next suffix) and are placed by induced sorting: one
    scan of the buckets visits their successors first, in the order needed to fill the bucket heads.
    """
    runs = run_bounds(data)
    is_s_run = np.append(data[runs[1:-1]] > data[runs[:-2]], False)[: len(runs) - 1]
    is_s_type = np.repeat(is_s_run, np.diff(runs))
    bucket_bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    heads = bucket_bounds[:-1].copy()
    tails = bucket_bounds[1:] - s_counts
    order = np.empty(len(data), np.int64)
    order[concat_ranges(tails, s_counts)] = s_suffixes
    prev_is_l_type = np.append(False, ~is_s_type[:-1])

    def insert_at_heads(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        heads[:] += counts

    def induce_from(start: int, end: int) -> None:
        scanned = order[start:end]
        insert_at_heads(scanned[prev_is_l_type[scanned]] - 1)

    # The last suffix is L-type: it is larger than the empty suffix, which sorts before all buckets.
    insert_at_heads(np.arange(max(len(data) - 1, 0), len(data)))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        while cursor < heads[byte]:
            start, cursor = cursor, heads[byte]
            induce_from(start, cursor)
        induce_from(tails[byte], bucket_bounds[byte + 1])
    return order


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with the previous one, capped at ``depth`` bytes."""
    chunks = uint64_prefixes(data, depth)
    lcp = np.full(len(order), depth)
    lcp[:1] = 0
    tied = np.arange(1, len(order))
    prev_starts = order[:-1]
    starts = order[1:]
    for offset in range(0, depth, 8):
        difference = chunks[offset:][prev_starts] ^ chunks[offset:][starts]
        mismatched = np.flatnonzero(difference)
        matched = np.flatnonzero(difference == 0)
        lcp[tied[mismatched]] = offset + (
            difference[mismatched].astype(">u8").view(np.uint8) > 0
        ).reshape(-1, 8).argmax(1)
        tied = tied[matched]
        prev_starts = prev_starts[matched]
        starts = starts[matched]
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(order[:-1], order[1:]))
    return np.minimum(lcp, depth)


def _sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time. Each pass reads only tied suffixes and sorts only groups whose keys differ."""
    chunks = uint64_prefixes(data, depth).astype(np.uint64)
    starts = starts[np.argsort(chunks[starts])]
    positions = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[run_bounds(chunks[starts])] = True
    for offset in range(8, depth, 8):
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(tied):
            break
        positions = positions[tied]
        is_boundary = np.append(is_boundary[tied], True)
        keys = chunks[offset:][starts[positions]]
        bounds = np.flatnonzero(is_boundary)
        mismatches = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_boundary[1:-1])
        split_groups = np.searchsorted(bounds, mismatches, "right") - 1
        split_groups = split_groups[run_bounds(split_groups)[:-1]]
        sizes = bounds[split_groups + 1] - bounds[split_groups]
        to_sort = concat_ranges(bounds[split_groups], sizes)
        by_key = np.argsort(keys[to_sort])
        by_group = (
            np.sort(
                np.repeat(split_groups, sizes)[by_key] << 32 | np.arange(len(to_sort))
            )
            & 0xFFFFFFFF
        )
        sorted_indices = to_sort[by_key[by_group]]
        starts[positions[to_sort]], keys[to_sort] = (
            starts[positions[sorted_indices]],
            keys[sorted_indices],
        )
        is_boundary[1:-1] |= keys[1:] != keys[:-1]
    return starts
