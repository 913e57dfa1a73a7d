"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its value, which also bounds a slice of very short values.
ROW_OVERHEAD = 32

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes or elements, plus one row at most."""
    for batch in batches:
        for start, end in pairwise(
            run_bounds(_row_size_offsets(batch[column]) // size)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slices`` for rows sorted by ``key``, but never parting the rows of a key."""
    held = []
    for batch in rebatch_by_size(batches, column, size):
        last_group = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where each of consecutive stretches with these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries laid end to end, and the bounds of each value in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between ``bounds``, each as the bytes of its elements."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``bounds``, each as a list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def uint64_prefixes(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """At each place, and ``beyond`` more, the next eight bytes as a number that sorts as they do. Zeros follow."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of this name gives for columns of longs."""
    (one, two, three, four, five), hashes = _XXH_PRIMES, np.full(
        len(columns[0]), 42, np.uint64
    )
    for column in columns:
        lane = column.astype(np.uint64) * two
        hashes = (hashes + five + 8) ^ (lane << 31 | lane >> 33) * one
        hashes = (hashes << 27 | hashes >> 37) * one + four
        hashes = (hashes ^ hashes >> 33) * two
        hashes = (hashes ^ hashes >> 29) * three
        hashes ^= hashes >> 32
    return hashes.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit ``hashes`` in order, and the place that each had. Equal ones keep their order.

    The places ride in the lowest bits, as a plain sort is much faster than ``argsort``. That has only to mend the
    few hashes which differ nowhere else.
    """
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        mended = np.argsort(hashes, kind="stable")
        return hashes[mended], order[mended]
    return hashes, order


def ngram_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A hash of every ``width`` consecutive items, given one of every ``covered``; each pass doubles the reach."""
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step] * MIX_1
        left ^= left >> 29
        left += hashes[step:]
        left *= MIX_2
        hashes, covered = left, covered + step
    return hashes


def sliding_reduce(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = extreme(values[:-step], values[step:])
        covered = covered + step
    return values


def _row_size_offsets(values: pa.Array) -> np.ndarray:
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    return lengths_to_offsets(length(values).fill_null(0).to_numpy() + ROW_OVERHEAD)[
        :-1
    ]
