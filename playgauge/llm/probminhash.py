"""ProbMinHash signatures of weighted shingles (Ertl, 2020) and the probability Jaccard similarity they estimate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playgauge.llm.arrays import GOLDEN_GAMMA, ngram_hashes, mix64, run_bounds
from playgauge.llm.words import word_hashes

# Sorted distinct shingles, and their weights, which sum to 1.
Bag = tuple[np.ndarray, np.ndarray]

MATRIX_CELLS = 1 << 20
ROUNDING_TOLERANCE = 1e-9


def shingles(
    texts: pa.Array, fallback_hashes: np.ndarray, ngram_size: int
) -> list[np.ndarray]:
    """Return the sorted word n-gram hashes of each text, including duplicates.

    A text with fewer than ``ngram_size`` words yields one shingle. A text with no words uses its fallback hash as
    its only shingle, so it matches only itself.
    """
    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    starts = bounds[:-1] + ngram_size * np.arange(len(n_words))
    hashes = mix64(
        ngram_hashes(np.insert(words, np.repeat(bounds[1:], ngram_size), 0), ngram_size)
    )
    hashes[starts[n_words == 0]] = fallback_hashes[n_words == 0].view(np.uint64)
    return [
        np.sort(hashes[start : start + max(n - ngram_size + 1, 1)])
        for start, n in zip(starts, n_words)
    ]


def build_weighted_bag(hashes: np.ndarray) -> Bag:
    """Deduplicate sorted shingle hashes and weight each by its relative frequency."""
    bounds = run_bounds(hashes)
    return hashes[bounds[:-1]], (bounds[1:] - bounds[:-1]) / len(hashes)


def signatures(bags: Sequence[Bag], n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature with ``n_registers`` registers for each bag.

    The probability that two bags agree in a register equals their probability Jaccard similarity.

    Each shingle generates arrivals from a Poisson process seeded by its hash, with its weight as the rate. Each
    arrival is assigned to a random register, which keeps the earliest shingle. A process stops early once its time
    exceeds the maximum register time of its bag, since it can no longer change the signature.
    """
    elements, rates = (np.concatenate(arrays) for arrays in zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    min_times = np.full(len(bags) * n_registers, np.inf)
    registers = np.zeros(len(bags) * n_registers, np.uint64)
    last_times = np.zeros(len(elements))
    n_arrivals = 0
    while len(elements):
        arrival_indices = np.arange(
            n_arrivals, n_arrivals + 1 + n_arrivals // 3, dtype=np.uint64
        )
        random_bits = mix64(elements + (arrival_indices[:, None] + 1) * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 1) / 2**40) / rates
        )
        times = last_times + interarrival_times.cumsum(axis=0)
        register_ids = bag_ids * n_registers + (
            (random_bits & 0xFFFFFF).view(np.int64) * n_registers >> 24
        )
        np.minimum.at(min_times, register_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[register_ids])
        registers[register_ids.ravel()[min_indices]] = elements[
            min_indices % len(elements)
        ]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[bag_ids]
        )
        elements = elements[active]
        rates = rates[active]
        bag_ids = bag_ids[active]
        last_times = times[-1][active]
        n_arrivals += len(arrival_indices)
    return registers.reshape(-1, n_registers)


def band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed hash of each LSH band of each signature. The hash also depends on the band's position."""
    positional_hashes = mix64(
        registers + np.arange(registers.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        positional_hashes.reshape(len(registers), n_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(one: Bag, other: Bag) -> float:
    """Compute the probability Jaccard similarity of two bags.

    This is the sum over shared shingles i of ``1 / Σ_j max(x_j / x_i, y_j / y_i)``, which reduces to standard
    Jaccard similarity for uniform weights.
    """
    indices = np.searchsorted(other[0], one[0]) % len(other[0])
    is_shared = other[0][indices] == one[0]
    x = one[1][is_shared]
    y = other[1][indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def find_spanning_edges(
    bags: Sequence[Bag],
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the ``left``-``right`` bag pairs that meet the similarity threshold.

    Bags with equal ``labels`` are already in the same connected component.
    """
    upper_bounds = _similarity_upper_bounds(bags, left, right)
    for left_id, row_bounds in zip(left, upper_bounds):
        candidates = right[row_bounds >= threshold - ROUNDING_TOLERANCE]
        while len(candidates := candidates[labels[candidates] != labels[left_id]]):
            right_id = candidates[0]
            candidates = candidates[1:]
            if (
                probability_jaccard(bags[left_id], bags[right_id])
                >= threshold - ROUNDING_TOLERANCE
            ):
                labels = np.where(labels == labels[right_id], labels[left_id], labels)
                yield left_id, right_id


def _similarity_upper_bounds(
    bags: Sequence[Bag], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Bound each pair's similarity by ``1 / (1/a + 1/b - 1)``, where a and b are the bags' weights on shared shingles."""
    elements, weights = (np.concatenate(arrays) for arrays in zip(*bags))
    bag_ids = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    order = np.argsort(elements, kind="stable")
    doc_freqs = np.diff(run_bounds(elements[order]))
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    a, b = np.zeros((2, len(left), len(right)))
    block_width = max(min(MATRIX_CELLS // len(bags), len(doc_freqs)), 1)
    for start, end in pairwise(run_bounds(columns // block_width)):
        matrix = np.zeros((len(bags), block_width))
        matrix[bag_ids[order[start:end]], columns[start:end] % block_width] = weights[
            order[start:end]
        ]
        a += matrix[left] @ np.sign(matrix[right]).T
        b += np.sign(matrix[left]) @ matrix[right].T
    return a * b / np.maximum(a + b - a * b, ROUNDING_TOLERANCE)
