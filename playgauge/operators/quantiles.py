"""Exact order statistics without sorting the table.

Spark's exact ``percentile`` gathers all distinct values in one task, and its approximate one merges a sketch
from every input split in one task. This module finds a rank by iterative histogram refinement. Each pass is a
grouped count over one column that identifies the bin containing the rank, and the next pass reads only that bin.
The search stops when a bin's minimum and maximum are equal, so ties shorten it. Hours take one or two passes,
and a hundred billion distinct keys take three.
"""

from __future__ import annotations

import math
import operator
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    signum,
    when,
)

# The value range is unknown on the first pass, so its bins are logarithmic: this many per factor of e.
LOG_BINS = 1_024
# Magnitudes above exp(_LOG_LIMIT), which exceeds every 64-bit integer, are clamped into the two outermost bins.
_LOG_LIMIT = 44.0
# Each later pass splits a bin into this many equal-width bins.
REFINEMENT_BINS = 16_384


class _Bin(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high``, with ranks starting at ``first_rank``."""

    first_rank: int
    size: int
    low: float
    high: float


def values_at_ranks(
    df: DataFrame, column: str, ranks_for: Callable[[int], Iterable[int]]
) -> tuple[int, dict[int, float]]:
    """Return the non-null count n and the value at each in-range, 0-based rank in ``ranks_for(n)``.

    The column must contain integers or finite doubles.
    """
    values = df.select(col(column).alias("value")).dropna()
    bins = _logarithmic_bins(values)
    n = sum(b.size for b in bins)
    target_ranks = {rank for rank in ranks_for(n) if 0 <= rank < n}
    values_by_rank = {}
    while True:
        bins_to_refine = set()
        for rank in target_ranks - values_by_rank.keys():
            target_bin = bins[bisect_right(bins, rank, key=lambda b: b.first_rank) - 1]
            if rank == target_bin.first_rank or target_bin.low == target_bin.high:
                values_by_rank[rank] = target_bin.low
            elif rank == target_bin.first_rank + target_bin.size - 1:
                values_by_rank[rank] = target_bin.high
            else:
                bins_to_refine.add(target_bin)
        if not bins_to_refine:
            return n, values_by_rank
        bins = _refine_bins(values, sorted(bins_to_refine))


def exact_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return the linearly interpolated value at rank ``quantile * (n - 1)``, or None if there are no values."""

    def bounding_ranks(n: int) -> tuple[int, int]:
        return math.floor(quantile * (n - 1)), math.ceil(quantile * (n - 1))

    n, values = values_at_ranks(df, column, bounding_ranks)
    if n == 0:
        return None
    lower, upper = bounding_ranks(n)
    weight = quantile * (n - 1) - lower
    if weight == 0.5:
        return values[lower] / 2 + values[upper] / 2
    return values[lower] + weight * (values[upper] - values[lower])


def _logarithmic_bins(values: DataFrame) -> list[_Bin]:
    value = col("value").cast("double")
    magnitude = least(log1p(F.abs(value)), lit(_LOG_LIMIT))
    return _count_bins(values, lit(0), signum(value) * magnitude * LOG_BINS)


def _refine_bins(values: DataFrame, parents: Sequence[_Bin]) -> list[_Bin]:
    """Split ``parents`` into finer bins. Predicate pushdown lets the scan skip row groups of a sorted key."""
    value = col("value")
    in_range = {parent: value.between(parent.low, parent.high) for parent in parents}
    parent_rank = coalesce(
        *[when(in_range[parent], parent.first_rank) for parent in parents]
    )
    positions = [
        when(in_range[parent], (value - parent.low) / (parent.high - parent.low))
        for parent in parents
    ]
    filtered = values.where(reduce(operator.or_, in_range.values()))
    return _count_bins(filtered, parent_rank, coalesce(*positions) * REFINEMENT_BINS)


def _count_bins(values: DataFrame, parent_rank: Column, position: Column) -> list[_Bin]:
    """Group values by parent and ``floor(position)``, and return the resulting bins in order.

    ``position`` must be non-decreasing in the value. Its limited range bounds the rows collected to the driver.
    """
    groups = values.groupBy(
        parent_rank.alias("parent_rank"), floor(position).alias("position")
    )
    bin_stats = groups.agg(count("*"), F.min("value"), F.max("value")).collect()
    bins, next_rank = [], {}
    for parent, _, size, low, high in sorted(bin_stats):
        first_rank = next_rank.get(parent, parent)
        bins.append(_Bin(first_rank, size, low, high))
        next_rank[parent] = first_rank + size
    return bins
