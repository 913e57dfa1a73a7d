"""Sufficient statistics for linear models, computed in a single Spark aggregation.

A linear fit and its squared error depend only on the row count, means and covariances. Spark computes
these per *cell*: the rows of one group with the same pattern of missing features. An imputed feature is
constant within a cell, so cells can be pooled later using any fill values. One pass over the data therefore
covers every fold, penalty and feature subset, and a streaming job can refit as its means change. Each group
has at most 32 cells, regardless of its row count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from playgauge.functions.fields import FEATURES
from playgauge.functions.vectors import symmetric_from_upper

N_FEATURES = len(FEATURES)
_VARIABLES = (*FEATURES, "response")

# Layout of a cell's statistics array. The covariances (upper triangle) use Spark's numerically stable online updates.
_SECTIONS = {
    "count": ["double(count(*))"],
    "feature_mean": [f"sum({name}) / count(*)" for name in FEATURES],
    "response_mean": ["sum(response) / count(*)"],
    "low": [f"min({name})" for name in FEATURES],
    "high": [f"max({name})" for name in FEATURES],
    "covariance": [
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    ],
}
_STATISTICS = [statistic for section in _SECTIONS.values() for statistic in section]


def moment_cells(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate rows with a non-null ``response`` into one ``cell`` per ``keys`` and missing-feature pattern."""
    missing_bitmask = " + ".join(
        f"if({name} IS NULL, {2**i}, 0)" for i, name in enumerate(FEATURES)
    )
    cell_expr = f"array({', '.join(_STATISTICS)})"
    groups = df.where(col("response").isNotNull()).groupBy(
        *keys, expr(missing_bitmask).alias("_missing")
    )
    return groups.agg(expr(cell_expr).alias("cell")).drop("_missing")


def collect_cells(df: DataFrame) -> Cells:
    """Collect the cells of ``df`` to the driver as a single group."""
    return Cells.of([row.cell for row in moment_cells(df).collect()])


def collect_cells_by(df: DataFrame, key: str) -> defaultdict[object, Cells]:
    """Collect cells grouped by a low-cardinality ``key``, such as a fold. Missing groups default to empty."""
    groups = defaultdict(list)
    for value, cell in moment_cells(df, key).collect():
        groups[value].append(cell)
    return defaultdict(
        lambda: Cells.of([]),
        {value: Cells.of(cells) for value, cells in groups.items()},
    )


@dataclass(frozen=True)
class Moments:
    """Statistics of the imputed features followed by the response. Leading axes index groups."""

    count: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray
    fills: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Whether each feature is non-constant. Comparing min and max is exact, unlike testing the variance."""
        return self.high > self.low

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each feature, or 1 if it is constant."""
        variance = np.diagonal(self.covariance, axis1=-2, axis2=-1)[..., :N_FEATURES]
        return np.where(self.varies & (variance > 0), np.sqrt(variance), 1.0)

    @property
    def span(self) -> np.ndarray:
        """The range (max - min) of each feature, or 1 if it is constant."""
        return np.where(self.varies, self.high - self.low, 1.0)

    def squared_error(self, intercept: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        """Return the MSE of ``intercept + slopes . features`` on the summarized rows, or NaN if there are none."""
        residual_weights = np.concatenate(
            [slopes, -np.ones_like(slopes[..., :1])], axis=-1
        )
        bias = intercept + (residual_weights * self.mean).sum(axis=-1)
        residual_variance = np.einsum(
            "...i,...ij,...j->...", residual_weights, self.covariance, residual_weights
        )
        return np.where(
            self.count > 0, bias**2 + np.maximum(residual_variance, 0.0), np.nan
        )


@dataclass(frozen=True)
class Cells:
    """An array of shape (..., cells, statistics), with NaN for the statistics of missing features."""

    values: np.ndarray

    @classmethod
    def of(cls, cells: Sequence[Sequence[float | None]]) -> Cells:
        """Build a single group's cells from the output of ``moment_cells``."""
        return cls(np.array(cells, dtype=float).reshape(-1, len(_STATISTICS)))

    @classmethod
    def union(cls, groups: Sequence[Cells]) -> Cells:
        """Concatenate the cells of several groups into one group."""
        return cls(np.concatenate([group.values for group in groups], axis=-2))

    @classmethod
    def per_row(cls, cell_lists: pa.ListArray) -> Cells:
        """Build one group per row of an Arrow column of cell lists, padding with empty cells."""
        sizes = cell_lists.value_lengths().to_numpy()
        values = np.full((len(sizes), sizes.max(initial=0), len(_STATISTICS)), np.nan)
        flat = cell_lists.flatten().flatten().to_numpy(zero_copy_only=False)
        values[np.arange(values.shape[1]) < sizes[:, None]] = flat.reshape(
            -1, len(_STATISTICS)
        )
        return cls(values)

    def feature_means(self) -> np.ndarray:
        """Return the mean of each feature's non-null values, or NaN if there are none."""
        count = self._section("count")
        mean = self._section("feature_mean")
        n_present = np.where(np.isnan(mean), 0.0, count).sum(axis=-2)
        return np.nansum(count * mean, axis=-2) / np.where(
            n_present > 0, n_present, np.nan
        )

    def pooled(self, fill_values: np.ndarray | None = None) -> Moments:
        """Pool all cells into ``Moments``, imputing missing features with ``fill_values`` (default: their means)."""
        fill_values = np.nan_to_num(
            self.feature_means() if fill_values is None else fill_values
        )
        per_cell_fills = fill_values[..., None, :]
        count = self._section("count", missing=0.0)
        total = count.sum(axis=-2, keepdims=True)
        cell_weights = count / np.maximum(total, 1.0)
        means = [
            self._section("feature_mean", missing=per_cell_fills),
            self._section("response_mean", missing=0.0),
        ]
        mean = np.concatenate(means, axis=-1)
        grand_mean = (count * mean).sum(axis=-2, keepdims=True) / np.maximum(total, 1.0)

        # Law of total covariance: within-cell covariance plus the covariance of the cell means.
        within_cov = symmetric_from_upper(
            (cell_weights * self._section("covariance", missing=0.0)).sum(axis=-2)
        )
        centered_means = mean - grand_mean
        between_cov = np.einsum(
            "...ci,...cj->...ij", cell_weights * centered_means, centered_means
        )
        return Moments(
            count=total[..., 0, 0],
            mean=grand_mean[..., 0, :],
            covariance=within_cov + between_cov,
            low=self._section("low", missing=per_cell_fills).min(
                axis=-2, where=count > 0, initial=np.inf
            ),
            high=self._section("high", missing=per_cell_fills).max(
                axis=-2, where=count > 0, initial=-np.inf
            ),
            fills=fill_values,
        )

    def _section(self, name: str, missing: np.ndarray | float = np.nan) -> np.ndarray:
        """Return the named section of statistics for every cell, replacing NaN with ``missing``."""
        start = _STATISTICS.index(_SECTIONS[name][0])
        values = self.values[..., start : start + len(_SECTIONS[name])]
        return np.where(np.isnan(values), missing, values)
