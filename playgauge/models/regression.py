"""Ordinary least squares and elastic net regression.

Spark aggregates the rows into moments, leaving a system of five equations to solve with NumPy.
Features that are constant or entirely null in the training rows get weight 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, size, when

from playgauge.functions.fields import FEATURES
from playgauge.functions.metrics import regression_metrics
from playgauge.functions.vectors import to_lists
from playgauge.models.linear import LinearModel, predict
from playgauge.operators.features import unpivot_columns
from playgauge.operators.moments import (
    N_FEATURES,
    Cells,
    Moments,
    collect_cells_by,
    moment_cells,
)
from playgauge.operators.splits import Holdout, consecutive_folds, outlier_threshold

VARIANTS = ("baseline", "trimmed", "log")

# Elastic net hyperparameter grid, and the maximum number of coordinate descent sweeps per fit.
ALPHAS = (0.1, 1.0, 10.0)
L1_RATIOS = (0.2, 0.5, 0.8)
MAX_SWEEPS = 10_000

# A correlation matrix eigenvalue below this indicates collinear features.
_COLLINEARITY_TOLERANCE = 1e-11


class Penalty(NamedTuple):
    """Adds ``alpha * (l1_ratio * sum|w| + (1 - l1_ratio) * sum(w^2) / 2)`` to half the mean squared error."""

    alpha: float
    l1_ratio: float


PENALTIES = tuple(Penalty(*params) for params in product(ALPHAS, L1_RATIOS))


class LinearFit(NamedTuple):
    """Coefficients for scaled features. Leading axes index groups, as in ``Moments``."""

    train: Moments
    intercept: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def squared_error(self, cells: Cells) -> np.ndarray:
        """Return the MSE on the rows summarized by ``cells``, or NaN if they or the training set are empty."""
        slopes = self.weights / self.spreads
        intercept = self.intercept - (slopes * self.centers).sum(axis=-1)
        return np.where(
            self.train.count > 0,
            cells.pooled(self.train.fills).squared_error(intercept, slopes),
            np.nan,
        )

    def as_model(self, name: str, target: str = "hours") -> LinearModel:
        """Convert a single group's fit to a ``LinearModel`` for saving and scoring."""
        intercept = float(self.intercept) if self.train.count else None
        arrays = (self.train.fills, self.centers, self.spreads, self.weights)
        return LinearModel(
            name, target, None, intercept, *(values.tolist() for values in arrays)
        )


def _standardize_moments(
    moments: Moments, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Standardize the selected features and return their correlation matrix and covariances with the response."""
    scale = feature_mask / moments.deviation
    correlation = (
        moments.covariance[..., :-1, :-1] * scale[..., :, None] * scale[..., None, :]
    )
    correlation[..., range(N_FEATURES), range(N_FEATURES)] = 1.0
    return correlation, moments.covariance[..., :-1, -1] * scale


def fit_least_squares(
    moments: Moments, features: Sequence[str] = FEATURES
) -> LinearFit:
    """Fit OLS to a single group's unscaled ``features``, using the minimum-norm solution if they are collinear."""
    feature_mask = moments.varies & np.isin(FEATURES, features)
    correlation, response_cov = _standardize_moments(moments, feature_mask)
    eigvals, eigvecs = np.linalg.eigh(correlation)
    nonzero = eigvals > _COLLINEARITY_TOLERANCE
    weights = (
        eigvecs[:, nonzero]
        @ (response_cov @ eigvecs[:, nonzero] / eigvals[nonzero])
        / moments.deviation
    )
    null_space = np.linalg.qr(eigvecs[:, ~nonzero] / moments.deviation[:, None])[0]
    weights = np.where(feature_mask, weights - null_space @ (weights @ null_space), 0.0)
    intercept = moments.mean[-1] - weights @ moments.mean[:-1]
    return LinearFit(
        moments, intercept, np.zeros(N_FEATURES), np.ones(N_FEATURES), weights
    )


def elastic_net(moments: Moments, penalty: Penalty) -> LinearFit:
    """Fit an elastic net to standardized features by coordinate descent, vectorized over groups."""
    correlation, response_cov = _standardize_moments(moments, moments.varies)
    l1 = penalty.alpha * penalty.l1_ratio
    l2 = penalty.alpha * (1 - penalty.l1_ratio)
    tolerance = 1e-14 * np.abs(response_cov).max(axis=-1, keepdims=True)
    weights = np.zeros_like(response_cov)
    for _ in range(MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in range(N_FEATURES):
            residual_cov = (
                response_cov[..., j]
                - (correlation[..., j, :] * weights).sum(axis=-1)
                + weights[..., j]
            )
            weights[..., j] = (residual_cov - np.clip(residual_cov, -l1, l1)) / (1 + l2)
        if (np.abs(weights - previous_weights) <= tolerance).all():
            return LinearFit(
                moments,
                moments.mean[..., -1],
                moments.mean[..., :-1],
                moments.deviation,
                weights,
            )
    raise ArithmeticError(
        f"The elastic net with {penalty} did not settle in {MAX_SWEEPS} sweeps."
    )


def fit_variants(
    train: DataFrame, variants: Sequence[str] = VARIANTS
) -> dict[str, LinearFit]:
    """Fit each least-squares variant from one shared pass over a feature table.

    'baseline' fits hours, 'trimmed' fits hours with outliers removed, and 'log' fits log hours.
    All variants impute missing features with the means over all of ``train``.
    """
    responses = {"baseline": col("hours")}
    if "trimmed" in variants:
        responses["trimmed"] = when(
            col("hours") <= outlier_threshold(train), col("hours")
        )
    if "log" in variants:
        responses["log"] = col("log_hours")
    unpivoted = unpivot_columns(
        train.withColumns(responses), FEATURES, list(responses), "variant"
    )
    cells = collect_cells_by(
        unpivoted.withColumnRenamed("value", "response"), "variant"
    )
    fill_values = cells["baseline"].feature_means()
    return {
        variant: fit_least_squares(cells[variant].pooled(fill_values))
        for variant in variants
    }


def build_variant_models(fits: dict[str, LinearFit]) -> list[LinearModel]:
    """Convert each fit to a model named after its variant. The 'log' model predicts log hours."""
    return [
        fit.as_model(name, "log_hours" if name == "log" else "hours")
        for name, fit in fits.items()
    ]


def evaluate_regressions(test: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute ``n_test`` and error metrics in hours for each ``model_name``, in a single pass."""
    metrics = regression_metrics(col("prediction"), col("hours"))
    return (
        predict(test, models)
        .groupBy("model_name")
        .agg(count("*").alias("n_test"), *metrics)
    )


@dataclass(frozen=True)
class GridSearchResult:
    """Validation errors by penalty and fold, the best penalty, and its refit on all folds."""

    fold_sizes: list[int]
    errors: dict[Penalty, list[float]]
    best: Penalty
    fit: LinearFit


def search_elastic_net(
    train: DataFrame, key: str, penalties: Sequence[Penalty] = PENALTIES
) -> GridSearchResult:
    """Cross-validate ``penalties`` on consecutive folds, breaking ties by smaller alpha, then l1_ratio.

    Imputation and scaling are refitted for each fold. All fits share a single scan of the features.
    """
    folds = consecutive_folds(train, key)
    cells_by_fold = collect_cells_by(
        train.withColumns({"fold": folds.number, "response": col("hours")}), "fold"
    )
    cells = [cells_by_fold[fold] for fold in range(len(folds.sizes))]
    train_moments = [
        Cells.union(cells[:fold] + cells[fold + 1 :]).pooled()
        for fold in range(len(cells))
    ]
    errors = {
        penalty: [
            float(elastic_net(moments, penalty).squared_error(held_out))
            for moments, held_out in zip(train_moments, cells)
        ]
        for penalty in penalties
    }
    best_penalty = min(
        penalties, key=lambda penalty: (np.nansum(errors[penalty]), penalty)
    )
    return GridSearchResult(
        folds.sizes,
        errors,
        best_penalty,
        elastic_net(Cells.union(cells).pooled(), best_penalty),
    )


def fit_elastic_net_per_group(
    holdout: Holdout, key: str, penalty: Penalty
) -> DataFrame:
    """Fit and evaluate an hours model for each value of the string column ``key`` that has training rows.

    Rows are pre-aggregated into cells, so even a heavily skewed group costs no more than any other after
    the shuffle. ``mean_dev_mse`` is the baseline error of always predicting the group's mean training hours.
    """
    df = holdout.rows.withColumns(
        {"in_train": holdout.in_train, "response": col("hours")}
    )
    in_train, cell = col("in_train"), col("cell")
    groups = moment_cells(df, key, "in_train").groupBy(key)
    groups = groups.agg(
        collect_list(when(in_train, cell)).alias("train"),
        collect_list(when(~in_train, cell)).alias("dev"),
    )

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = Cells.per_row(batch["train"])
            dev = Cells.per_row(batch["dev"])
            fit = elastic_net(train.pooled(), penalty)
            mean_baseline = fit._replace(weights=np.zeros_like(fit.weights))
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch[key],
                    "intercept": fit.intercept,
                    "fills": to_lists(fit.train.fills),
                    "centers": to_lists(fit.centers),
                    "spreads": to_lists(fit.spreads),
                    "weights": to_lists(fit.weights),
                    "n_train": fit.train.count.astype(np.int64),
                    "n_dev": dev.pooled().count.astype(np.int64),
                    "train_mse": fit.squared_error(train),
                    "dev_mse": pa.array(fit.squared_error(dev), from_pandas=True),
                    "mean_dev_mse": pa.array(
                        mean_baseline.squared_error(dev), from_pandas=True
                    ),
                }
            )

    return groups.where(size("train") > 0).mapInArrow(
        fit_groups,
        f"{key} string, intercept double, fills array<double>, centers array<double>, spreads array<double>, "
        "weights array<double>, n_train bigint, n_dev bigint, train_mse double, dev_mse double, mean_dev_mse double",
    )
