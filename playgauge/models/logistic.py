"""The high-hours logistic regression classifier and its majority-class baseline.

The classifier minimises summed log loss plus half the squared L2 norm of the weights, on mean-imputed, min-max
scaled features. With six coefficients, Newton's method converges in about five passes, and each pass
is one Spark aggregation that can serve many experiments at once. MLlib's estimator reaches the same optimum
but needs dozens of passes for each experiment separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from playgauge.functions.fields import FEATURES
from playgauge.functions.metrics import classification_metrics, log_loss
from playgauge.functions.vectors import symmetric_from_upper
from playgauge.models.linear import TERMS, LinearModel, explode_by_conditions, predict
from playgauge.operators.moments import Moments, collect_cells_by
from playgauge.operators.splits import Experiment
from playgauge.sources.local import nested_literal

MAX_PASSES = 1_000
# A fit has converged when every coefficient changes by less than this. The remaining error is roughly its square.
CONVERGENCE_TOLERANCE = 1e-4

_PENALIZED = np.array([term != "intercept" for term in TERMS], dtype=float)


class ClassifierScores(NamedTuple):
    """Test set metrics for a classifier. Only the row counts are set if there are no test rows or no fitted model."""

    n_test: int = 0
    n_high: int = 0
    log_loss: float | None = None
    accuracy: float | None = None
    n_over: int | None = None
    n_under: int | None = None


class Classifier(NamedTuple):
    """A model and its training label counts. If either class is missing, the model predicts null."""

    model: LinearModel
    n_fit: int
    n_fit_high: int

    @property
    def fitted(self) -> bool:
        """Whether the model was fitted, which requires both classes in the training data."""
        return self.model.intercept is not None

    def as_saved(self) -> list[LinearModel]:
        """Return ``[model]``, or ``[]`` if it was not fitted. Saving an empty list still supersedes an older model."""
        return [self.model] if self.fitted else []


def majority_guess(
    n_fit: int, n_fit_high: int, n_test: int, n_high: int
) -> tuple[int, ClassifierScores]:
    """Return the majority training label (0 on a tie) and the test metrics from always predicting it."""
    label = int(2 * n_fit_high > n_fit)
    n_over, n_under = (n_test - n_high, 0) if label else (0, n_high)
    accuracy = 1 - (n_over + n_under) / n_test if n_test else None
    return label, ClassifierScores(n_test, n_high, None, accuracy, n_over, n_under)


def fit_classifier(
    train_df: DataFrame, name: str, threshold: float | None
) -> Classifier:
    """Fit a classifier on all of ``train_df``, whose ``label`` indicates whether the hours exceed ``threshold``."""
    return fit_classifiers(
        train_df, [Experiment(name, fit=lit(True), test=lit(False))], threshold
    )[0]


def fit_classifiers(
    df: DataFrame, experiments: Sequence[Experiment], threshold: float | None
) -> list[Classifier]:
    """Fit one classifier per experiment. ``df`` holds the features and ``label``, and is scanned once per pass."""
    train_df = explode_by_conditions(
        df, [experiment.fit for experiment in experiments], "model_no"
    )
    train_df = train_df.select(
        "model_no", *FEATURES, col("label").cast("double").alias("response")
    )
    stats_by_model = collect_cells_by(train_df, "model_no")
    moments = [stats_by_model[i].pooled() for i in range(len(experiments))]
    states = [
        _OptimizerState.start(experiment.name, threshold, m)
        for experiment, m in zip(experiments, moments)
    ]
    design_df = _build_design_matrix(train_df, [state.model for state in states])

    for _ in range(MAX_PASSES):
        if all(state.done for state in states):
            return [
                Classifier(state.model, *_label_counts(m))
                for state, m in zip(states, moments)
            ]
        for model_no, loss, gradient, upper_hessian in _compute_loss_derivatives(
            design_df, states
        ).collect():
            states[model_no].advance(
                loss, np.array(gradient), symmetric_from_upper(np.array(upper_hessian))
            )
    raise ArithmeticError(f"The logistic fit did not settle in {MAX_PASSES} passes")


def evaluate_classifiers(
    df: DataFrame, experiments: Sequence[Experiment], classifiers: Sequence[Classifier]
) -> list[ClassifierScores]:
    """Evaluate each classifier on its experiment's test set in a single pass."""
    test_df = explode_by_conditions(
        df, [experiment.test for experiment in experiments], "model_no"
    )
    scored_df = predict(
        test_df, [classifier.model for classifier in classifiers], "model_no"
    )
    score, label = col("score"), col("label")
    metrics_df = scored_df.groupBy("model_no").agg(
        count("*"),
        count_if(label == 1),
        avg(log_loss(score, label)),
        *classification_metrics((score > 0).cast("int"), label),
    )
    scores = [ClassifierScores()] * len(experiments)
    for model_no, n_test, n_high, *metrics in metrics_df.collect():
        scores[model_no] = ClassifierScores(
            n_test, n_high, *(metrics if classifiers[model_no].fitted else ())
        )
    return scores


def _label_counts(moments: Moments) -> tuple[int, int]:
    return int(moments.count), round(float(moments.count * moments.mean[-1]))


def _select_by_model(values: Iterable, data_type: str = "double") -> Column:
    """Select the element of ``values`` indexed by the row's ``model_no``."""
    return nested_literal(list(values), f"array<{data_type}>")[col("model_no")]


def _build_design_matrix(
    train_df: DataFrame, models: Sequence[LinearModel]
) -> DataFrame:
    """Impute and scale each row for its model, producing ``x0`` (the constant 1) and one column per feature."""
    feature_cols = {"x0": lit(1.0)}
    for i, name in enumerate(FEATURES):
        fill_value = _select_by_model(model.fills[i] for model in models)
        center = _select_by_model(model.centers[i] for model in models)
        scale = _select_by_model(model.spreads[i] for model in models)
        feature_cols[f"x{i + 1}"] = (coalesce(name, fill_value) - center) / scale
    return train_df.withColumns(feature_cols).select(
        "model_no", "response", *feature_cols
    )


def _compute_loss_derivatives(
    design_df: DataFrame, states: Sequence[_OptimizerState]
) -> DataFrame:
    """Compute the summed loss, its gradient and the upper triangle of its Hessian for each unconverged model."""
    coefficients = _select_by_model(
        ([state.model.intercept, *state.model.weights] for state in states),
        "array<double>",
    )
    score_sql = " + ".join(f"coefficients[{i}] * x{i}" for i in range(len(TERMS)))
    terms = (
        design_df.where(~_select_by_model((state.done for state in states), "boolean"))
        .withColumn("coefficients", coefficients)
        .selectExpr("*", f"{score_sql} AS score", "1 / (1 + exp(-score)) AS p")
        .selectExpr("*", "p - response AS slope", "p * (1 - p) AS bend")
    )
    loss = F.sum(log_loss(col("score"), col("response")))
    gradient_sql = ", ".join(f"sum(slope * x{i})" for i in range(len(TERMS)))
    hessian_sql = ", ".join(
        f"sum(bend * x{i} * x{j})" for i, j in zip(*np.triu_indices(len(TERMS)))
    )
    return terms.groupBy("model_no").agg(
        loss, expr(f"array({gradient_sql})"), expr(f"array({hessian_sql})")
    )


@dataclass
class _OptimizerState:
    """Newton optimizer state for one model. ``model`` holds the coefficients to evaluate next."""

    model: LinearModel
    done: bool
    best_loss: float = math.inf
    best: np.ndarray | None = None

    @classmethod
    def start(
        cls, name: str, threshold: float | None, moments: Moments
    ) -> _OptimizerState:
        """Initialise with one Newton step from the intercept-only model, computed from the moments alone."""
        centers = np.where(moments.count > 0, moments.low, 0.0)
        model_params = (moments.fills, centers, moments.span, np.zeros(len(FEATURES)))
        n, n_high = _label_counts(moments)
        model = LinearModel(
            name,
            "high_hours",
            threshold,
            None,
            *(values.tolist() for values in model_params),
        )
        state = cls(model, done=not 0 < n_high < n)
        if not state.done:
            base_rate = n_high / n
            scale = moments.varies / moments.span
            hessian = (
                n
                * base_rate
                * (1 - base_rate)
                * moments.covariance[:-1, :-1]
                * np.outer(scale, scale)
            )
            weights = np.linalg.solve(
                hessian + np.eye(len(FEATURES)), n * moments.covariance[:-1, -1] * scale
            )
            intercept = math.log(base_rate / (1 - base_rate)) - weights @ (
                (moments.mean[:-1] - centers) * scale
            )
            state._move_to(np.array([intercept, *weights]))
        return state

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the previous step if it increased the loss."""
        coefficients = np.array([self.model.intercept, *self.model.weights])
        loss += _PENALIZED @ coefficients**2 / 2
        if loss > self.best_loss * (1 + 1e-10):
            self._move_to((coefficients + self.best) / 2)
            return
        self.best_loss, self.best = loss, coefficients
        step = np.linalg.solve(
            hessian + np.diag(_PENALIZED), gradient + _PENALIZED * coefficients
        )
        self._move_to(coefficients - step)
        self.done = bool(np.abs(step).max() < CONVERGENCE_TOLERANCE)

    def _move_to(self, coefficients: np.ndarray) -> None:
        self.model = self.model._replace(
            intercept=float(coefficients[0]), weights=coefficients[1:].tolist()
        )
