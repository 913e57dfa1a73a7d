"""Evaluation metrics as aggregate expressions, so they can all be computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, exp, greatest, isnan, lit, log1p, when


def mean_squared_error(prediction: Column, actual: Column) -> Column:
    """Return the MSE over rows where both values are non-null, or null if there are none."""
    error = prediction - actual
    return avg(error * error)


def over_under_counts(prediction: Column, actual: Column) -> list[Column]:
    """Count overpredictions (``n_over``) and underpredictions (``n_under``), ignoring exact, null and NaN ones."""
    return [
        count_if((prediction > actual) & ~isnan(prediction)).alias("n_over"),
        count_if(prediction < actual).alias("n_under"),
    ]


def regression_metrics(prediction: Column, actual: Column) -> list[Column]:
    """Return aggregates for ``mse``, ``n_over`` and ``n_under``."""
    return [
        mean_squared_error(prediction, actual).alias("mse"),
        *over_under_counts(prediction, actual),
    ]


def classification_metrics(predicted_label: Column, label: Column) -> list[Column]:
    """Return aggregates for ``accuracy``, ``n_over`` (false positives) and ``n_under`` (false negatives)."""
    accuracy = avg((predicted_label == label).cast("int"))
    return [accuracy.alias("accuracy"), *over_under_counts(predicted_label, label)]


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row logistic loss in a numerically stable form that avoids overflow."""
    return (
        greatest(log_odds, lit(0.0)) - log_odds * label + log1p(exp(-F.abs(log_odds)))
    )


def direction(prediction: Column, actual: Column) -> Column:
    """Label each prediction as 'over', 'under' or 'equal' relative to the actual value."""
    return (
        when(prediction > actual, "over")
        .when(prediction < actual, "under")
        .when(prediction == actual, "equal")
    )
