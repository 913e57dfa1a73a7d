"""Linear models with their imputation and scaling parameters, in one format for fitting, saving and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from playgauge.functions.fields import FEATURES, hours_from_log
from playgauge.operators.ordering import with_row_number
from playgauge.sources.local import nested_literal, local_frame
from playgauge.sources.outputs import publish, read_current
from playgauge.sources.tables import SCHEMAS

MODEL_SCHEMA = SCHEMAS["saved_models"]
REGRESSION_TARGETS = ("hours", "log_hours")
TERMS = ("intercept", *FEATURES)

# Up to this many saved models are collected and inlined in the query plan; larger model tables are joined.
MAX_INLINE_MODELS = 1_000

# SQL expression that scores a row using the ``model`` struct column.
_SCORE = "model.intercept + " + " + ".join(
    f"model.weights[{i}] * ((coalesce({name}, model.fills[{i}]) - model.centers[{i}]) / model.spreads[{i}])"
    for i, name in enumerate(FEATURES)
)


class LinearModel(NamedTuple):
    """Scores a review as ``intercept + sum(weight * (feature - center) / spread)``, imputing nulls with ``fills``.

    ``target`` identifies what the score represents: 'hours', 'log_hours', or 'high_hours' for the log odds that
    the hours exceed ``threshold``. A model fitted on empty data has no intercept and predicts null.
    """

    model_name: str
    target: str
    threshold: float | None
    intercept: float | None
    fills: list[float]
    centers: list[float]
    spreads: list[float]
    weights: list[float]

    def terms(self) -> list[tuple[str, float | None]]:
        """Return (name, coefficient) pairs for the intercept and the weights."""
        return list(zip(TERMS, [self.intercept, *self.weights]))


def save_models(spark: SparkSession, models: Sequence[LinearModel], root: str) -> None:
    """Publish ``models`` as the current version under ``root``."""
    publish(local_frame(spark, models, MODEL_SCHEMA), root)


def load_models(spark: SparkSession, root: str) -> DataFrame:
    """Load the models last saved to ``root`` as a DataFrame for ``predict_saved``."""
    return read_current(spark, root, MODEL_SCHEMA)


def explode_by_conditions(
    df: DataFrame, conditions: Sequence[Column], index_col: str
) -> DataFrame:
    """Emit each row once per condition it satisfies, with that condition's index in ``index_col``.

    This lets a single scan serve several overlapping training or test sets.
    """
    matches = array(
        *[when(condition, i) for i, condition in enumerate(conditions)]
    ).cast("array<int>")
    return df.withColumn(index_col, explode(matches)).where(col(index_col).isNotNull())


def predict(
    df: DataFrame, models: Sequence[LinearModel], model_no_col: str | None = None
) -> DataFrame:
    """Add ``model`` (a struct), ``model_name``, ``score`` and ``prediction`` columns to ``df``.

    Each row is scored by every model, or only by the one indexed by ``model_no_col`` if it is given.
    Predictions are hours for a regression and probabilities for a classifier.
    """
    models_lit = nested_literal(
        [model._asdict() for model in models], f"array<struct<{MODEL_SCHEMA}>>"
    )
    return _score(
        df.withColumn(
            "model",
            (
                explode(models_lit)
                if model_no_col is None
                else models_lit[col(model_no_col)]
            ),
        )
    )


def predict_saved(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Like ``predict``, but using every model in a saved table. ``df`` may be a streaming DataFrame."""
    models_df = models_df.select(*LinearModel._fields)
    model_rows = models_df.take(MAX_INLINE_MODELS + 1)
    if len(model_rows) <= MAX_INLINE_MODELS:
        return predict(df, [LinearModel(*row) for row in model_rows])
    indexed_models = with_row_number(models_df, ["model_name"], "_model_no", start=1)
    indexed_models = indexed_models.select(
        "_model_no", struct(*LinearModel._fields).alias("model")
    )
    replicated_df = df.withColumn(
        "_model_no", explode(sequence(lit(1).cast("long"), lit(indexed_models.count())))
    )
    return _score(replicated_df.join(indexed_models, "_model_no").drop("_model_no"))


def predicted_label() -> Column:
    """Return the ``predicted_label`` column for scored rows: 0 or 1 for a classifier, null for a regression."""
    return when(
        col("model.target") == "high_hours", (col("score") > 0).cast("int")
    ).alias("predicted_label")


def _score(df: DataFrame) -> DataFrame:
    score = col("score")
    target = col("model.target")
    prediction = (
        when(target == "hours", score)
        .when(target == "log_hours", hours_from_log(score))
        .when(target == "high_hours", 1 / (1 + exp(-score)))
    )
    scored_df = df.withColumns(
        {"model_name": col("model.model_name"), "score": expr(_SCORE)}
    )
    return scored_df.withColumn("prediction", prediction)
