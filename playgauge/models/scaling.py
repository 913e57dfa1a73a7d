"""Mean imputation and feature scaling, fitted on training rows only.

MLlib's scalers are unsuitable here: they divide by the sample standard deviation, map a constant feature
to 0.5, and fail on an all-null feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, inline, lit

from playgauge.functions.fields import FEATURES
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish, read_current

_SCHEMA = "feature string, fill double, center double, spread double, min_value double, max_value double"


class FeatureScaler(NamedTuple):
    """Imputes nulls with ``fill``, then applies ``(value - center) / spread``. Yields null if all-null in training."""

    feature: str
    fill: float | None
    center: float | None
    spread: float
    min_value: float | None
    max_value: float | None


def profile_features(df: DataFrame) -> DataFrame:
    """Compute each feature's counts, mean and range, and its population standard deviation after mean imputation."""

    def build_stats_struct(name: str) -> Column:
        return expr(f"""struct(
            '{name}' AS feature,
            count({name}) AS n_present,
            count(*) - count({name}) AS n_missing,
            avg({name}) AS mean_value,
            min({name}) AS min_value,
            max({name}) AS max_value,
            if(min({name}) = max({name}), 0, sqrt(var_pop({name}) * try_divide(count({name}), count(*))))
                AS std_filled)""")

    return df.agg(array(*map(build_stats_struct, FEATURES)).alias("features")).select(
        inline("features")
    )


def fit_min_max(train: DataFrame) -> list[FeatureScaler]:
    """Fit scalers that map each feature's training range to [0, 1], and constant features to 0."""
    scalers = []
    for row in profile_features(train).collect():
        span = row.max_value - row.min_value if row.n_present else 0.0
        scalers.append(
            FeatureScaler(
                row.feature,
                row.mean_value,
                row.min_value,
                span or 1.0,
                row.min_value,
                row.max_value,
            )
        )
    return scalers


def fit_standard(train: DataFrame) -> list[FeatureScaler]:
    """Fit scalers that give each training feature zero mean and, unless it is constant, unit population variance."""
    return [
        FeatureScaler(
            row.feature,
            row.mean_value,
            row.mean_value,
            row.std_filled or 1.0,
            row.min_value,
            row.max_value,
        )
        for row in profile_features(train).collect()
    ]


def scaled_columns(scalers: Sequence[FeatureScaler]) -> list[Column]:
    """Return the imputed and scaled feature columns, without clipping."""
    return [
        (
            (coalesce(scaler.feature, lit(scaler.fill)) - lit(scaler.center))
            / scaler.spread
        ).alias(scaler.feature)
        for scaler in scalers
    ]


def save_scalers(
    spark: SparkSession, scalers: Sequence[FeatureScaler], root: str
) -> None:
    """Publish the scalers so that new data can be scaled exactly like the training data."""
    publish(local_frame(spark, scalers, _SCHEMA), root)


def load_scalers(spark: SparkSession, root: str) -> list[FeatureScaler]:
    """Load the latest scalers from ``root``, in feature order."""
    scalers = [
        FeatureScaler(*row) for row in read_current(spark, root, _SCHEMA).collect()
    ]
    return sorted(scalers, key=lambda scaler: FEATURES.index(scaler.feature))
