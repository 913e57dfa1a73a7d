"""Feature and rating projections of the review table, used for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from playgauge.functions.fields import (
    FEATURES,
    has_both_ids,
    has_hours,
    has_log_hours,
    log_hours,
    valid_year,
    word_count,
)
from playgauge.sources.tables import read_table


def feature_columns() -> list[Column]:
    """Return the five feature columns as doubles. Nulls in the source columns are preserved."""
    derived_features = {"review_word_count": word_count("text")}
    return [
        derived_features.get(name, col(name)).cast("double").alias(name)
        for name in FEATURES
    ]


def build_feature_table(reviews: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``extra_columns``, the features, ``year``, ``hours`` and ``log_hours``. Invalid targets become null."""
    return reviews.select(
        *extra_columns,
        *feature_columns(),
        valid_year().alias("year"),
        when(has_hours(), col("hours")).alias("hours"),
        log_hours().alias("log_hours"),
    )


def build_rating_table(reviews: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select both ids and ``log_hours`` where all three exist, plus ``extra_columns``. Duplicates are kept."""
    valid_reviews = reviews.where(has_log_hours() & has_both_ids())
    return valid_reviews.select(
        *extra_columns, "username", "product_id", log_hours().alias("log_hours")
    )


def read_features(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read ``reviews`` as a feature table. Evaluation is lazy, so the text is read only if the word count is used."""
    return build_feature_table(
        read_table(spark, data_dir, "reviews"), "review_no", *extra_columns
    )


def read_ratings(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Read ``reviews`` as a rating table."""
    return build_rating_table(
        read_table(spark, data_dir, "reviews"), "review_no", *extra_columns
    )


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    value_columns: Sequence[str],
    name_column: str,
) -> DataFrame:
    """Unpivot ``value_columns`` to long format, with columns ``id_columns``, ``name_column`` and ``value``."""
    stack_args = ", ".join(f"'{column}', {column}" for column in value_columns)
    return df.select(
        *id_columns,
        expr(f"stack({len(value_columns)}, {stack_args}) AS ({name_column}, value)"),
    )
