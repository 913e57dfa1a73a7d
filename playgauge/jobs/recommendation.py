"""Predict a user's log hours in a game with collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playgauge.functions.buckets import SAMPLE_PERCENT
from playgauge.functions.fields import has_both_ids, has_log_hours, log_hours
from playgauge.jobs.conversion import ConvertedDump, convert
from playgauge.models.factors import SCORES_SCHEMA, evaluate_factors, fit_factors
from playgauge.operators.splits import (
    Holdout,
    sample_at_random,
    sample_by_hash,
    split_by_hash,
)
from playgauge.session import timed
from playgauge.sources.json_lines import parse_json, typed_columns
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

REPORT_SCHEMA = f"{SCORES_SCHEMA}, train_seconds double"


def train_recommender(
    reviews: Holdout, out_dir: str, key: str = "line_no"
) -> DataFrame:
    """Fit the factor model on reviews split by ``key``, and publish ``model`` and ``report``.

    Error metrics are computed on the model reloaded from its saved files. Ratings with a missing id count towards
    the size of their split but are excluded from training and scoring.
    """
    # Training and scoring both read the ratings, so materialize them to parse and sample the source only once.
    columns = [
        key,
        "username",
        "product_id",
        log_hours().alias("log_hours"),
        reviews.in_train.alias("in_train"),
    ]
    ratings = materialize(reviews.rows.where(has_log_hours()).select(columns))
    holdout = Holdout(ratings, col("in_train"))
    model, seconds = timed(lambda: fit_factors(holdout.train.where(has_both_ids())))
    metrics = evaluate_factors(model.save(f"{out_dir}/model"), holdout)
    return publish_report(
        local_frame(ratings.sparkSession, [(*metrics, seconds)], REPORT_SCHEMA),
        f"{out_dir}/report",
    )


def run_recommendation(
    dump: ConvertedDump, out_dir: str, sample_percent: int = SAMPLE_PERCENT
) -> DataFrame:
    """Read a converted dump with the declared nine-field schema, and train the recommender on a sample of it."""
    return train_recommender(
        sample_by_hash(dump.reviews, "line_no", sample_percent), out_dir
    )


def recommendation_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a factor model on a fifth of the raw dump's ratings, and return its holdout metrics.

    The dump is first converted to JSON, which later runs with the same ``out_dir`` reuse. Errors are in log
    hours and cover the ``n_scored`` dev ratings whose user and product were both seen in training.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    dump = convert(read_table(spark, data_dir, "review_lines"), f"{out_dir}/json")
    return run_recommendation(dump, out_dir).drop("mean_mse", "train_seconds")


def recommendation_json_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a factor model on a seeded random fifth of the prepared JSON, and return its holdout metrics."""
    reviews = parse_json(read_table(spark, data_dir, "review_json")).select(
        "line_no", *typed_columns()
    )
    return train_recommender(
        sample_at_random(reviews, "line_no"), resolve_output_folder(spark, out_dir)
    ).drop("train_seconds")


def recommendation_full_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a factor model without sampling the ratings, and return its holdout metrics."""
    reviews = split_by_hash(
        read_table(spark, data_dir, "reviews").where(has_both_ids()), "review_no"
    )
    return train_recommender(
        reviews, resolve_output_folder(spark, out_dir), "review_no"
    ).drop("train_seconds")
