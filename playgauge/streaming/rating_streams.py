"""Streaming jobs for incoming ratings: latest hours, model monitoring and factor updates.

Each job accepts a streaming DataFrame from any source. Its ``stream_*`` wrapper runs it on a table's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
)

from playgauge.functions.fields import log_hours, utc_day
from playgauge.functions.metrics import regression_metrics
from playgauge.models.factors import FactorModel, saved_factor_model
from playgauge.models.retraining import SAVED_FACTORS_WEIGHT, refresh_factors
from playgauge.operators.features import build_rating_table
from playgauge.sources.outputs import publish_if_absent, read_current_or_empty
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_stream
from playgauge.sources.upserts import SNAPSHOT, UpsertTable, keep_greatest
from playgauge.streaming.runner import for_each_batch, deduplicate_stream

PAIR = ["username", "product_id"]
# Number of id hash buckets in the refreshed factors table. Each batch reads only the buckets it affects.
FACTOR_BUCKETS = 4_096


def _deduplicate_ratings(feed: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the feed's ratings, deduplicated by ``delivery_no``."""
    return deduplicate_stream(
        build_rating_table(feed, "delivery_no", *extra_cols), "delivery_no"
    )


def track_latest_hours(feed: DataFrame, out_dir: str) -> DataFrame:
    """Update and return ``latest_hours``, with one row per user-product pair. Each batch upserts only changed pairs."""
    observation = struct("crawled_at", "delivery_no", "hours")
    ratings_by_pair = _deduplicate_ratings(feed, "crawled_at", "hours").groupBy(PAIR)
    latest = ratings_by_pair.agg(
        count("*").alias("n_deliveries"),
        F.min(observation)["hours"].alias("first_hours"),
        F.max(observation)["delivery_no"].alias("delivery_no"),
        F.max(observation)["hours"].alias("hours"),
    ).withColumn("log_hours", log_hours())

    # A pair's delivery count increases with every update, so the highest count identifies its latest row.
    keep_latest = keep_greatest(PAIR, "n_deliveries")
    table = UpsertTable(
        feed.sparkSession, f"{out_dir}/latest_hours", latest.schema, keep_latest
    )
    for_each_batch(latest, "update", table.upsert, f"{out_dir}/latest_hours_checkpoint")
    return table.read()


def stream_latest_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each user-product pair's first and latest hours by crawl time as reviews are recrawled."""
    return track_latest_hours(
        read_stream(spark, data_dir, "review_feed"),
        resolve_output_folder(spark, out_dir),
    )


def track_daily_error(feed: DataFrame, model: FactorModel, out_dir: str) -> DataFrame:
    """Update and return ``daily_rating_error``, merging in each batch's metrics by crawl day."""
    spark = feed.sparkSession
    root = f"{out_dir}/daily_rating_error"
    schema = "crawl_day date, n_ratings bigint, n_scored bigint, mse double, n_over bigint, n_under bigint"

    def update_report(ratings: DataFrame, batch_label: str) -> None:
        error_metrics = regression_metrics(col("prediction"), col("log_hours"))
        batch_metrics = (
            model.predict(ratings)
            .groupBy("crawl_day")
            .agg(count("*"), count("prediction"), *error_metrics)
        )
        combined_metrics = read_current_or_empty(spark, root, schema).union(
            batch_metrics
        )
        report = combined_metrics.groupBy("crawl_day").agg(
            try_divide(F.sum(col("mse") * col("n_scored")), F.sum("n_scored")).alias(
                "mse"
            ),
            *[
                F.sum(name).alias(name)
                for name in ("n_ratings", "n_scored", "n_over", "n_under")
            ],
        )
        publish_if_absent(report.select(combined_metrics.columns), root, batch_label)

    ratings = _deduplicate_ratings(feed, utc_day("crawled_at").alias("crawl_day"))
    for_each_batch(
        ratings, "append", update_report, f"{out_dir}/rating_error_checkpoint"
    )
    return read_current_or_empty(spark, root, schema)


def stream_daily_rating_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily report of the saved factor model's coverage and errors. Late rows update their crawl day."""
    feed = read_stream(spark, data_dir, "review_feed")
    return track_daily_error(
        feed, saved_factor_model(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def refreshed_factors_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """Return the table of user and product factors, stored together so each model version is published atomically."""
    schema = "axis string, id string, factors array<float>, n_ratings bigint, weight double, bucket int"
    keep_latest = keep_greatest(["axis", "id"], "n_ratings")
    return UpsertTable(
        spark, f"{out_dir}/refreshed_factors", schema, keep_latest, sort_by="bucket"
    )


def read_affected_factors(table: UpsertTable, ratings: DataFrame) -> DataFrame:
    """Read the stored factors for the users and products in ``ratings`` with a single scan of their buckets."""
    affected_ids = _with_bucket(
        ratings.select(explode(array(PAIR)).alias("id")).distinct()
    )
    (buckets,) = affected_ids.agg(collect_set("bucket")).first()
    return table.read(
        affected_ids, expr(f"bucket IN ({', '.join(map(str, [-1, *buckets]))})")
    )


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", pmod(F.hash("id"), lit(FACTOR_BUCKETS)))


def update_factors_incrementally(
    feed: DataFrame, start: FactorModel, out_dir: str
) -> DataFrame:
    """Initialize from the ``start`` model, upsert new factors for the ids in each batch, and return all factors."""
    table = refreshed_factors_table(feed.sparkSession, out_dir)
    initial_stats = {
        "n_ratings": lit(0).cast("long"),
        "weight": lit(SAVED_FACTORS_WEIGHT),
    }
    table.upsert(_with_bucket(start.stacked().withColumns(initial_stats)), SNAPSHOT)

    def update_factors(ratings: DataFrame, batch_label: str) -> None:
        current_model = FactorModel.from_stacked(
            materialize(read_affected_factors(table, ratings))
        )
        table.upsert(
            _with_bucket(refresh_factors(ratings, current_model).stacked()), batch_label
        )

    for_each_batch(
        _deduplicate_ratings(feed),
        "append",
        update_factors,
        f"{out_dir}/factor_checkpoint",
    )
    return table.read().drop("bucket")


def stream_factor_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the saved factor model incrementally, publishing new factors for the ids in each batch.

    Returns one row per ``axis`` and ``id`` in the current model, where ``n_ratings`` counts its streamed ratings.
    Ids with no streamed ratings keep their saved factors.
    """
    feed = read_stream(spark, data_dir, "review_feed")
    initial_model = saved_factor_model(spark, data_dir)
    return update_factors_incrementally(
        feed, initial_model, resolve_output_folder(spark, out_dir)
    ).select("axis", "id", "n_ratings", "factors")
