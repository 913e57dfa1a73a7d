"""Join the stream of prediction requests to the stream of playtimes observed afterwards.

A stateful stream-stream join fixes its partitioning permanently, so a user-product pair that later becomes a hot
key would overload one partition. Instead, both sides are stored as tables and each micro-batch join is salted anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    struct,
    unix_micros,
)

from playgauge.functions.fields import has_both_ids
from playgauge.models.factors import FactorModel, saved_factor_model
from playgauge.operators.features import build_rating_table
from playgauge.operators.joins import Salting, plan_salting
from playgauge.session import run_concurrently
from playgauge.sources.outputs import (
    publish_if_absent,
    read_appended,
    read_versions,
    list_versions,
)
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_stream
from playgauge.streaming.runner import for_each_batch, deduplicate_stream

# A delivery matches requests made up to this many hours before it was crawled.
OUTCOME_HOURS = 168
_OUTCOME_MICROS = OUTCOME_HOURS * 3_600_000_000

_IDS = ("username", "product_id")
OUTCOME_SCHEMA = (
    "request_no bigint, delivery_no bigint, log_hours double, log_prediction double"
)


def join_outcomes(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each request to its user-product pair's ratings from the following week. Both inputs must be deduplicated.

    The range join uses one-week buckets, so each request is compared with only two buckets of ratings. If a pair
    is skewed on one side, that side is salted and the other side is replicated for each salt value.
    """
    requests = _with_pair_key(requests.select("request_no", "requested_at", *_IDS))
    ratings = _with_pair_key(
        ratings.select("delivery_no", "crawled_at", "log_hours", *_IDS)
    )
    spark = ratings.sparkSession
    salts = run_concurrently(
        spark, lambda df: plan_salting(df, ["pair"])["pair"].salts, [requests, ratings]
    )
    request_salting = Salting("pair", salts[0], "request_salt")
    delivery_salting = Salting("pair", salts[1], "delivery_salt")

    requests = delivery_salting.copy(request_salting.deal(requests))
    requests = requests.withColumn(
        "slot",
        explode(array(_time_bucket("requested_at"), _time_bucket("requested_at") + 1)),
    )
    ratings = request_salting.copy(delivery_salting.deal(ratings)).withColumn(
        "slot", _time_bucket("crawled_at")
    )
    requested_us = unix_micros("requested_at")
    crawled_us = unix_micros("crawled_at")
    join_keys = sorted({"slot", *request_salting.columns, *delivery_salting.columns})
    matches = requests.join(ratings, join_keys).where(
        crawled_us.between(requested_us, requested_us + _OUTCOME_MICROS)
    )
    return matches.select("request_no", "delivery_no", "pair.*", "log_hours")


def track_outcomes(
    requests: DataFrame, feed: DataFrame, model: FactorModel, out_dir: str
) -> DataFrame:
    """Append new request-rating matches and their predictions to ``request_outcomes``, and return that table."""
    spark = feed.sparkSession
    outcomes_root = f"{out_dir}/request_outcomes"
    events_root = f"{out_dir}/outcome_events"
    new_requests = deduplicate_stream(requests.where(has_both_ids()), "request_no")
    new_ratings = deduplicate_stream(
        build_rating_table(feed, "delivery_no", "crawled_at"), "delivery_no"
    )
    events = new_requests.unionByName(new_ratings, allowMissingColumns=True)
    events = events.withColumn(
        "slot", _time_bucket(coalesce("requested_at", "crawled_at"))
    )
    is_request = col("requested_at").isNotNull()
    is_rating = col("crawled_at").isNotNull()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        publish_if_absent(
            batch_df.sortWithinPartitions("slot"), events_root, batch_label
        )
        batch_requests = batch_df.where(is_request)
        batch_ratings = batch_df.where(is_rating)
        if prior_versions := [
            version
            for version in list_versions(spark, events_root)
            if version.label != batch_label
        ]:
            min_bucket, max_bucket = batch_df.agg(
                F.min("slot") - 1, F.max("slot") + 1
            ).first()
            prior_events = read_versions(spark, prior_versions, events.schema).where(
                col("slot").between(min_bucket, max_bucket)
            )
            matches = join_outcomes(
                batch_requests, batch_ratings.union(prior_events.where(is_rating))
            )
            matches = matches.union(
                join_outcomes(prior_events.where(is_request), batch_ratings)
            )
        else:
            matches = join_outcomes(batch_requests, batch_ratings)
        outcomes = model.predict(materialize(matches)).withColumnRenamed(
            "prediction", "log_prediction"
        )
        publish_if_absent(
            outcomes.select("request_no", "delivery_no", "log_hours", "log_prediction"),
            outcomes_root,
            batch_label,
        )

    for_each_batch(events, "append", process_batch, f"{out_dir}/outcomes_checkpoint")
    return read_appended(spark, outcomes_root, OUTCOME_SCHEMA)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each request to its user-product pair's deliveries from the following week, regardless of arrival order."""
    requests, feed = (
        read_stream(spark, data_dir, name) for name in ("score_requests", "review_feed")
    )
    return track_outcomes(
        requests,
        feed,
        saved_factor_model(spark, data_dir),
        resolve_output_folder(spark, out_dir),
    )


def _time_bucket(timestamp: Column | str) -> Column:
    return floor(unix_micros(timestamp) / _OUTCOME_MICROS)


def _with_pair_key(rows: DataFrame) -> DataFrame:
    """Keep rows that have both ids and replace the ids with the composite join key ``pair``."""
    return rows.where(has_both_ids()).withColumn("pair", struct(*_IDS)).drop(*_IDS)
