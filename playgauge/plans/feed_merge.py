"""Maintain a table of current hours per user and product by upserting the crawler's deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from playgauge.functions.fields import has_both_ids, has_hours, utc_day
from playgauge.sources.outputs import publish
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_table
from playgauge.sources.upserts import SNAPSHOT, UpsertTable

DAYS_PER_BATCH = 14
PAIR = ["username", "product_id"]
SCHEMA = "username string, product_id string, crawled_at timestamp, delivery_no bigint, hours double, reviewed boolean"


def current_hours_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the upsert table with one row per user and product."""
    return UpsertTable(spark, root, SCHEMA, _get_latest_per_pair)


def _get_latest_per_pair(rows: DataFrame) -> DataFrame:
    """Return the latest crawled row per pair. Snapshot rows have a null crawl time, so any delivery supersedes them."""
    latest = F.max(struct("crawled_at", "delivery_no", "hours")).alias("newest")
    return (
        rows.groupBy(PAIR)
        .agg(latest, bool_or("reviewed").alias("reviewed"))
        .select(*PAIR, "newest.*", "reviewed")
    )


def initialize_table(table: UpsertTable, reviews: DataFrame) -> None:
    """Seed a new table with each pair's latest review. An existing table is left unchanged."""
    latest_reviews = reviews.where(has_hours() & has_both_ids()).groupBy(PAIR)
    latest_reviews = latest_reviews.agg(
        lit(None).cast("timestamp").alias("crawled_at"),
        lit(None).cast("bigint").alias("delivery_no"),
        max_by("hours", "review_no").alias("hours"),
        lit(True).alias("reviewed"),
    )
    table.upsert(latest_reviews, SNAPSHOT)


def merge_deliveries(
    table: UpsertTable, feed: DataFrame, days_per_batch: int = DAYS_PER_BATCH
) -> None:
    """Upsert valid deliveries in batches of whole UTC days, based on ``received_at``.

    A batch is identified by its start date, row count and a checksum of its delivery numbers. It is skipped if
    already stored, and merged again if the feed's deliveries for those days have changed.
    """
    day = utc_day("received_at")
    batch_start = date_sub(day, pmod(unix_date(day), days_per_batch))
    valid = feed.where(has_hours() & has_both_ids()).withColumn("reviewed", lit(False))
    micros = unix_micros("received_at")
    batches = valid.groupBy(batch_start).agg(
        count("*"), F.sum(F.hash("delivery_no")), F.min(micros), F.max(micros)
    )
    for start_date, n_rows, checksum, earliest, latest in sorted(batches.collect()):
        # Filter on a timestamp range so that the predicate is pushed down to the scan.
        in_batch = col("received_at").between(
            timestamp_micros(lit(earliest)), timestamp_micros(lit(latest))
        )
        table.upsert(
            _get_latest_per_pair(valid.where(in_batch)),
            f"{start_date}_{n_rows}rows_{checksum:x}",
        )


def merge_feed_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the reviews and return each pair's current hours. Invalid deliveries are quarantined.

    Retraining needs one up-to-date row per user and product. The latest crawled delivery takes precedence, even if
    its hours are lower and regardless of arrival order. ``outcome`` is 'kept' for a pair found only in the reviews,
    'inserted' for one found only in the feed, and 'updated' otherwise.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    feed = read_table(spark, data_dir, "review_feed")
    table = current_hours_table(spark, f"{out_dir}/current_hours")
    initialize_table(table, read_table(spark, data_dir, "reviews"))
    merge_deliveries(table, feed)
    table.compact()
    invalid = feed.where(col("hours").isNull() | ~(has_hours() & has_both_ids()))
    publish(invalid.distinct(), f"{out_dir}/unusable_deliveries")

    outcome = (
        when(col("delivery_no").isNull(), "kept")
        .when(col("reviewed"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(*PAIR, "hours", "delivery_no", outcome.alias("outcome"))
