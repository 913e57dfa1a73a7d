"""Streaming jobs for incoming dump lines and reviews: decoding, scoring, drift monitoring and regression refits.

Each job accepts a streaming DataFrame from any source. Its ``stream_*`` wrapper runs it on a table's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_pop,
    when,
)

from playgauge.functions.fields import (
    FEATURES,
    has_log_hours,
    log_hours,
    utc_day,
    valid_year,
)
from playgauge.models.linear import MODEL_SCHEMA, LinearModel, predict_saved
from playgauge.models.regression import fit_least_squares
from playgauge.operators.features import feature_columns, unpivot_columns
from playgauge.operators.moments import Cells, moment_cells
from playgauge.sources.dump import decode_reviews
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish, read_current_or_empty
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_stream, read_table
from playgauge.streaming.runner import (
    append_to_table,
    for_each_batch,
    deduplicate_stream,
)


def ingest_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Append the decoded lines to ``decoded_lines``, and return that table.

    Valid records and quarantined lines share one table, partitioned by ``status``, so a batch commits both atomically.
    """
    table_path = f"{out_dir}/decoded_lines"
    checkpoint_dir = f"{out_dir}/ingest_checkpoint"
    return append_to_table(
        decode_reviews(lines), table_path, checkpoint_dir, partition_by=["status"]
    )


def stream_ingest_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode incoming dump lines into a typed table, quarantine invalid ones, and return cumulative stats per file."""
    ingested = ingest_lines(
        read_stream(spark, data_dir, "review_lines"),
        resolve_output_folder(spark, out_dir),
    )
    return ingested.groupBy("file_name").agg(
        count_if(col("status") == "ok").alias("n_records"),
        count_if(col("status") != "ok").alias("n_rejected"),
        count("hours").alias("n_with_hours"),
        F.sum("hours").alias("total_hours"),
        count(valid_year()).alias("n_dated"),
    )


def score_deliveries(feed: DataFrame, models: DataFrame, out_dir: str) -> DataFrame:
    """Append every model's prediction for each new delivery to ``delivery_predictions``, and return that table."""
    deliveries = deduplicate_stream(
        feed.select("delivery_no", "username", "product_id", *feature_columns()),
        "delivery_no",
    )
    scored = predict_saved(deliveries, models)
    predictions = scored.select(
        "delivery_no", "model_name", "username", "product_id", "prediction"
    )
    return append_to_table(
        predictions, f"{out_dir}/delivery_predictions", f"{out_dir}/scoring_checkpoint"
    )


def stream_score_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each incoming delivery once with every saved linear model, and return all stored predictions."""
    feed = read_stream(spark, data_dir, "review_feed")
    models = read_table(spark, data_dir, "saved_models")
    return score_deliveries(feed, models, resolve_output_folder(spark, out_dir))


def track_daily_features(feed: DataFrame, out_dir: str) -> DataFrame:
    """Update and return ``daily_feature_statistics``, with one row per crawl day and feature."""
    deliveries = feed.select(
        "delivery_no", utc_day("crawled_at").alias("crawl_day"), *feature_columns()
    )
    feature_values = unpivot_columns(
        deduplicate_stream(deliveries, "delivery_no"),
        ["crawl_day"],
        FEATURES,
        "feature",
    )
    daily_stats = feature_values.groupBy("crawl_day", "feature").agg(
        count("value").alias("n_present"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        when(F.min("value") == F.max("value"), 0.0)
        .otherwise(stddev_pop("value"))
        .alias("std_value"),
    )
    root = f"{out_dir}/daily_feature_statistics"
    for_each_batch(
        daily_stats,
        "complete",
        lambda batch_df, _: publish(batch_df, root),
        f"{out_dir}/drift_checkpoint",
    )
    return read_current_or_empty(feed.sparkSession, root, daily_stats.schema)


def stream_feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily feature statistics. ``shift`` is the daily mean's scaled difference from a saved model's mean."""
    daily_stats = track_daily_features(
        read_stream(spark, data_dir, "review_feed"),
        resolve_output_folder(spark, out_dir),
    )
    models = read_table(spark, data_dir, "saved_models").withColumn(
        "feature", lit(list(FEATURES))
    )
    scaling = models.select(
        "model_name", inline(arrays_zip("feature", "fills", "spreads"))
    )
    shift = ((col("mean_value") - col("fills")) / col("spreads")).alias("shift")
    return daily_stats.join(scaling, "feature").select(
        "crawl_day", "model_name", *daily_stats.drop("crawl_day").columns, shift
    )


def refresh_regression(feed: DataFrame, out_dir: str) -> DataFrame:
    """After each batch, save the log-hours fit to all deliveries as ``refreshed_regression``; returns the last one.

    The fit needs at most 32 cells of moments. They give exactly the result of one batch run over everything,
    including the effect of later rows on the means that fill earlier rows' nulls.
    """
    spark = feed.sparkSession
    training_data = feed.where(has_log_hours()).select(
        "delivery_no", *feature_columns(), log_hours().alias("response")
    )
    root = f"{out_dir}/refreshed_regression"
    schema = f"{MODEL_SCHEMA}, n_rows bigint"

    def refit(cells: DataFrame, _: str) -> None:
        moments = Cells.of([row.cell for row in cells.collect()]).pooled()
        if moments.count:
            model = fit_least_squares(moments).as_model("log", "log_hours")
            publish(local_frame(spark, [(*model, int(moments.count))], schema), root)

    for_each_batch(
        moment_cells(deduplicate_stream(training_data, "delivery_no")),
        "complete",
        refit,
        f"{out_dir}/regression_checkpoint",
    )
    return read_current_or_empty(spark, root, schema)


def stream_regression_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the log-hours regression on all deliveries so far, and return its current coefficients."""
    model_df = refresh_regression(
        read_stream(spark, data_dir, "review_feed"),
        resolve_output_folder(spark, out_dir),
    )
    terms = [
        (*term, n_rows)
        for *model_fields, n_rows in model_df.collect()
        for term in LinearModel(*model_fields).terms()
    ]
    return local_frame(spark, terms, "term string, weight double, n_rows bigint")
