"""Holdout splits, cross-validation folds, samples, labels and cohorts for the reviews table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
)

from playgauge.functions.buckets import sample_bucket, split_bucket
from playgauge.functions.fields import cohort, has_hours, valid_year
from playgauge.operators.ordering import with_row_number
from playgauge.operators.quantiles import exact_quantile
from playgauge.operators.splits import (
    consecutive_folds,
    drop_then_split,
    label_by_median,
    outlier_threshold,
    assign_random_split,
    sample_by_hash,
    split_by_position,
    split_then_drop,
)
from playgauge.session import run_concurrently
from playgauge.sources.local import nested_literal
from playgauge.sources.outputs import publish, publish_report
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_table


def positional_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an 80/20 split in dump order, partitioned by ``side``, and return each review's position and split."""
    holdout = split_by_position(read_table(spark, data_dir, "reviews"), "review_no")
    split_df = holdout.rows.select("*", holdout.side)
    published_df = publish(
        split_df,
        f"{resolve_output_folder(spark, out_dir)}/positional_split",
        partition_by=["side"],
    )
    numbered_df = with_row_number(
        published_df.select("review_no", "side"), ["review_no"], "row_position"
    )
    return numbered_df.select("review_no", "row_position", "side")


def split_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the splits produced by dropping reviews without hours after versus before splitting.

    The regression models drop after splitting and the classifier drops before, so their dev sets differ.
    ``n_moved`` counts the reviews that the two methods assign to different splits.
    """
    reviews = read_table(spark, data_dir, "reviews")
    split_first, drop_first = run_concurrently(
        spark,
        lambda split_fn: split_fn(reviews, "review_no"),
        [split_then_drop, drop_then_split],
    )
    split_df = split_first.rows.withColumns(
        {"split_then_drop": split_first.side, "drop_then_split": drop_first.side}
    )

    def summarize_split(method: str, side: str) -> Column:
        side_filter = f"FILTER (WHERE {method} = '{side}')"
        return expr(f"""struct(
            '{method}' AS method,
            '{side}' AS side,
            count(*) {side_filter} AS n_rows,
            min(review_no) {side_filter} AS first_review_no,
            max(review_no) {side_filter} AS last_review_no,
            avg(hours) {side_filter} AS mean_hours,
            count_if(split_then_drop <> drop_then_split) {side_filter} AS n_moved)""")

    stats = [
        summarize_split(method, side)
        for method in ("split_then_drop", "drop_then_split")
        for side in ("train", "dev")
    ]
    return split_df.agg(array(*stats).alias("sets")).select(inline("sets"))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training review to one of five unshuffled cross-validation folds.

    Folds follow dump order, like the holdout split. Any remainder rows go to the first folds.
    """
    train_df = split_then_drop(
        read_table(spark, data_dir, "reviews"), "review_no"
    ).train
    folds = consecutive_folds(train_df, "review_no")
    fold_size = nested_literal(folds.sizes, "array<bigint>")[col("fold")]
    return train_df.select("review_no", folds.number.alias("fold")).withColumn(
        "fold_size", fold_size
    )


def hash_sample_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a 20% hash sample 80/20. Assignments are stable across runs and as the table grows."""
    holdout = sample_by_hash(
        read_table(spark, data_dir, "reviews").where(has_hours()), "review_no"
    )
    return holdout.rows.select(
        "review_no",
        sample_bucket("review_no").alias("sample_bucket"),
        split_bucket("review_no").alias("split_bucket"),
        holdout.side,
    )


def random_sample_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split a seeded 20% random sample 80/20, write both sets and their counts, and mark unsampled rows 'unused'."""
    out_dir = resolve_output_folder(spark, out_dir)
    reviews = (
        read_table(spark, data_dir, "reviews")
        .where(has_hours())
        .withColumn("side", assign_random_split("review_no"))
    )
    sample_df = publish(
        reviews.where(col("side") != "unused"),
        f"{out_dir}/random_sample",
        partition_by=["side"],
    )
    counts = [
        count_if(col("side") == side).alias(f"n_{side}") for side in ("train", "dev")
    ]
    publish_report(sample_df.agg(*counts), f"{out_dir}/random_sample_report")
    return reviews.select("review_no", "product_id", "hours", "side")


def median_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review 1 if its hours exceed the exact training median, otherwise 0.

    Dev rows are excluded when computing ``threshold``. Hours equal to the threshold are labelled 0.
    """
    holdout, threshold = label_by_median(
        drop_then_split(read_table(spark, data_dir, "reviews"), "review_no")
    )
    return holdout.rows.select(
        "review_no",
        holdout.side,
        lit(threshold).cast("double").alias("threshold"),
        "label",
    )


def outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training reviews above the exact 90th percentile of training hours, keeping all dev reviews.

    A few extreme playtimes would dominate the squared error. The dev set is not trimmed, so a model fitted
    without outliers is still evaluated on them.
    """
    holdout = split_then_drop(read_table(spark, data_dir, "reviews"), "review_no")
    threshold = lit(outlier_threshold(holdout.train)).cast("double")
    trimmed_df = holdout.rows.where(~holdout.in_train | (col("hours") <= threshold))
    return trimmed_df.select(
        "review_no", holdout.side, "hours", threshold.alias("threshold")
    )


def year_cohort_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return review, user and product counts, median hours and class balance for the old, new and undated cohorts.

    Also writes the labelled reviews partitioned by cohort. ``share_high`` uses the same training median for
    every cohort, so it shows the shift in class balance between the periods that the cohort experiments compare.
    """
    holdout, _ = label_by_median(
        drop_then_split(read_table(spark, data_dir, "reviews"), "review_no")
    )
    labelled_df = holdout.rows.select(
        "*", holdout.side, cohort(valid_year()).alias("cohort")
    )
    labelled_df = publish(
        labelled_df,
        f"{resolve_output_folder(spark, out_dir)}/labelled_reviews",
        partition_by=["cohort"],
    )

    cohorts = ("old", "new", "undated")
    medians = run_concurrently(
        spark,
        lambda name: exact_quantile(
            labelled_df.where(col("cohort") == name), "hours", 0.5
        ),
        cohorts,
    )
    return labelled_df.groupBy("cohort").agg(
        count("*").alias("n_reviews"),
        count_if(col("side") == "train").alias("n_from_train"),
        count_distinct("username").alias("n_users"),
        count_distinct("product_id").alias("n_products"),
        nested_literal(dict(zip(cohorts, medians)), "map<string, double>")[
            col("cohort")
        ].alias("median_hours"),
        avg("label").alias("share_high"),
    )
