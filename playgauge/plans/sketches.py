"""Approximate statistics using two-stage aggregation, so that task size does not grow with group or table size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from playgauge.functions.fields import has_hours, valid_year
from playgauge.operators.indexing import AXES, Axis, count_ids
from playgauge.operators.ordering import with_running_totals
from playgauge.operators.splits import OUTLIER_QUANTILE
from playgauge.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Number of input partitions whose sketches are merged together in the first stage.
SKETCHES_PER_MERGE = 1_024
# Ids with at least this share of the reviews are reported.
FREQUENT_SHARE = 0.002


def _explode_scopes(reviews: DataFrame, value: Column) -> DataFrame:
    """Emit each review's ``value`` once per scope (overall, year and product), skipping null group ids."""
    year = when(valid_year().isNotNull(), substring("date", 1, 4))
    scopes = {"all": lit("all"), "year": year, "product": col("product_id")}
    groups = [
        struct(lit(scope).alias("scope"), group.alias("group_id"))
        for scope, group in scopes.items()
    ]
    return reviews.select(inline(array(*groups)), value.alias("value")).where(
        col("group_id").isNotNull()
    )


def approx_hours_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of hours overall, per year and per product.

    These are the label and outlier thresholds. A single pass shows how well the global thresholds suit each group.
    Each task pre-aggregates value counts; the estimate is the smallest value whose cumulative share reaches the target.
    """
    hours = _explode_scopes(
        read_table(spark, data_dir, "reviews").where(has_hours()), col("hours")
    )
    counts = with_running_totals(
        hours.groupBy(hours.columns).count(), ["scope", "group_id"], "value", ["count"]
    )

    def quantile(probability: float) -> Column:
        return F.min(
            when(col("count_so_far") >= probability * col("count_total"), col("value"))
        )

    return counts.groupBy("scope", "group_id").agg(
        F.sum("count").alias("n_reviews"),
        quantile(0.5).alias("median_hours"),
        quantile(OUTLIER_QUANTILE).alias("p90_hours"),
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct usernames overall, per year and per product.

    Useful for sizing the user index and factor table before building them.
    """
    reviews = read_table(spark, data_dir, "reviews").where(col("username").isNotNull())
    # Hash the usernames because the sketch ignores empty strings.
    users = _explode_scopes(reviews, xxhash64("username"))
    bucketed = users.withColumn(
        "part", floor(spark_partition_id() / SKETCHES_PER_MERGE)
    )
    sketches = bucketed.groupBy("scope", "group_id", "part").agg(
        count("*").alias("n_reviews"),
        hll_sketch_agg("value", REGISTER_BITS).alias("sketch"),
    )
    n_users = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("scope", "group_id").agg(
        F.sum("n_reviews").alias("n_reviews"), n_users.alias("n_users")
    )


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames and products that account for at least 0.2% of the reviews.

    With partial aggregation, a hot key shuffles only one row per task. Only the 500 largest counts can qualify.
    """
    reviews = read_table(spark, data_dir, "reviews")

    def find_frequent_ids(axis: Axis, n_total: int) -> DataFrame:
        top_ids = (
            count_ids(reviews, axis)
            .orderBy(desc("n_ratings"))
            .limit(math.floor(1 / FREQUENT_SHARE))
        )
        return top_ids.where(col("n_ratings") / n_total >= FREQUENT_SHARE).select(
            lit(axis.name).alias("axis"),
            col(axis.key).alias("id"),
            col("n_ratings").alias("n_reviews"),
            lit(n_total).cast("long").alias("n_total"),
        )

    users, products = map(
        find_frequent_ids,
        AXES,
        reviews.agg(*[count(axis.key) for axis in AXES]).first(),
    )
    return users.union(products)
