"""Query plans have the properties needed at scale: pruned scans, no unnecessary shuffles, balanced partitions."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from playgauge.functions.fields import has_hours
from playgauge.operators.features import read_ratings
from playgauge.operators.joins import plan_salting
from playgauge.operators.ordering import with_running_totals
from playgauge.operators.splits import split_then_drop
from playgauge.plans import regression, saved_models, sketches, splits
from playgauge.sources.scratch import materialize
from playgauge.sources.tables import read_table
from playgauge.streaming.outcomes import join_outcomes
from playgauge.streaming.rating_streams import (
    read_affected_factors,
    refreshed_factors_table,
    stream_factor_refresh,
)
from playgauge.streaming.runner import deduplicate_stream
from tests.support import executed_plan, settings


def final_plan(df) -> str:
    return executed_plan(df).split("== Initial Plan ==")[0]


def shuffle_keys(df) -> list[str]:
    """Return the first partitioning key of each shuffle in the plan of ``df``, excluding cached subplans."""
    keys, cached_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if cached_depth is not None and depth > cached_depth:
            continue
        cached_depth = depth if "InMemoryRelation" in line else None
        keys += (
            re.findall(r"Exchange (?:\w+\()+(\w+)#", line)
            if "Broadcast" not in line
            else []
        )
    return keys


@pytest.mark.parametrize(
    "query",
    [
        splits.contiguous_folds,
        splits.hash_sample_split,
        splits.median_labels,
        splits.outlier_trim,
    ],
)
def test_splits_and_labels_prune_columns_and_avoid_shuffles(spark, sample_dir, query):
    plan = final_plan(query(spark, sample_dir))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<review_no:bigint,hours:double>" in plan
    )


def test_split_boundary_filter_is_pushed_down(spark, sample_dir):
    dev = split_then_drop(
        read_table(spark, sample_dir, "reviews"), "review_no"
    ).dev.where(has_hours())
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", final_plan(dev))[1]
    assert (
        "GreaterThanOrEqual(review_no" in pushed_filters
        and "LessThan(hours,Infinity)" in pushed_filters
    )


def test_prediction_uses_single_scan_without_python_udfs(spark, sample_dir):
    plan = final_plan(regression.log_regression_predictions(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Join|Python|Arrow", plan)


def test_groups_are_partially_aggregated_before_single_shuffle(spark, sample_dir):
    plan = final_plan(saved_models.saved_model_errors_by_product(spark, sample_dir))
    assert plan.count("Exchange") == 1 and "partial_" in plan.split("Exchange")[1]


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_hours_thresholds,
        sketches.approx_distinct_reviewers,
        sketches.approx_frequent_ids,
    ],
)
def test_sketches_preserve_input_partitions_and_aggregate_before_shuffle(
    spark, sample_dir, query
):
    with mock.patch.object(
        sketches, "with_running_totals", wraps=with_running_totals
    ) as running_totals_spy:
        result = query(spark, sample_dir)
    plan = final_plan(
        running_totals_spy.call_args.args[0] if running_totals_spy.called else result
    )
    assert (
        not re.search(r"Coalesce \d", plan)
        and "partial_" in plan.split("FileScan")[0].split("Exchange")[-1]
    )


def test_cutoffs_score_each_review_once(spark, sample_dir):
    assert (
        final_plan(saved_models.saved_classifier_cutoffs(spark, sample_dir)).count(
            ".intercept"
        )
        == 1
    )


def test_running_totals_use_one_partition_per_range(spark):
    df = spark.range(8_000).selectExpr("'all' AS group", "id", "1 AS n")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        totals_df = with_running_totals(df, ["group"], "id", ["n"])
        assert len(re.findall(r"\bExchange", final_plan(totals_df))) == 1
        assert (
            totals_df.where("n_so_far = id + 1")
            .select(spark_partition_id())
            .distinct()
            .count()
            == 16
        )


def test_plan_salting_detects_hot_keys_in_multiple_columns(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS a", "id AS b", "nullif(id % 2 * id, 0) AS c"
    )
    salting_plans = plan_salting(df, ["a", "b", "c"])
    assert [len(salting_plans[key].salts) for key in "abc"] == [1, 0, 1]


def test_stream_is_partially_deduplicated_before_shuffle(spark):
    plan = final_plan(
        deduplicate_stream(spark.range(1_000).select((col("id") % 3).alias("id")), "id")
    )
    assert "MapInArrow" in plan.split("Exchange")[1]


def test_join_outcomes_balances_same_second_hot_keys_in_either_stream(
    spark, as_if_large
):
    def make_skewed_events(hot_user, id_col, time_col):
        username_expr = f"if(id % 3 = 0, '{hot_user}', string(id)) AS username"
        df = spark.range(30_000).selectExpr(
            f"id AS {id_col}", username_expr, f"timestamp_seconds(0) AS {time_col}"
        )
        return df.withColumn("product_id", lit("77"))

    requests = make_skewed_events("1", "request_no", "requested_at")
    ratings = make_skewed_events("2", "delivery_no", "crawled_at").withColumn(
        "log_hours", lit(1.0)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        joined_df = join_outcomes(requests, ratings)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 2 * 40_000 / 20


def test_factor_refresh_scans_only_affected_buckets(spark, sample_dir, tmp_path):
    stream_factor_refresh(spark, sample_dir, str(tmp_path))
    one_rating = materialize(read_ratings(spark, sample_dir).limit(1))
    plan = final_plan(
        read_affected_factors(refreshed_factors_table(spark, str(tmp_path)), one_rating)
    )
    assert (
        len(re.findall(r"FileScan parquet \[axis", plan))
        == plan.count("PushedFilters: [In(bucket")
        == 1
    )
