"""Tests that job outputs are atomic, replaceable and idempotent."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from playgauge.plans import (
    feed_merge,
    quality,
    ratings,
    saved_factors,
    saved_models,
    splits,
)
from playgauge.plans.feed_merge_sql import MERGE_FEED_RATINGS
from playgauge.sources import upserts
from playgauge.sources.filesystem import glob_paths, remove_temp_folder
from playgauge.sources.outputs import (
    current_version,
    publish,
    read_current,
    read_report,
    list_versions,
)
from playgauge.sources.scratch import (
    materialize,
    release_tables,
    scratch_scope,
    get_checkpoint_folder,
)
from playgauge.sources.tables import read_table
from tests import brute_force as plain
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    file_mtimes,
    collect_rows,
    table,
)


def test_publish_replaces_current_version_only_on_success(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_current(spark, root)
    (tmp_path / "notes.txt").write_text("kept")
    publish(spark.range(3), root)
    mtimes_before = file_mtimes(tmp_path)
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).select(
                when(col("id") > 7, raise_error("stop")).otherwise(1).alias("id")
            ),
            root,
        )
    assert read_current(spark, root).count() == 3
    publish(spark.range(5), root)
    assert read_current(spark, root).count() == 5
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))


def test_scratch_scope_removes_only_its_own_temp_tables(spark, tmp_path):
    def exists(df):
        return bool(glob_paths(spark, df.inputFiles()[0]))

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark) as retain:
        temp_df = materialize(outer_df)
        published_df = publish(outer_df, str(tmp_path))
        retained_df = retain(materialize(outer_df))
        assert exists(temp_df)
    remove_temp_folder(spark, str(tmp_path))
    assert (
        exists(outer_df)
        and exists(published_df)
        and exists(retained_df)
        and not exists(temp_df)
    )
    release_tables(retained_df, published_df)
    assert exists(published_df) and not exists(retained_df)


def test_upsert_handles_snapshots_replays_and_late_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LIVE_VERSIONS", 2)
    target = upserts.UpsertTable(
        spark, str(tmp_path), "id bigint, age int", upserts.keep_greatest(["id"], "age")
    )
    assert target.read().count() == 0
    for age in (1, 4, 2, 4, 3):
        target.upsert(
            spark.range(age, age + 2).withColumn("age", lit(age)), f"age{age}"
        )
    assert [version.label for version in list_versions(spark, str(tmp_path))] == [
        "age1",
        "age4",
        "age2",
        "snapshot",
        "age3",
    ]
    assert_same_rows(target.read(), [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert_same_rows(target.read(spark.range(4, 9)), [(4, 4), (5, 4)])


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_LIVE_VERSIONS", 2)
    target = upserts.UpsertTable(
        spark, str(tmp_path), "id bigint, age int", upserts.keep_greatest(["id"], "age")
    )
    target.upsert(spark.range(50_000).withColumn("age", lit(0)), upserts.SNAPSHOT)
    for age in range(1, 5):
        target.upsert(
            spark.range(age, age + 2).withColumn("age", lit(age)), f"age{age}"
        )
    assert (
        spark.read.parquet(f"{tmp_path}/*").count() < 50_030
        and target.read().count() == 50_000
    )
    assert_same_rows(
        target.read().where("age > 0"), [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    )


def test_merge_is_idempotent_and_independent_of_order_and_batch_size(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "review_feed")
    target = feed_merge.current_hours_table(spark, f"{tmp_path}/current_hours")
    feed_merge.initialize_table(target, read_table(spark, odd_dir, "reviews"))
    feed_merge.merge_deliveries(
        target, feed_df.where("received_at > timestamp '2018-01-20'"), days_per_batch=5
    )
    target.compact()
    assert_matches_sql(
        feed_merge.merge_feed_ratings(spark, odd_dir, str(tmp_path)),
        odd_dir,
        MERGE_FEED_RATINGS,
    )

    mtimes_before = file_mtimes(target.root)
    feed_merge.merge_deliveries(target, feed_df)
    assert file_mtimes(target.root) == mtimes_before
    expected_unusable = [
        (row["delivery_no"],)
        for row in plain.read_deliveries(odd_dir)
        if not plain.is_finite(row["hours"])
        or None in (row["username"], row["product_id"])
    ]
    assert_same_rows(
        read_current(spark, f"{tmp_path}/unusable_deliveries").select("delivery_no"),
        expected_unusable,
    )


def test_distinct_batch_with_same_day_and_size_is_not_treated_as_replay(
    spark, tmp_path
):
    target = feed_merge.current_hours_table(spark, str(tmp_path))
    for delivery_no, username in enumerate(["ann", "bo"]):
        timestamps = dict(crawled_at=made_up.START, received_at=made_up.START)
        feed = made_up.arrow_table(
            "review_feed",
            [made_up.review(username=username, delivery_no=delivery_no, **timestamps)],
        )
        feed_merge.merge_deliveries(target, spark.createDataFrame(feed))
    assert_same_rows(
        target.read().select("username", "delivery_no"), [("ann", 0), ("bo", 1)]
    )


def test_extend_id_indexes_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df, second_run_df = (
        ratings.extend_id_indexes(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert first_run_df.where("is_new").count() > 0
    assert_same_rows(second_run_df, first_run_df.withColumn("is_new", lit(False)))


def test_positional_split_writes_full_rows_to_train_and_dev_partitions(
    spark, odd_dir, tmp_path
):
    splits.positional_split(spark, odd_dir, str(tmp_path))
    version_dir = current_version(spark, f"{tmp_path}/positional_split")
    for side, expected in zip(("train", "dev"), plain.cut(plain.read_reviews(odd_dir))):
        assert_same_rows(spark.read.parquet(f"{version_dir}/side={side}"), expected)


def test_each_invalid_review_is_written_once_with_failed_rules(
    spark, odd_dir, tmp_path
):
    failure_counts = {
        row.rule: row.n_failed
        for row in quality.review_validation(spark, odd_dir, str(tmp_path)).collect()
    }
    failed_rows = collect_rows(read_current(spark, f"{tmp_path}/failed_reviews"))
    assert (
        len({row["review_no"] for row in failed_rows})
        == len(failed_rows)
        == failure_counts.pop("any")
    )
    assert {
        rule: sum(rule in row["failed_rules"] for row in failed_rows)
        for rule in failure_counts
    } == failure_counts


def test_best_estimator_is_published(spark, odd_dir, tmp_path):
    best = (
        saved_models.select_best_estimator(spark, odd_dir, str(tmp_path))
        .where("is_lowest_mse")
        .first()
    )
    expected = [
        model
        for model in table(odd_dir, "saved_models")
        if model["model_name"] == best.model_name
    ]
    assert collect_rows(read_current(spark, f"{tmp_path}/current_model")) == expected


def test_dropped_requests_are_reported(spark, odd_dir, tmp_path):
    n_scored = saved_factors.score_requested_pairs(
        spark, odd_dir, str(tmp_path)
    ).count()
    n_requests = len({row["request_no"] for row in table(odd_dir, "score_requests")})
    report = read_report(spark, f"{tmp_path}/pair_predictions_report").first()
    assert (report.n_scored, report.n_dropped) == (n_scored, n_requests - n_scored)
