"""Streaming results match batch results regardless of arrival order and after crash recovery."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from playgauge.models.factors import FactorModel
from playgauge.sources.outputs import list_versions
from playgauge.streaming import (
    outcomes,
    outcomes_sql,
    rating_streams,
    rating_streams_sql,
    review_streams,
    review_streams_sql,
)
from tests import brute_force as plain
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    table,
)

STREAMING_TABLES = ("review_lines", "review_feed", "score_requests")


def run_with_crash_recovery(spark, query, tmp_path):
    """Run ``query`` on shuffled edge-case rows in two batches, deleting the first batch's commit to force a replay."""
    tables = made_up.make_edge_case_tables()
    data_dir = tmp_path / "tables"
    out_dir = tmp_path / "out"
    made_up.write_tables(
        data_dir,
        **{
            name: rows[::2] if name in STREAMING_TABLES else rows
            for name, rows in tables.items()
        },
    )
    first_run_rows = collect_rows(query(spark, str(data_dir), str(out_dir)))
    commits = list(out_dir.glob("*_checkpoint/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert_same_rows(query(spark, str(data_dir), str(out_dir)), first_run_rows)
    for name in STREAMING_TABLES:
        made_up.add_file(data_dir, name, tables[name][1::2])
    return query(spark, str(data_dir), str(out_dir))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (review_streams.stream_score_reviews, review_streams_sql.STREAM_SCORE_REVIEWS),
        (review_streams.stream_feature_drift, review_streams_sql.STREAM_FEATURE_DRIFT),
        (rating_streams.stream_latest_hours, rating_streams_sql.STREAM_LATEST_HOURS),
        (
            rating_streams.stream_daily_rating_error,
            rating_streams_sql.STREAM_DAILY_RATING_ERROR,
        ),
        (outcomes.stream_request_outcomes, outcomes_sql.STREAM_REQUEST_OUTCOMES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_restarts_do_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, query, statement
):
    assert_matches_sql(
        run_with_crash_recovery(spark, query, tmp_path), odd_dir, statement
    )


def test_partitions_stay_balanced_when_hot_key_appears_after_first_run(
    spark, as_if_large, tmp_path, monkeypatch
):
    def make_requests(request_nos, username_fn):
        return [
            dict(
                request_no=i,
                requested_at=made_up.START,
                username=username_fn(i),
                product_id="10",
            )
            for i in request_nos
        ]

    def materialize_and_record_sizes(df):
        partition_sizes[:] = [
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        ]
        return materialize(df)

    partition_sizes = []
    materialize = outcomes.materialize
    monkeypatch.setattr(outcomes, "materialize", materialize_and_record_sizes)
    feed = [
        made_up.review(username=str(i), delivery_no=i, crawled_at=made_up.START)
        for i in range(50)
    ]
    data_dir = made_up.write_tables(
        tmp_path / "tables",
        review_feed=feed,
        score_requests=make_requests(range(50), str),
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "999",
        },
    ):
        outcomes.stream_request_outcomes(spark, data_dir, f"{tmp_path}/out")
        made_up.add_file(
            data_dir, "score_requests", make_requests(range(50, 12_050), lambda _: "7")
        )
        result = outcomes.stream_request_outcomes(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(result, data_dir, outcomes_sql.STREAM_REQUEST_OUTCOMES)
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 2 * 12_000 / 6


def compute_file_totals(data_dir):
    dump = plain.read_dump(data_dir)
    for file_name in {row["file_name"] for row in dump}:
        records = [row["record"] for row in dump if row["file_name"] == file_name]
        reviews = [
            plain.coerce_record(record) for record in records if record is not None
        ]
        hours = plain.extract_hours(plain.filter_valid_hours(reviews))
        n_dated = sum(bool(plain.parse_year(row)) for row in reviews)
        yield file_name, len(reviews), records.count(None), len(hours), (
            hours.sum() if len(hours) else None
        ), n_dated


def test_ingest(spark, data_dir):
    assert_same_rows(
        review_streams.stream_ingest_dump(spark, data_dir),
        compute_file_totals(data_dir),
    )


def test_ingest_after_crash(spark, odd_dir, tmp_path):
    assert_same_rows(
        run_with_crash_recovery(spark, review_streams.stream_ingest_dump, tmp_path),
        compute_file_totals(odd_dir),
    )


def fit_batch_coefficients(data_dir):
    rows = plain.filter_valid_hours(plain.read_deliveries(data_dir), -1)
    x = plain.filled(rows, plain.feature_means(rows))
    y = np.log2(plain.extract_hours(rows) + 1)
    intercept, weights = plain.fit_least_squares(x, y)
    return [
        (term, weight, len(rows))
        for term, weight in zip(["intercept", *plain.FEATURES], [intercept, *weights])
    ]


def test_refreshed_regression(spark, data_dir):
    assert_same_rows(
        review_streams.stream_regression_refresh(spark, data_dir),
        fit_batch_coefficients(data_dir),
    )


def test_refreshed_regression_after_crash(spark, odd_dir, tmp_path):
    assert_same_rows(
        run_with_crash_recovery(
            spark, review_streams.stream_regression_refresh, tmp_path
        ),
        fit_batch_coefficients(odd_dir),
    )
    assert len(list_versions(spark, f"{tmp_path}/out/refreshed_regression")) == 3


def assert_updated_factors_reduce_error(result, data_dir):
    ratings = plain.to_ratings(plain.read_deliveries(data_dir))
    model = FactorModel.from_stacked(result)
    old_factors = [plain.read_factors(data_dir, axis) for axis in ("user", "product")]
    new_factors = []
    for key, saved_factors, factors_df in zip(
        ("username", "product_id"), old_factors, (model.users, model.products)
    ):
        rows, seen_ids = factors_df.collect(), [rating[key] for rating in ratings]
        assert sorted(row[key] for row in rows) == sorted({*saved_factors, *seen_ids})
        for row in rows:
            assert row.n_ratings == seen_ids.count(row[key]) and min(row.factors) >= 0
            assert row.n_ratings or row.factors == list(saved_factors[row[key]])
        new_factors.append({row[key]: np.array(row.factors) for row in rows})
    assert np.mean(plain.factor_errors(ratings, *new_factors) ** 2) < 0.7 * np.mean(
        plain.factor_errors(ratings, *old_factors) ** 2
    )


def test_factor_refresh_updates_only_affected_ids_and_reduces_error(spark, data_dir):
    assert_updated_factors_reduce_error(
        rating_streams.stream_factor_refresh(spark, data_dir), data_dir
    )


def test_factor_refresh_reduces_held_out_error(spark, medium_dir, tmp_path):
    train, held_out = plain.hash_split(plain.read_deliveries(medium_dir), "delivery_no")
    saved_tables = {
        name: table(medium_dir, name)
        for name in ("saved_user_factors", "saved_product_factors")
    }
    result = rating_streams.stream_factor_refresh(
        spark, made_up.write_tables(tmp_path, review_feed=train, **saved_tables)
    )
    refreshed = {(row.axis, row.id): np.array(row.factors) for row in result.collect()}
    old_model = {
        axis: plain.read_factors(medium_dir, axis) for axis in ("user", "product")
    }
    new_model = {
        axis: {name: refreshed[axis, name] for name in factors}
        for axis, factors in old_model.items()
    }
    old_errors, new_errors = (
        plain.factor_errors(plain.to_ratings(held_out), *model.values())
        for model in (old_model, new_model)
    )
    assert np.mean(new_errors**2) < 0.8 * np.mean(old_errors**2)


def test_factor_refresh_applies_each_batch_exactly_once_after_crash(
    spark, odd_dir, tmp_path
):
    assert_updated_factors_reduce_error(
        run_with_crash_recovery(spark, rating_streams.stream_factor_refresh, tmp_path),
        odd_dir,
    )
    labels = [
        version.label
        for version in list_versions(spark, f"{tmp_path}/out/refreshed_factors")
    ]
    assert labels == ["snapshot", "batch0", "batch1"]
