"""Tests that factor models satisfy their optimality conditions and that reports match the saved models."""

from contextlib import ExitStack

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from playgauge.jobs.prepared_json import load_json_ratings
from playgauge.jobs.recommendation import (
    recommendation_full_report,
    recommendation_job,
    recommendation_json_report,
)
from playgauge.models import alternating, retraining
from playgauge.models.alternating import FactorSettings, solve_non_negative
from playgauge.models.factors import (
    evaluate_factors,
    fit_factor_grid,
    load_factor_model,
    saved_factor_model,
)
from playgauge.operators.features import read_ratings
from playgauge.operators.splits import assign_random_split, split_by_hash
from playgauge.sources import scratch
from playgauge.sources.outputs import current_version, list_versions
from tests import brute_force as plain
from tests import support
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    file_mtimes,
    collect_rows,
)


def load_ratings(data_dir):
    return plain.to_ratings(plain.read_reviews(data_dir))


def as_dicts(model):
    return [
        {row[0]: np.array(row.factors) for row in df.collect()}
        for df in (model.users, model.products)
    ]


def expected_report(model, train, dev):
    """Compute the expected n_scored, mse, n_over, n_under and train_mse from the model's factors."""
    users, products = as_dicts(model)
    assert set(users) == {row["username"] for row in train} and set(products) == {
        row["product_id"] for row in train
    }
    dev_errors = plain.factor_errors(dev, users, products)
    train_errors = plain.factor_errors(train, users, products)
    assert np.mean(train_errors**2) < np.var([row["value"] for row in train])
    mse = np.mean(dev_errors**2) if len(dev_errors) else None
    return (
        len(dev_errors),
        mse,
        int(sum(dev_errors > 0)),
        int(sum(dev_errors < 0)),
        np.mean(train_errors**2),
    )


def assert_users_are_optimal(ratings, users, products):
    assert min(factors.min() for factors in [*users.values(), *products.values()]) >= 0
    optimal_users = plain.solve_factors(ratings, "username", "product_id", products)
    assert (
        plain.factor_loss(ratings, users, products)
        <= plain.factor_loss(ratings, optimal_users, products) * 1.0001
    )
    assert np.mean(plain.factor_errors(ratings, users, products) ** 2) < np.var(
        [row["value"] for row in ratings]
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 20),
    st.integers(1, 30),
    st.sampled_from([1e-3, 0.1, 10]),
)
def test_non_negative_solver_matches_reference_nnls(seed, rank, n_ratings, reg_param):
    rng = np.random.default_rng(seed)
    fixed_factors = rng.random((12, n_ratings, rank)) * (
        rng.random((12, n_ratings, rank)) < 0.7
    )
    systems = fixed_factors.transpose(0, 2, 1) @ fixed_factors + reg_param * np.eye(
        rank
    )
    targets = np.einsum("nri,nr->ni", fixed_factors, rng.normal(1, 3, (12, n_ratings)))
    targets[0] = 0
    expected = [
        plain.solve_nnls(system, target) for system, target in zip(systems, targets)
    ]
    np.testing.assert_allclose(
        solve_non_negative(systems, targets), expected, atol=1e-6
    )


def test_non_negative_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(alternating, "_FULL_EXCHANGES", -3)
    with pytest.raises(ArithmeticError):
        solve_non_negative(np.array([[[1.0, 0.9], [0.9, 1.0]]]), np.array([[1.0, 0.1]]))


def test_model_is_invariant_to_partitioning_block_size_and_other_grid_models(
    spark, odd_dir
):
    holdout = split_by_hash(read_ratings(spark, odd_dir), "review_no")
    model_settings = FactorSettings(n_sweeps=6)
    [baseline_model] = fit_factor_grid(holdout.train, [model_settings])
    with support.settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        _, grid_model = fit_factor_grid(
            holdout.train,
            [FactorSettings(3, 1.0, 6), model_settings],
            pairs_per_block=160,
        )
        metrics = evaluate_factors(grid_model, holdout)
    assert_same_rows(grid_model.stacked(), baseline_model.stacked(), tolerance=1e-6)
    assert metrics == pytest.approx(evaluate_factors(baseline_model, holdout))
    assert_users_are_optimal(
        plain.hash_split(load_ratings(odd_dir))[0], *as_dicts(grid_model)
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = scratch._SHUFFLE_CLEANUP
    first_stack = ExitStack()
    second_stack = ExitStack()
    with support.settings(spark, {config_key: "false"}):
        for stack in (first_stack, second_stack):
            stack.enter_context(scratch.freeing_shuffles(spark))
        first_stack.close()
        assert spark.conf.get(config_key) == "true"
        second_stack.close()
        assert spark.conf.get(config_key) == "false"


def test_full_report_matches_saved_model(spark, data_dir, tmp_path):
    report = recommendation_full_report(spark, data_dir, str(tmp_path))
    train, dev = plain.hash_split(load_ratings(data_dir))
    model = load_factor_model(spark, f"{tmp_path}/model")
    *dev_metrics, train_mse = expected_report(model, train, dev)
    users, products = as_dicts(model)
    dev_labels = np.array(
        [
            row["value"]
            for row in dev
            if row["username"] in users and row["product_id"] in products
        ]
    )
    baseline_mse = np.mean((dev_labels - np.mean([row["value"] for row in train])) ** 2)
    assert_same_rows(
        report, [(len(train), len(dev), *dev_metrics, baseline_mse, train_mse)]
    )


def test_recommendation_job(spark, data_dir, tmp_path):
    sample = [
        {**plain.coerce_record(row["record"]), "line_no": row["line_no"]}
        for row in plain.read_dump(data_dir)
        if row["record"]
        and not isinstance(row["record"].get("hours"), str)
        and plain.bucket("s", row["line_no"]) < 20
    ]
    train, dev = plain.hash_split(plain.filter_valid_hours(sample, -1), "line_no")
    report = recommendation_job(spark, data_dir, str(tmp_path))
    metrics = expected_report(
        load_factor_model(spark, f"{tmp_path}/model"),
        plain.to_ratings(train),
        plain.to_ratings(dev),
    )
    assert_same_rows(report, [(len(train), len(dev), *metrics)])


def test_report_on_random_sample_of_prepared_json(spark, medium_dir, tmp_path):
    reviews = collect_rows(
        load_json_ratings(spark, medium_dir).withColumn(
            "side", assign_random_split("line_no")
        )
    )
    train, dev = (
        [row for row in reviews if row["side"] == split] for split in ("train", "dev")
    )
    report = recommendation_json_report(spark, medium_dir, str(tmp_path))
    metrics = expected_report(
        load_factor_model(spark, f"{tmp_path}/model"),
        plain.to_ratings(train),
        plain.to_ratings(dev),
    )
    assert_same_rows(report.drop("mean_mse"), [(len(train), len(dev), *metrics)])


def warm_start_trace(data_dir, n_sweeps):
    ratings = load_ratings(data_dir)
    saved_factors = plain.read_factors(data_dir, "product")
    products = {
        row["product_id"]: saved_factors.get(row["product_id"], np.full(10, 0.5))
        for row in ratings
    }
    for sweep in range(1, n_sweeps + 1):
        users = plain.solve_factors(ratings, "username", "product_id", products)
        products = plain.solve_factors(ratings, "product_id", "username", users)
        errors = plain.factor_errors(ratings, users, products)
        yield sweep, plain.factor_loss(ratings, users, products), np.mean(errors**2)


def test_warm_start_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    warm_start_args = (
        read_ratings(spark, odd_dir),
        saved_factor_model(spark, odd_dir).products,
        str(tmp_path),
    )
    original_factor_table = retraining.factor_table
    checkpoint_dir = f"{tmp_path}/sweeps"

    def fail_in_second_sweep(*args):
        df = original_factor_table(*args)
        return (
            df.where("assert_true(product_id <> '77') IS NULL")
            if list_versions(spark, checkpoint_dir)
            else df
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(retraining, "factor_table", fail_in_second_sweep)
        retraining.warm_start(*warm_start_args, FactorSettings(n_sweeps=3))
    assert len(list_versions(spark, checkpoint_dir)) == 1 and not list_versions(
        spark, f"{tmp_path}/model"
    )

    mtimes_before = file_mtimes(current_version(spark, checkpoint_dir))
    trace = list(warm_start_trace(odd_dir, 3))
    assert_same_rows(
        retraining.warm_start(*warm_start_args, FactorSettings(n_sweeps=3)),
        trace,
        tolerance=1e-7,
    )
    assert (
        mtimes_before.items() <= file_mtimes(tmp_path).items()
        and len(list_versions(spark, checkpoint_dir)) == 3
    )
    saved_factors = as_dicts(load_factor_model(spark, f"{tmp_path}/model"))
    assert plain.factor_loss(load_ratings(odd_dir), *saved_factors) == pytest.approx(
        trace[-1][1]
    )


def test_warm_start_rejects_resume_with_changed_inputs(spark, odd_dir, tmp_path):
    ratings_df = read_ratings(spark, odd_dir)
    initial_factors_df = saved_factor_model(spark, odd_dir).products
    base_settings = FactorSettings(n_sweeps=1)
    retraining.warm_start(ratings_df, initial_factors_df, str(tmp_path), base_settings)
    mtimes_before = file_mtimes(tmp_path)
    for changed_input, (*input_dfs, resume_settings) in {
        "ratings": (
            ratings_df.withColumn("log_hours", ratings_df.log_hours + 1),
            initial_factors_df,
            base_settings,
        ),
        "start": (ratings_df, initial_factors_df.limit(1), base_settings),
        "settings": (
            ratings_df,
            initial_factors_df,
            base_settings._replace(penalty=1.0),
        ),
    }.items():
        with pytest.raises(ValueError, match=f"with other {changed_input}\\."):
            retraining.warm_start(*input_dfs, str(tmp_path), resume_settings)
    assert file_mtimes(tmp_path) == mtimes_before
