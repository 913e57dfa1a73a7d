"""Regression results match the NumPy reference implementations."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from playgauge.jobs.estimation import estimation_job, estimation_report
from playgauge.models.linear import load_models, predict_saved
from playgauge.operators.features import build_feature_table
from playgauge.plans import regression
from playgauge.sources.outputs import read_current, read_report
from tests import brute_force as plain
from tests import made_up
from tests.support import assert_same_rows, collect_rows

TERMS = ["intercept", *plain.FEATURES]


def load_train_dev(data_dir):
    return plain.split_then_drop(plain.read_reviews(data_dir))


def direction(prediction, hours):
    return "over" if prediction > hours else "under"


def test_least_squares_coefficients(spark, data_dir, tmp_path):
    train, _ = load_train_dev(data_dir)
    means = plain.feature_means(train)
    intercept, weights = plain.fit_least_squares(
        plain.filled(train, means), plain.extract_hours(train)
    )
    result = regression.least_squares_model(spark, data_dir, str(tmp_path))
    assert_same_rows(result, zip(TERMS, [intercept, *weights], [None, *means]))
    saved_model = load_models(spark, f"{tmp_path}/least_squares_model").first()
    assert saved_model.fills == pytest.approx(
        means
    ) and saved_model.weights == pytest.approx(weights)


def test_constant_missing_and_collinear_features(spark, tmp_path):
    reviews = [
        made_up.review(
            hours=float(i * i % 11),
            products=2 * i + 2_000_000_000,
            page=i,
            page_order=None,
        )
        for i in range(20)
    ]
    data_dir = made_up.write_tables(
        tmp_path, n_files=3, reviews=made_up.with_review_numbers(reviews)
    )
    terms = {
        row.term: row
        for row in regression.least_squares_model(spark, data_dir).collect()
    }
    slope = np.polyfit(range(16), [row["hours"] for row in reviews[:16]], 1)[0]
    assert (terms["products"].weight, terms["page"].weight) == pytest.approx(
        (2 * slope / 5, slope / 5)
    )
    assert [
        terms[name].weight
        for name in ("review_word_count", "page_order", "early_access")
    ] == [0, 0, 0]
    assert terms["page_order"].fill_value is None


def get_dev_predictions(dev, predict):
    return [
        (row["review_no"], row["hours"], p, direction(p, row["hours"]))
        for row, p in zip(dev, predict(dev))
    ]


def fit_reference_models(train):
    """Return (alpha, l1_ratio, training row count, predict function) for each experiment."""
    errors = plain.grid_errors(train)
    best_params = min(errors, key=lambda params: np.mean(errors[params]))
    models = {
        name: (None, None, *plain.variant(name, train))
        for name in ("baseline", "trimmed", "log")
    }
    return models | {
        "elastic_net": (
            *best_params,
            len(train),
            plain.elastic_net(train, *best_params)[1],
        )
    }


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("baseline", regression.baseline_regression_predictions),
        ("trimmed", regression.trimmed_regression_predictions),
        ("elastic_net", regression.elastic_net_predictions),
    ],
)
def test_dev_predictions(spark, data_dir, name, query):
    train, dev = load_train_dev(data_dir)
    assert_same_rows(
        query(spark, data_dir),
        get_dev_predictions(dev, fit_reference_models(train)[name][-1]),
    )


def test_log_predictions(spark, data_dir):
    train, dev = load_train_dev(data_dir)
    expected = [
        (
            row["review_no"],
            row["hours"],
            math.log2(p + 1),
            p,
            direction(p, row["hours"]),
        )
        for row, p in zip(dev, plain.variant("log", train)[1](dev))
    ]
    assert_same_rows(regression.log_regression_predictions(spark, data_dir), expected)


def test_reloaded_model_scores_each_delivery_once(spark, data_dir):
    predict = plain.variant(
        "log", plain.filter_valid_hours(plain.read_reviews(data_dir), -1)
    )[1]
    feed = plain.read_deliveries(data_dir)
    expected = [
        (row["delivery_no"], math.log2(p + 1), p) for row, p in zip(feed, predict(feed))
    ]
    assert_same_rows(regression.reload_and_score_feed(spark, data_dir), expected)


def test_elastic_net_weights(spark, data_dir):
    train, _ = load_train_dev(data_dir)
    expected = {
        (*params, term): weight
        for params in plain.GRID
        for term, weight in zip(TERMS, plain.elastic_net(train, *params)[0])
    }
    actual = {
        tuple(row[:3]): row.weight
        for row in regression.elastic_net_weights(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, abs=1e-8)
    assert all(actual[key] == 0 for key, weight in expected.items() if weight == 0)


def test_elastic_net_matches_mllib(spark, sample_dir):
    train, _ = load_train_dev(sample_dir)
    x = plain.filled(train, plain.feature_means(train))
    y = plain.extract_hours(train)
    train_df = spark.createDataFrame(
        np.column_stack([x, y]).tolist(), [*plain.FEATURES, "label"]
    )
    # MLlib divides the L2 penalty by the label's standard deviation.
    l1, l2 = 0.5, 0.5 * y.std()
    estimator = LinearRegression(
        regParam=l1 + l2, elasticNetParam=l1 / (l1 + l2), solver="normal", tol=1e-12
    )
    model = estimator.fit(
        VectorAssembler(inputCols=plain.FEATURES, outputCol="features").transform(
            train_df
        )
    )
    result = regression.elastic_net_weights(spark, sample_dir).where(
        "alpha = 1 AND l1_ratio = 0.5"
    )
    weights = dict(result.select("term", "weight").collect())
    assert [weights[name] for name in plain.FEATURES] == pytest.approx(
        model.coefficients.values * x.std(0), abs=1e-5
    )


def test_grid_search(spark, data_dir):
    train, _ = load_train_dev(data_dir)
    errors = plain.grid_errors(train)
    best_params = min(errors, key=lambda params: np.mean(errors[params]))
    expected = [
        (
            *params,
            fold,
            len(held_out),
            errors[params][fold],
            np.mean(errors[params]),
            params == best_params,
        )
        for params in plain.GRID
        for fold, (_, held_out) in enumerate(plain.fold_splits(train))
    ]
    assert_same_rows(regression.elastic_net_grid_search(spark, data_dir), expected)


def test_grid_search_breaks_ties_by_smallest_hyperparameters(spark, tmp_path):
    reviews = made_up.with_review_numbers(
        [made_up.review(hours=float(i % 4)) for i in range(15)]
    )
    result = regression.elastic_net_grid_search(
        spark, made_up.write_tables(tmp_path, reviews=reviews)
    )
    best_df = result.where("is_best").select("alpha", "l1_ratio", "fold", "n_test")
    assert_same_rows(
        best_df, [(0.1, 0.2, fold, size) for fold, size in enumerate([3, 3, 2, 2, 2])]
    )


def test_cohort_shift(spark, data_dir):
    expected = []
    for experiment, (train, test) in plain.cohort_splits(
        plain.filter_valid_hours(plain.read_reviews(data_dir))
    ).items():
        for name in ("baseline", "trimmed", "log"):
            n_fit, predict = plain.variant(name, train)
            errors = plain.squared_error(predict, test), *plain.count_under_over(
                predict, test
            )
            expected.append((experiment, name, n_fit, len(test), *errors))
    assert_same_rows(regression.regression_cohort_shift(spark, data_dir), expected)


def test_feature_ablation(spark, data_dir):
    train, dev = (
        plain.filter_valid_hours(split, -1) for split in load_train_dev(data_dir)
    )
    data = [
        (
            plain.filled(split, plain.feature_means(train)),
            np.log2(plain.extract_hours(split) + 1),
        )
        for split in (train, dev)
    ]
    expected = []
    for dropped in ["none", *plain.FEATURES, "all"]:
        feature_mask = np.array(
            [dropped not in (name, "all") for name in plain.FEATURES]
        )
        intercept, weights = plain.fit_least_squares(
            data[0][0] * feature_mask, data[0][1]
        )
        expected.append(
            (
                dropped,
                *[np.mean((intercept + x @ weights - y) ** 2) for x, y in data],
                len(dev),
            )
        )
    assert_same_rows(regression.feature_ablation(spark, data_dir), expected)


def test_per_product_models(spark, data_dir, tmp_path):
    train, dev = load_train_dev(data_dir)
    expected = []
    for product in {row["product_id"] for row in train} - {None}:
        product_train, product_dev = (
            [row for row in split if row["product_id"] == product]
            for split in (train, dev)
        )
        (mean, *_), predict = plain.elastic_net(product_train, 1.0, 0.5)
        errors = [
            plain.squared_error(predict, product_train),
            plain.squared_error(predict, product_dev),
        ]
        expected.append(
            (
                product,
                len(product_train),
                len(product_dev),
                *errors,
                plain.squared_error(lambda _: mean, product_dev),
            )
        )
    assert_same_rows(
        regression.per_product_elastic_net(spark, data_dir, str(tmp_path)),
        expected,
        tolerance=1e-6,
    )
    assert read_current(spark, f"{tmp_path}/product_models").where(
        "size(weights) = 5"
    ).count() == len(expected)


def test_estimation_report(spark, data_dir):
    train, dev = load_train_dev(data_dir)
    expected = [
        (
            name,
            alpha,
            l1_ratio,
            n_fit,
            len(dev),
            plain.squared_error(predict, dev),
            *plain.count_under_over(predict, dev),
        )
        for name, (alpha, l1_ratio, n_fit, predict) in fit_reference_models(
            train
        ).items()
    ]
    lowest_mse_row = min(expected, key=lambda row: row[5])
    assert_same_rows(
        estimation_report(spark, data_dir),
        [(*row, row == lowest_mse_row) for row in expected],
    )


def test_estimation_job(spark, data_dir, tmp_path):
    train, dev = plain.split_then_drop(plain.read_dump_reviews(data_dir))
    models = fit_reference_models(train)
    expected = [
        (
            name,
            alpha,
            l1_ratio,
            len(dev),
            plain.squared_error(predict, dev),
            *plain.count_under_over(predict, dev),
        )
        for name, (alpha, l1_ratio, _, predict) in models.items()
    ]
    assert_same_rows(estimation_job(spark, data_dir, str(tmp_path)), expected)

    report = collect_rows(read_report(spark, f"{tmp_path}/report"))
    assert all(row["train_seconds"] > 0 for row in report)
    assert [row["mse"] for row in report if row["is_lowest_mse"]] == [
        min(row["mse"] for row in report)
    ]
    dev_df = build_feature_table(
        spark.createDataFrame(
            made_up.arrow_table("reviews", made_up.with_review_numbers(dev))
        ),
        "review_no",
    )
    predictions = (
        predict_saved(dev_df, load_models(spark, f"{tmp_path}/model"))
        .orderBy("review_no")
        .collect()
    )
    assert [row.prediction for row in predictions] == pytest.approx(
        models["elastic_net"][-1](dev)
    )


def test_elastic_net_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("playgauge.models.regression.MAX_SWEEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        regression.elastic_net_weights(spark, odd_dir)
