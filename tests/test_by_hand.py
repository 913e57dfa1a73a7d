"""Tests of query results and saved outputs against hand-computed values for a few synthetic reviews."""

import math

import pytest

from playgauge.models.scaling import load_scalers
from playgauge.plans import (
    classifier,
    features,
    quality,
    ratings,
    saved_factors,
    saved_models,
    splits,
)
from playgauge.sources.outputs import current_version, read_current
from tests import made_up
from tests.support import assert_same_rows


def reviews(columns: str, *rows) -> list[dict]:
    return [made_up.review(**dict(zip(columns.split(), row))) for row in rows]


@pytest.fixture(scope="module")
def six_reviews(tmp_path_factory):
    """Write six reviews whose train set depends on when invalid rows are dropped.

    Splitting first trains on reviews 1, 2 and 4. Dropping first adds review 5, giving a train median of 5 hours.
    """
    rows = reviews(
        "review_no username product_id text products early_access page date hours",
        (1, "ann", "a", "one", 2, False, 1, "2013-01-01", 1.0),
        (2, "ann", "b", "a\xa0b c", None, True, 2, "2014-12-31", 3.0),
        (3, "bo", "a", "", 9, None, 9, "201", math.nan),
        (4, "bo", "a", "x\u200by z", 4, False, 3, "2015-01-01", 7.0),
        (5, None, "a", None, 6, True, 4, "2015-02-30", 15.0),
        (6, "cy", "c", "one", 3, False, 5, "2016-05-05", 31.0),
    )
    scaling = dict(
        fills=[4.0] * 5, centers=[0.0] * 5, spreads=[1.0] * 5, weights=[1.0, 0, 0, 0, 0]
    )
    word_count_model = dict(
        scaling, model_name="words", target="high_hours", threshold=5.0, intercept=0.0
    )
    return made_up.write_tables(
        tmp_path_factory.mktemp("six"), reviews=rows, saved_models=[word_count_model]
    )


@pytest.fixture(scope="module")
def ten_ratings(tmp_path_factory):
    """Write ten ratings. The first five review numbers hash to the train split and the rest to dev."""
    rows = reviews(
        "review_no username product_id hours",
        (1, "ann", "a", 1.0),
        (3, "ann", "a", 7.0),
        (6, "ann", "b", 3.0),
        (7, "bo", "a", 63.0),
        (8, None, "c", 1.0),
        (2, "bo", "b", 15.0),
        (4, "cy", "a", 1.0),
        (5, "ann", "c", 3.0),
        (15, "cy", "d", 7.0),
        (17, "ann", None, 0.0),
    )
    return made_up.write_tables(tmp_path_factory.mktemp("ten"), reviews=rows)


def test_review_features(spark, six_reviews, tmp_path):
    expected = [
        (1, 1.0, 2.0, 1.0, 0.0, 1.0, 2013, 1.0, 1.0),
        (2, 3.0, None, 1.0, 1.0, 2.0, 2014, 3.0, 2.0),
        (3, 0.0, 9.0, 1.0, None, 9.0, None, None, None),
        (4, 2.0, 4.0, 1.0, 0.0, 3.0, 2015, 7.0, 3.0),
        (5, None, 6.0, 1.0, 1.0, 4.0, None, 15.0, 4.0),
        (6, 1.0, 3.0, 1.0, 0.0, 5.0, 2016, 31.0, 5.0),
    ]
    result_df = features.review_features(spark, six_reviews, str(tmp_path))
    assert_same_rows(result_df, expected)
    assert_same_rows(
        read_current(spark, f"{tmp_path}/features").select(result_df.columns), expected
    )
    assert list(tmp_path.glob("features/*/year=2013"))


def test_year_prefix_counts(spark, six_reviews):
    expected = [(2013, 1, 0), (2014, 1, 0), (2015, 2, 1), (2016, 1, 0), (None, 1, 1)]
    assert_same_rows(quality.year_prefix_counts(spark, six_reviews), expected)


def test_feature_statistics(spark, six_reviews):
    expected = [
        ("review_word_count", 3, 0, 2.0, 1.0, 3.0, math.sqrt(2 / 3)),
        ("products", 2, 1, 3.0, 2.0, 4.0, math.sqrt(2 / 3)),
        ("page_order", 3, 0, 1.0, 1.0, 1.0, 0.0),
        ("early_access", 3, 0, 1 / 3, 0.0, 1.0, math.sqrt(2) / 3),
        ("page", 3, 0, 2.0, 1.0, 3.0, math.sqrt(2 / 3)),
    ]
    assert_same_rows(features.feature_statistics(spark, six_reviews), expected)


def test_feature_correlations(spark, six_reviews):
    actual = {
        (a, b): (n, value)
        for a, b, n, value in features.feature_correlations(
            spark, six_reviews
        ).collect()
    }
    assert len(actual) == 21 and actual["page_order", "page"] == (6, None)
    assert actual["page", "log_hours"] == pytest.approx((5, 1.0))
    assert actual["review_word_count", "page"] == pytest.approx(
        (5, -10 / math.sqrt(5.2 * 40))
    )


def test_standardized_features(spark, six_reviews, tmp_path):
    z_step = math.sqrt(3 / 2)
    z_false = -1 / math.sqrt(2)
    z_true = math.sqrt(2)
    expected = [
        (1, "train", -z_step, -z_step, 0.0, z_false, -z_step),
        (2, "train", z_step, 0.0, 0.0, z_true, 0.0),
        (4, "train", 0.0, z_step, 0.0, z_false, z_step),
        (5, "dev", 0.0, 3 * z_step, 0.0, z_true, 2 * z_step),
        (6, "dev", -z_step, 0.0, 0.0, z_false, 3 * z_step),
    ]
    assert_same_rows(
        features.standardized_features(spark, six_reviews, str(tmp_path)), expected
    )
    assert load_scalers(spark, f"{tmp_path}/standard_scaler")[1][1:4] == pytest.approx(
        (3.0, 3.0, 1 / z_step)
    )


def test_split_order_comparison(spark, six_reviews):
    expected = [
        ("split_then_drop", "train", 3, 1, 4, 11 / 3, 0),
        ("split_then_drop", "dev", 2, 5, 6, 23.0, 1),
        ("drop_then_split", "train", 4, 1, 5, 6.5, 1),
        ("drop_then_split", "dev", 1, 6, 6, 31.0, 0),
    ]
    assert_same_rows(splits.split_order_comparison(spark, six_reviews), expected)


def test_year_cohort_profile(spark, six_reviews, tmp_path):
    expected = [
        ("old", 2, 2, 1, 2, 2.0, 0.0),
        ("new", 2, 1, 2, 2, 19.0, 1.0),
        ("undated", 1, 1, 0, 1, 15.0, 1.0),
    ]
    assert_same_rows(
        splits.year_cohort_profile(spark, six_reviews, str(tmp_path)), expected
    )
    labelled_df = read_current(spark, f"{tmp_path}/labelled_reviews").select(
        "review_no", "cohort", "label"
    )
    assert_same_rows(
        labelled_df,
        [(1, "old", 0), (2, "old", 0), (4, "new", 1), (5, "undated", 1), (6, "new", 1)],
    )


def test_cohort_feature_drift(spark, six_reviews):
    expected = [
        ("review_word_count", 2, 2, 2.0, 1.5, 0.5),
        ("products", 1, 2, 2.0, 3.5, 1.0),
        ("page_order", 2, 2, 1.0, 1.0, 0.0),
        ("early_access", 2, 2, 0.5, 0.0, 0.5),
        ("page", 2, 2, 1.5, 4.0, 1.0),
        ("hours", 2, 2, 2.0, 19.0, 1.0),
    ]
    assert_same_rows(features.cohort_feature_drift(spark, six_reviews), expected)


def test_majority_baseline(spark, six_reviews):
    expected = [
        ("main", 4, 1, 0, 0, 1, 0.0),
        ("old_to_new", 2, 2, 0, 0, 2, 0.0),
        ("new_to_old", 2, 2, 1, 2, 0, 0.0),
    ]
    assert_same_rows(classifier.majority_baseline(spark, six_reviews), expected)


def test_saved_classifier_auc(spark, six_reviews):
    """Positives score 2, 4 and 1 and negatives score 1 and 3, so three of six pairs are concordant and one is tied."""
    expected = [
        ("words", "all", 3, 2, 3.5 / 6),
        ("words", "old", 0, 2, None),
        ("words", "new", 2, 0, None),
    ]
    assert_same_rows(saved_models.saved_classifier_auc(spark, six_reviews), expected)


def test_indexed_ratings(spark, ten_ratings, tmp_path):
    expected = [
        (1, "train", 0, 0, 1.0),
        (3, "train", 0, 0, 3.0),
        (6, "train", 0, 1, 2.0),
        (7, "train", 1, 0, 6.0),
    ]
    assert_same_rows(
        ratings.indexed_ratings(spark, ten_ratings, str(tmp_path)),
        [*expected, (2, "dev", 1, 1, 4.0)],
    )
    users_df = read_current(spark, f"{tmp_path}/user_index").select(
        "username", "user_index"
    )
    assert_same_rows(users_df, [("ann", 0), ("bo", 1)])


def test_product_index(spark, ten_ratings, tmp_path):
    result_df = ratings.product_index(spark, ten_ratings, str(tmp_path))
    for index_df in (result_df, read_current(spark, f"{tmp_path}/product_index")):
        assert_same_rows(
            index_df.select("product_id", "n_ratings", "product_index"),
            [("a", 3, 0), ("b", 1, 1)],
        )


def test_cold_start_coverage(spark, ten_ratings):
    means = {
        "scored": 4.0,
        "new_user": 1.0,
        "new_product": 2.0,
        "new_both": 3.0,
        "missing_id": 0.0,
    }
    assert_same_rows(
        ratings.cold_start_coverage(spark, ten_ratings),
        [(name, 1, 0.2, means[name]) for name in means],
    )


def test_rating_matrix_profile(spark, ten_ratings):
    users = [("user", 2, 2, 4, 4, 3.5), ("user", 4, 1, 4, 3, 2.0)]
    products = [
        ("product", 1, 2, 2, 2, 2.5),
        ("product", 2, 1, 2, 2, 3.0),
        ("product", 4, 1, 4, 3, 2.75),
    ]
    assert_same_rows(
        ratings.rating_matrix_profile(spark, ten_ratings), users + products
    )


def test_rating_bias_baseline(spark, ten_ratings, tmp_path):
    """The train mean is 3, giving residuals of -2 and 0 for (ann, a), -1 for (ann, b) and 3 for (bo, a)."""
    ann, bo, expected = 0, 0, [(0, 3.5, 1.5, 2, 1)]
    for iteration in range(1, 11):
        a, b = (1 - 2 * ann - bo) / 8, (-1 - ann) / 6
        ann, bo = (-3 - 2 * a - b) / 8, (3 - a) / 6
        train_mse = (
            (ann + a + 2) ** 2 + (ann + a) ** 2 + (ann + b + 1) ** 2 + (bo + a - 3) ** 2
        ) / 4
        expected.append(
            (
                iteration,
                train_mse,
                ((bo + b - 1) ** 2 + (a + 2) ** 2 + (ann + 1) ** 2) / 4,
                2,
                1,
            )
        )
    assert_same_rows(
        ratings.rating_bias_baseline(spark, ten_ratings, str(tmp_path)), expected
    )
    version_dir = current_version(spark, f"{tmp_path}/offsets")
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/user_offsets"), [("ann", ann), ("bo", bo)]
    )
    assert_same_rows(
        spark.read.parquet(f"{version_dir}/product_offsets"), [("a", a), ("b", b)]
    )


def test_co_reviewed_products(spark, ten_ratings):
    """Product a is reviewed by ann, bo and cy; b by ann and bo; c by ann; and d by cy."""
    expected = [
        ("a", 1, "b", 2, 2 / 3),
        ("a", 2, "c", 1, 1 / 3),
        ("a", 3, "d", 1, 1 / 3),
        ("d", 1, "a", 1, 1 / 3),
    ]
    expected += [
        ("b", 1, "a", 2, 2 / 3),
        ("b", 2, "c", 1, 1 / 2),
        ("c", 1, "a", 1, 1 / 3),
        ("c", 2, "b", 1, 1 / 2),
    ]
    assert_same_rows(ratings.co_reviewed_products(spark, ten_ratings), expected)


def test_factor_errors_by_activity(spark, tmp_path):
    rows = reviews(
        "username product_id hours",
        *[("ann", "a", 3.0)] * 10,
        ("bo", "a", 1.0),
        ("bo", "b", 7.0),
    )
    data_dir = made_up.write_tables(
        tmp_path,
        reviews=made_up.with_review_numbers(rows),
        saved_user_factors=[
            dict(username=name, factors=[value] * 10)
            for name, value in (("ann", 2.0), ("bo", 3.0))
        ],
        saved_product_factors=[dict(product_id="a", factors=[1.0] + [0.0] * 9)],
    )
    expected = [
        (10, 10, 10, 10, 0.0, 0, 0),
        (1, 10, 1, 1, 4.0, 1, 0),
        (1, 1, 1, 0, None, 0, 0),
    ]
    assert_same_rows(saved_factors.factor_errors_by_activity(spark, data_dir), expected)
