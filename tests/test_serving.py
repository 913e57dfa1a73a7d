"""Jobs that combine or serve saved models match reference results computed from the saved files."""

import numpy as np
import pytest

from playgauge.jobs.hybrid import hybrid_hours_job
from playgauge.models.factors import load_factor_model
from playgauge.sources.outputs import read_report
from tests import brute_force as plain
from tests.support import assert_same_rows, table
from tests.test_factors import as_dicts


def test_hybrid_job_falls_back_to_regression_on_cold_start(spark, data_dir, tmp_path):
    result = hybrid_hours_job(spark, data_dir, str(tmp_path))
    train, dev = plain.hash_split(
        plain.filter_valid_hours(plain.read_reviews(data_dir), -1)
    )
    fill_values = plain.feature_means(train)
    intercept, weights = plain.fit_least_squares(
        plain.filled(train, fill_values), np.log2(plain.extract_hours(train) + 1)
    )
    users, products = as_dicts(load_factor_model(spark, f"{tmp_path}/factors"))
    expected = []
    for row, regression_pred in zip(
        dev, intercept + plain.filled(dev, fill_values) @ weights
    ):
        has_factors = row["username"] in users and row["product_id"] in products
        prediction = (
            users[row["username"]] @ products[row["product_id"]]
            if has_factors
            else regression_pred
        )
        source = "factors" if has_factors else "regression"
        expected.append(
            (
                row["review_no"],
                np.log2(row["hours"] + 1),
                source,
                regression_pred,
                prediction,
            )
        )
    assert_same_rows(result, expected)

    factor_rows = [row for row in expected if row[2] == "factors"]
    eval_sets = {
        "factors": (factor_rows, 4),
        "regression": (factor_rows, 3),
        "combined": (expected, 4),
    }
    expected_mse = {
        name: np.mean([(row[pred_idx] - row[1]) ** 2 for row in rows])
        for name, (rows, pred_idx) in eval_sets.items()
    }
    assert dict(
        read_report(spark, f"{tmp_path}/report").select("model", "mse").collect()
    ) == pytest.approx(expected_mse)
