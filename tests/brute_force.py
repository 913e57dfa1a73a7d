"""Simple single-machine, row-by-row reference implementations used to compute expected test results."""

from __future__ import annotations

import ast
import hashlib
import math
import re
import warnings
from datetime import date
from itertools import product

import numpy as np

from tests.support import table

FEATURES = ["review_word_count", "products", "page_order", "early_access", "page"]
GRID = list(product([0.1, 1.0, 10.0], [0.2, 0.5, 0.8]))


def parse_line(line):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        try:
            value = ast.literal_eval(line.strip())
        except (SyntaxError, ValueError):
            return None
    return value if isinstance(value, dict) else None


def coerce_record(record):
    def get_typed_field(name, expected_type):
        value = record.get(name)
        return (
            value
            if type(value) is expected_type
            and (expected_type is not int or -(2**31) <= value < 2**31)
            else None
        )

    try:
        hours = (
            None
            if isinstance(record.get("hours"), bool)
            else float(record.get("hours"))
        )
    except (TypeError, ValueError):
        hours = None
    return {
        "username": get_typed_field("username", str),
        "hours": hours if is_finite(hours) else None,
        "products": get_typed_field("products", int),
        "product_id": get_typed_field("product_id", str),
        "page_order": get_typed_field("page_order", int),
        "date": get_typed_field("date", str),
        "text": get_typed_field("text", str),
        "early_access": get_typed_field("early_access", bool),
        "page": get_typed_field("page", int),
    }


def read_dump(data_dir):
    """Return the dump lines in order, each with its parsed ``record`` (None if invalid)."""
    lines = sorted(table(data_dir, "review_lines"), key=lambda row: row["line_no"])
    return [{**row, "record": parse_line(row["line"])} for row in lines]


def read_dump_reviews(data_dir):
    return [
        coerce_record(row["record"])
        for row in read_dump(data_dir)
        if row["record"] is not None
    ]


def read_reviews(data_dir):
    return sorted(table(data_dir, "reviews"), key=lambda row: row["review_no"])


def read_deliveries(data_dir):
    return list(
        {row["delivery_no"]: row for row in table(data_dir, "review_feed")}.values()
    )


def read_factors(data_dir, axis):
    key = "username" if axis == "user" else "product_id"
    return {
        row[key]: np.array(row["factors"])
        for row in table(data_dir, f"saved_{axis}_factors")
    }


def is_finite(hours):
    return hours is not None and math.isfinite(hours)


def filter_valid_hours(rows, lower_bound=-math.inf):
    return [
        row for row in rows if is_finite(row["hours"]) and row["hours"] > lower_bound
    ]


def to_ratings(rows):
    valid_rows = [
        row
        for row in filter_valid_hours(rows, -1)
        if None not in (row["username"], row["product_id"])
    ]
    return [{**row, "value": math.log2(row["hours"] + 1)} for row in valid_rows]


def parse_year(row):
    try:
        return date.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\d", row["date"], re.ASCII)[0]
        ).year
    except (TypeError, ValueError):
        return None


def cohort_splits(rows):
    old_cohort = [row for row in rows if (parse_year(row) or math.inf) <= 2014]
    new_cohort = [row for row in rows if (parse_year(row) or 0) >= 2015]
    return {
        "old_to_new": (old_cohort, new_cohort),
        "new_to_old": (new_cohort, old_cohort),
    }


def bucket(salt, row_id):
    return int(hashlib.md5(f"{salt}{row_id}".encode()).hexdigest()[:8], 16) % 100


def hash_split(rows, key="review_no"):
    return [
        [row for row in rows if (bucket("t", row[key]) < 80) == in_train]
        for in_train in (True, False)
    ]


def cut(rows):
    return rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]


def split_then_drop(rows):
    return [filter_valid_hours(split) for split in cut(rows)]


def fold_splits(rows):
    """Return the (training, validation) rows for each of five cross-validation folds."""
    boundaries = np.cumsum([0, *map(len, np.array_split(range(len(rows)), 5))])
    return [
        (rows[:start] + rows[end:], rows[start:end])
        for start, end in zip(boundaries, boundaries[1:])
    ]


def extract_hours(rows):
    return np.array([row["hours"] for row in rows], dtype=float)


def raw_features(rows):
    word_counts = [
        None if row["text"] is None else len(row["text"].split()) for row in rows
    ]
    return np.array(
        [
            [n, *(row[name] for name in FEATURES[1:])]
            for n, row in zip(word_counts, rows)
        ],
        float,
    ).reshape(-1, 5)


def feature_means(rows):
    return np.ma.masked_invalid(raw_features(rows)).mean(axis=0).filled(0.0)


def filled(rows, means):
    return np.where(np.isnan(raw_features(rows)), means, raw_features(rows))


def fit_least_squares(x, y):
    """Return the intercept and the minimum-norm least-squares weights."""
    centred = np.where(np.ptp(x, axis=0) > 0, x - x.mean(axis=0), 0.0)
    weights = np.linalg.lstsq(centred, y - y.mean(), rcond=1e-10)[0]
    return y.mean() - x.mean(axis=0) @ weights, weights


def variant(name, train):
    """Fit the named regression variant and return its training row count and a function that predicts hours."""
    means = feature_means(train)
    p90_hours = np.percentile(extract_hours(train), 90)
    variant_rows = {
        "baseline": train,
        "trimmed": [row for row in train if row["hours"] <= p90_hours],
        "log": filter_valid_hours(train, -1),
    }
    y = (
        np.log2(extract_hours(variant_rows[name]) + 1)
        if name == "log"
        else extract_hours(variant_rows[name])
    )
    intercept, weights = fit_least_squares(filled(variant_rows[name], means), y)

    def predict(test):
        score = intercept + filled(test, means) @ weights
        return 2**score - 1 if name == "log" else score

    return len(y), predict


def elastic_net(train, alpha, l1_ratio):
    """Fit an elastic net by enumerating all sign patterns, and return the coefficients and a prediction function."""
    means = feature_means(train)
    y = extract_hours(train)
    x = filled(train, means)
    scale = np.where(np.ptp(x, axis=0) > 0, 1 / np.maximum(x.std(axis=0), 1e-300), 0.0)
    z = (x - means) * scale
    gram = z.T @ z / len(y) + alpha * (1 - l1_ratio) * np.eye(5)
    rhs = z.T @ (y - y.mean()) / len(y)
    signs = np.array(list(product([0, 1, -1], repeat=5)))
    active = signs != 0
    active_grams = np.where(active[:, :, None] & active[:, None, :], gram, np.eye(5))
    candidates = np.linalg.solve(
        active_grams, (active * (rhs - alpha * l1_ratio * signs))[..., None]
    )[..., 0]
    losses = (
        ((candidates @ gram) * candidates).sum(1) / 2
        - candidates @ rhs
        + alpha * l1_ratio * np.abs(candidates).sum(1)
    )
    weights = candidates[losses.argmin()]
    return [y.mean(), *weights], lambda test: y.mean() + (
        filled(test, means) - means
    ) * scale @ weights


def squared_error(predict, rows):
    return float(np.mean((predict(rows) - extract_hours(rows)) ** 2)) if rows else None


def grid_errors(train):
    return {
        params: [
            squared_error(elastic_net(fold_train, *params)[1], held_out)
            for fold_train, held_out in fold_splits(train)
        ]
        for params in GRID
    }


def count_under_over(predict, rows):
    return int(np.sum(predict(rows) < extract_hours(rows))), int(
        np.sum(predict(rows) > extract_hours(rows))
    )


def logistic(train, threshold):
    """Return logistic regression coefficients and a probability function, or None if ``train`` lacks either class."""
    y = extract_hours(train) > threshold
    if y.all() or not y.any():
        return None
    means = feature_means(train)
    mins = filled(train, means).min(axis=0)
    ranges = np.ptp(filled(train, means), axis=0)

    def build_design_matrix(rows):
        return np.column_stack(
            [
                np.ones(len(rows)),
                (filled(rows, means) - mins) / np.where(ranges > 0, ranges, 1),
            ]
        )

    x, weights, penalty = (
        build_design_matrix(train),
        np.zeros(6),
        np.diag([0.0, 1, 1, 1, 1, 1]),
    )
    for _ in range(80):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 0.5 * np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    return weights, lambda rows: 1 / (1 + np.exp(-build_design_matrix(rows) @ weights))


def classifier_scores(train, test, threshold):
    """Return the log loss, accuracy, false positive count and false negative count."""
    model = logistic(train, threshold)
    if model is None or not test:
        return None, None, None, None
    p = model[1](test)
    y = extract_hours(test) > threshold
    loss = -np.mean(np.log(np.where(y, p, 1 - p)))
    y_pred = p > 0.5
    return (
        float(loss),
        float(np.mean(y_pred == y)),
        int(np.sum(y_pred & ~y)),
        int(np.sum(~y_pred & y)),
    )


def solve_nnls(gram, rhs):
    """Return the x >= 0 minimising ``x @ gram @ x / 2 - rhs @ x``, using the Lawson-Hanson active-set method."""
    x = np.zeros(len(rhs))
    free = np.zeros(len(rhs), bool)
    while (neg_gradient := np.where(free, 0, rhs - gram @ x)).max() > 1e-10:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.solve(gram[np.ix_(free, free)], rhs[free])
            blocking = free & (candidate <= 0)
            if not blocking.any():
                break
            x += (x[blocking] / (x[blocking] - candidate[blocking])).min() * (
                candidate - x
            )
            free &= x > 1e-14
        x = candidate
    return x


def solve_factors(ratings, key, fixed_key, fixed_factors, reg_param=0.1):
    """Solve for the non-negative factors of each id in column ``key``, holding ``fixed_factors`` constant."""
    ratings_by_id = {}
    for row in ratings:
        ratings_by_id.setdefault(row[key], []).append(row)
    factors = {}
    for entity_id, rows in ratings_by_id.items():
        v = np.array([fixed_factors[row[fixed_key]] for row in rows])
        y = np.array([row["value"] for row in rows])
        factors[entity_id] = solve_nnls(
            v.T @ v + reg_param * len(y) * np.eye(v.shape[1]), v.T @ y
        )
    return factors


def factor_errors(ratings, user_factors, product_factors):
    """Return predicted minus actual values for the ratings that have both user and product factors."""
    scorable_ratings = [
        row
        for row in ratings
        if row["username"] in user_factors and row["product_id"] in product_factors
    ]
    return np.array(
        [
            user_factors[row["username"]] @ product_factors[row["product_id"]]
            - row["value"]
            for row in scorable_ratings
        ]
    )


def factor_loss(ratings, user_factors, product_factors, reg_param=0.1):
    l2_penalty = sum(
        np.sum(user_factors[row["username"]] ** 2)
        + np.sum(product_factors[row["product_id"]] ** 2)
        for row in ratings
    )
    return float(
        np.sum(factor_errors(ratings, user_factors, product_factors) ** 2)
        + reg_param * l2_penalty
    )
