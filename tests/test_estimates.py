"""Tests that sketches and random samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from playgauge.plans import sketches
from playgauge.plans.splits import random_sample_split
from playgauge.sources.outputs import read_current, read_report
from tests import brute_force as plain
from tests import made_up
from tests.support import assert_same_rows, collect_rows


def group_reviews(reviews):
    groups = defaultdict(list)
    for row in reviews:
        year = plain.parse_year(row) and row["date"][:4]
        for scope, group in [
            ("all", "all"),
            ("year", year),
            ("product", row["product_id"]),
        ]:
            if group is not None:
                groups[scope, group].append(row)
    return groups


def test_approx_hours_thresholds_are_within_rank_error(spark, data_dir):
    groups = group_reviews(plain.filter_valid_hours(plain.read_reviews(data_dir)))
    result = sketches.approx_hours_thresholds(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for scope, group, n, *estimates in result:
        hours = plain.extract_hours(groups[scope, group])
        for quantile, estimate in zip((0.5, 0.9), estimates):
            assert estimate in hours
            assert (hours < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (hours <= estimate).sum() >= (quantile - 0.002) * n - 1


def test_approx_distinct_reviewers_is_within_relative_error(spark, data_dir):
    groups = group_reviews(
        row for row in plain.read_reviews(data_dir) if row["username"] is not None
    )
    result = sketches.approx_distinct_reviewers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for scope, group, _, n_users in result:
        assert n_users == pytest.approx(
            len({row["username"] for row in groups[scope, group]}), rel=0.03
        )


def test_approx_frequent_ids_when_cardinality_exceeds_sketch_capacity(
    spark, medium_dir, odd_dir
):
    for tables_dir in (medium_dir, odd_dir):
        expected = []
        for axis, key in [("user", "username"), ("product", "product_id")]:
            counts = Counter(
                row[key]
                for row in plain.read_reviews(tables_dir)
                if row[key] is not None
            )
            expected += [
                (axis, name, n, counts.total())
                for name, n in counts.items()
                if 500 * n >= counts.total()
            ]
        assert_same_rows(sketches.approx_frequent_ids(spark, tables_dir), expected)


def test_random_sample_is_uniform_and_independent_of_file_layout(
    spark, medium_dir, tmp_path
):
    rows = sorted(
        collect_rows(random_sample_split(spark, medium_dir, str(tmp_path))),
        key=lambda row: row["review_no"],
    )
    decile_size = len(rows) // 10
    top_product = Counter(row["product_id"] for row in rows).most_common(1)[0][0]
    subsets = [rows, [row for row in rows if row["product_id"] == top_product]]
    for subset in subsets + [
        rows[i * decile_size : (i + 1) * decile_size] for i in range(10)
    ]:
        split_counts = Counter(row["side"] for row in subset)
        for split, prob in {"train": 0.16, "dev": 0.04, "unused": 0.8}.items():
            assert abs(split_counts[split] - prob * len(subset)) < 4 * math.sqrt(
                len(subset) * prob * (1 - prob)
            )

    sampled = [
        (row["review_no"], row["side"]) for row in rows if row["side"] != "unused"
    ]
    assert_same_rows(
        read_current(spark, f"{tmp_path}/random_sample").select("review_no", "side"),
        sampled,
    )
    assert sum(read_report(spark, f"{tmp_path}/random_sample_report").first()) == len(
        sampled
    )
    reordered_dir = made_up.write_tables(
        tmp_path / "tables", n_files=5, reviews=plain.read_reviews(medium_dir)[::-1]
    )
    assert_same_rows(random_sample_split(spark, reordered_dir), rows)
