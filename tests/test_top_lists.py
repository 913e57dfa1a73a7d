"""Top-k lists and nearest neighbours match brute-force scoring of every pair."""

import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from pyspark.sql.functions import count_distinct
from playgauge.operators import cooccurrence, neighbours
from playgauge.operators.cooccurrence import top_co_reviewed
from playgauge.operators.neighbours import approximate_neighbours
from playgauge.plans import saved_factors
from playgauge.plans.ratings_sql import CO_REVIEWED_PRODUCTS
from playgauge.sources.outputs import read_report
from playgauge.sources.tables import read_table
from tests import brute_force as plain
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, table


def read_user_product_pairs(data_dir, table_name):
    return {(row["username"], row["product_id"]) for row in table(data_dir, table_name)}


def ranked(queries, candidates, k, excluded_pairs, decimals=None):
    names = sorted(candidates)
    matrix = np.array([candidates[name] for name in names])
    for query, vector in queries.items():
        scores = matrix @ vector
        order = np.argsort(
            -(scores if decimals is None else scores.round(decimals)), kind="stable"
        )
        eligible_indices = (i for i in order if (query, names[i]) not in excluded_pairs)
        yield from (
            (query, rank, names[i], scores[i])
            for rank, i in zip(range(1, k + 1), eligible_indices)
        )


def top_products(data_dir):
    users = plain.read_factors(data_dir, "user")
    products = plain.read_factors(data_dir, "product")
    return ranked(users, products, 10, read_user_product_pairs(data_dir, "reviews"))


def normalize_factors(factors):
    return {
        name: vector / np.linalg.norm(vector)
        for name, vector in factors.items()
        if vector.any()
    }


def test_top_products(spark, data_dir):
    expected = [(*row, 2 ** row[-1] - 1) for row in top_products(data_dir)]
    assert_same_rows(saved_factors.top_products_per_user(spark, data_dir), expected)


def test_top_users(spark, data_dir):
    users = plain.read_factors(data_dir, "user")
    products = plain.read_factors(data_dir, "product")
    expected = ranked(
        products,
        users,
        100,
        {pair[::-1] for pair in read_user_product_pairs(data_dir, "reviews")},
    )
    assert_same_rows(saved_factors.top_users_per_product(spark, data_dir), expected)


def test_similar_products(spark, data_dir):
    products = normalize_factors(plain.read_factors(data_dir, "product"))
    expected = ranked(
        products, products, 10, {(name, name) for name in products}, decimals=9
    )
    assert_same_rows(saved_factors.similar_products(spark, data_dir), expected)


def test_ranking_quality(spark, data_dir, tmp_path):
    users = plain.read_factors(data_dir, "user")
    products = plain.read_factors(data_dir, "product")
    ranks = {(user, product): rank for user, rank, product, _ in top_products(data_dir)}
    relevant_by_user = defaultdict(list)
    for user, product in read_user_product_pairs(
        data_dir, "review_feed"
    ) - read_user_product_pairs(data_dir, "reviews"):
        if user in users and product in products:
            relevant_by_user[user].append(ranks.get((user, product)))
    expected = []
    for user, relevant_ranks in relevant_by_user.items():
        hits = [rank for rank in relevant_ranks if rank]
        dcg, idcg = (
            sum(1 / math.log2(r + 1) for r in positions)
            for positions in (hits, range(1, min(10, len(relevant_ranks)) + 1))
        )
        expected.append(
            (
                user,
                len(relevant_ranks),
                len(hits),
                len(hits) / 10,
                len(hits) / len(relevant_ranks),
                dcg / idcg,
            )
        )
    assert_same_rows(
        saved_factors.ranking_quality(spark, data_dir, str(tmp_path)), expected
    )
    report = read_report(spark, f"{tmp_path}/ranking_report").first()
    assert report.ndcg_at_10 == pytest.approx(np.mean([row[-1] for row in expected]))


@pytest.mark.parametrize(("basket_size", "link_cost"), [(20, 256), (2, 25), (3, 0.5)])
def test_top_co_reviewed_is_independent_of_basket_size_and_link_cost(
    spark, odd_dir, basket_size, link_cost
):
    result = top_co_reviewed(
        read_table(spark, odd_dir, "reviews"), 10, basket_size, link_cost
    )
    assert_matches_sql(result, odd_dir, CO_REVIEWED_PRODUCTS)


def test_pair_expansion_skips_any_number_of_heavy_users(spark, odd_dir):
    reviews = read_table(spark, odd_dir, "reviews")
    basket_sizes = (
        reviews.dropna(subset="username")
        .groupBy("username")
        .agg(count_distinct("product_id").alias("n"))
    )
    assert basket_sizes.where("n > 1").count() > 64
    with mock.patch.object(
        cooccurrence, "_basket_links", wraps=cooccurrence._basket_links
    ) as basket_links_spy:
        assert_matches_sql(
            top_co_reviewed(reviews, 10, basket_size=1, link_cost=1e9),
            odd_dir,
            CO_REVIEWED_PRODUCTS,
        )
    assert (
        basket_links_spy.call_args.args[0].count()
        == basket_sizes.where("n = 1").count()
    )


def check_neighbours_and_get_recall(rows, factors):
    """Validate the neighbour lists' structure and cosine similarities, and return recall against the exact top 10."""
    unit_vectors = normalize_factors(factors)
    neighbours_by_user = defaultdict(list)
    matrix = np.array(list(unit_vectors.values()))
    k = min(10, len(unit_vectors) - 1)
    for row in sorted(rows, key=lambda row: row["rank"]):
        neighbours_by_user[row["username"]].append(
            (-row["similarity"], row["other_username"], row["rank"])
        )
    assert set(neighbours_by_user) == set(unit_vectors)
    n_hits = 0
    for user, entries in neighbours_by_user.items():
        negated_similarities, neighbour_ids, ranks = zip(*entries)
        assert (
            entries == sorted(entries)
            and ranks == tuple(range(1, k + 1))
            and len(set(neighbour_ids) - {user}) == k
        )
        cosines = np.array(
            [
                unit_vectors[user] @ unit_vectors[neighbour_id]
                for neighbour_id in neighbour_ids
            ]
        )
        assert np.abs(cosines + negated_similarities).max() < 1e-9
        n_hits += np.sum(
            cosines >= np.partition(matrix @ unit_vectors[user], -k - 1)[-k - 1] - 1e-6
        )
    return n_hits / len(rows)


def test_similar_users(spark, data_dir):
    rows = collect_rows(saved_factors.approx_similar_users(spark, data_dir))
    assert (
        check_neighbours_and_get_recall(rows, plain.read_factors(data_dir, "user"))
        > 0.95
    )


@pytest.mark.parametrize("n", [4, 12_000])
def test_neighbour_recall_with_duplicate_vectors_on_small_and_large_inputs(spark, n):
    matrix = np.random.default_rng(3).random((n, 10), dtype=np.float32) ** 2
    matrix[::3] = matrix[0]
    names = [f"user{i}" for i in range(n)]
    users = spark.createDataFrame(
        pa.table({"username": names, "factors": list(matrix)})
    )
    rows = collect_rows(approximate_neighbours(users, "username", 10))
    assert (
        check_neighbours_and_get_recall(rows, dict(zip(names, matrix.astype(float))))
        > 0.95
    )


def test_adds_curves_to_reach_min_recall_for_clustered_users_in_small_blocks(spark):
    rng = np.random.default_rng(4)
    matrix = rng.random((6, 10))[rng.integers(0, 6, 2_000)] + 0.05 * rng.random(
        (2_000, 10)
    )
    names = [f"user{i}" for i in range(len(matrix))]
    users = spark.createDataFrame(
        pa.table({"username": names, "factors": list(matrix)})
    )
    rows = collect_rows(approximate_neighbours(users, "username", 10, block_rows=32))
    assert check_neighbours_and_get_recall(rows, dict(zip(names, matrix))) > 0.93


def test_later_curves_prune_candidates_that_cannot_enter_top_k(spark, monkeypatch):
    matrix = np.random.default_rng(6).random((1_500, 10))
    names = [f"user{i}" for i in range(len(matrix))]
    users = spark.createDataFrame(
        pa.table({"username": names, "factors": list(matrix)})
    )
    candidates_per_row_and_curve = []
    find_candidates = neighbours._finds_on

    def find_and_count_candidates(curves, *args):
        candidates_df = find_candidates(curves, *args)
        n_candidates = (
            sum(len(row.near) for row in candidates_df.collect())
            / neighbours._FIND.itemsize
        )
        candidates_per_row_and_curve.append(n_candidates / len(names) / len(curves))
        return candidates_df

    monkeypatch.setattr(neighbours, "_finds_on", find_and_count_candidates)
    rows = collect_rows(approximate_neighbours(users, "username", 10, block_rows=128))
    assert check_neighbours_and_get_recall(rows, dict(zip(names, matrix))) > 0.95
    assert (
        candidates_per_row_and_curve[0] == 10 and candidates_per_row_and_curve[-1] < 6
    )
