"""Test nearest-neighbour graph construction and search against brute force."""

import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from playgauge.llm import neighbour_graph
from playgauge.llm.neighbour_graph import (
    GraphSettings,
    build_graph,
    nearest_neighbours,
    search_graph,
)
from playgauge.llm.queries import embedding_neighbours
from playgauge.sources.local import local_frame
from tests.llm.corpora import make_dataframe
from tests.support import assert_same_rows, table


def exact_neighbours(vectors: dict, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-np.dot(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, float(-neg_score))
            for rank, (neg_score, i) in enumerate(ranked[:k], start=1)
        )


def validate_and_measure_recall(result, vectors: dict, query_ids, k) -> float:
    """Assert that each query has k distinct, sorted neighbours with exact scores, then return recall@k."""
    neighbours = defaultdict(list)
    for row in result.orderBy("rank").collect():
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        neighbours[row.query_id].append((-row.score, row.vec_id))
    assert sorted(neighbours) == sorted(query_ids) and all(
        hits == sorted(set(hits)) and len(hits) == k for hits in neighbours.values()
    )
    return np.mean(
        [
            i in {i for _, i in neighbours[query_id]}
            for query_id, _, i, _ in exact_neighbours(vectors, query_ids, k)
        ]
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in table(sample_dir, "embeddings")
    }
    assert (
        validate_and_measure_recall(
            embedding_neighbours(spark, sample_dir),
            vectors,
            [i for i in vectors if i % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_nn_descent_finds_neighbours_and_beam_widens_to_target_recall(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 12))[rng.integers(0, 12, 1500)] * 0.5 + rng.normal(
        size=(1500, 12)
    )
    points[1000:] = points[7]
    vectors = dict(enumerate(points))
    query_ids = list(range(0, 1500, 20))
    vectors_df = local_frame(
        spark, enumerate(points.tolist()), "vec_id long, vector array<double>"
    )
    settings = GraphSettings(
        degree=6, fan_out=3, beam_width=1, min_recall=0.98, block_values=5000
    )
    graph = build_graph(vectors_df, 12, settings)
    assert (graph.n_nodes, graph.vectors.n_blocks, graph.members.count()) == (
        1000,
        3,
        1500,
    )
    nearest = np.argsort(-points[:1000] @ points[:1000].T, axis=1)[:, :3]
    assert (
        np.mean(
            [
                np.isin(nearest[node], neighbours)
                for node, neighbours in graph.links.collect()
            ]
        )
        > 0.6
    )
    assert (
        validate_and_measure_recall(
            search_graph(graph, vectors_df.where("vec_id % 20 = 0"), 10, settings),
            vectors,
            query_ids,
            10,
        )
        >= 0.95
    )


def test_edges_stay_within_shards_and_all_shard_search_does_not_materialize_hops(
    spark, as_if_large
):
    points = np.random.default_rng(1).normal(size=(900, 8))
    vectors = dict(enumerate(points))
    query_ids = list(range(0, 900, 20))
    vectors_df = local_frame(
        spark, enumerate(points.tolist()), "vec_id long, vector array<double>"
    )
    settings = GraphSettings(block_values=800)
    graph = build_graph(vectors_df, 8, settings)
    assert all(
        {neighbour // 400 for neighbour in neighbours} == {node // 400}
        for node, neighbours in graph.links.collect()
    )
    with mock.patch.object(
        neighbour_graph, "_step", wraps=neighbour_graph._step
    ) as step_spy:
        assert (
            validate_and_measure_recall(
                search_graph(graph, vectors_df.where("vec_id % 20 = 0"), 10, settings),
                vectors,
                query_ids,
                10,
            )
            >= 0.95
        )
    assert step_spy.call_count == 0


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        3: [1.0, 0.0],
        5: [1.0, 2.0],
        -2: [-3.0, 1.0],
        2**40: [1.0, -1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (3, [1.0, 0.0]),
        (5, [9.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings = make_dataframe(
        spark,
        rows + list(zip(range(10, 99, 2), invalid_vectors)),
        "vec_id long, embedding array<float>",
    )
    nan_df = embeddings.limit(1).withColumns(
        {"vec_id": lit(8), "embedding": expr("array(float('nan'), 1f)")}
    )
    result = nearest_neighbours(embeddings.union(nan_df), col("vec_id") % 2 == 0, 20)
    assert_same_rows(result, exact_neighbours(valid_vectors, [0, -2, 2**40], 20))
