"""Test ProbMinHash against its definition and near-duplicate clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from playgauge.llm.arrays import GOLDEN_GAMMA, mix64, rebatch_by_group
from playgauge.llm.components import connected_components
from playgauge.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from playgauge.llm.probminhash import (
    find_spanning_edges,
    probability_jaccard,
    signatures,
)
from playgauge.llm.queries import duplicate_classes
from playgauge.llm.words import word_hashes
from playgauge.sources.local import local_frame
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    in_corpus_order,
    edge_case_rows,
    random_words,
    text,
    split_words,
)
from tests.support import assert_same_rows, table


def reference_probability_jaccard(left: dict, right: dict) -> float:
    x, y = np.array(
        [(left.get(key, 0), right.get(key, 0)) for key in left.keys() | right.keys()]
    ).T
    return sum(1 / np.maximum(x / a, y / b).sum() for a, b in zip(x, y) if a and b)


def random_weighted_set(seed, n_elements=30, universe_size=40):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 4, n_elements)
    return (
        np.sort(
            mix64(
                rng.choice(universe_size, n_elements, replace=False).astype(np.uint64)
            )
        ),
        weights / weights.sum(),
    )


def find_component_roots(n_nodes, edges):
    roots = np.arange(n_nodes)
    for src, dst in edges:
        roots[roots == max(roots[src], roots[dst])] = min(roots[src], roots[dst])
    return roots.tolist()


def brute_force_clusters(documents):
    """Map each document to the earliest document in its near-duplicate cluster."""
    shingle_counts = []
    for _, body in documents:
        words = split_words(body)
        shingle_counts.append(
            Counter(
                tuple(words[i : i + 5]) or body for i in range(max(len(words) - 4, 1))
            )
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_counts), 2)
        if not left.keys().isdisjoint(right.keys())
        and reference_probability_jaccard(left, right) >= 0.8 - 1e-9
    ]
    return {
        document: documents[root]
        for document, root in zip(
            documents, find_component_roots(len(shingle_counts), edges)
        )
    }


def test_word_hashes_are_equal_iff_words_are_equal():
    texts = [body or "" for _, body in edge_case_rows()] + [
        "Élan—élan, ÉLAN; l'a«b» かな abcdefghX abcdefghY abcdefgh"
    ]
    hashes, offsets = word_hashes(pa.array(["skipped", *texts]).slice(1))
    words_by_doc = [split_words(body) for body in texts]
    assert np.diff(offsets).tolist() == [len(doc_words) for doc_words in words_by_doc]
    all_words = [word for doc_words in words_by_doc for word in doc_words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_rebatching_does_not_split_groups():
    keys = sorted(random.Random(0).choices(range(30), k=200))
    batches = pa.table({"key": keys, "value": ["x"] * 200}).to_batches(max_chunksize=17)
    batch_keys = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, "key", "value", 150)
    ]
    assert (
        sum(batch_keys, []) == keys
        and len(batch_keys) > 9
        and all(a[-1] < b[0] for a, b in pairwise(batch_keys))
    )


def test_early_termination_does_not_change_signatures():
    weighted_sets = [
        random_weighted_set(1),
        random_weighted_set(2, 1),
        random_weighted_set(3, 400, 1000),
    ]
    for (elements, weights), signature in zip(
        weighted_sets, signatures(weighted_sets, 16)
    ):
        random_bits = mix64(
            elements + np.arange(1, 501, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        arrival_times = np.cumsum(
            -np.log(((random_bits >> 24) + 1) / 2**40) / weights, axis=0
        )
        registers = (random_bits & 0xFFFFFF) * 16 >> 24
        min_indices = [
            np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
            for register in range(16)
        ]
        assert signature.tolist() == elements[min_indices].tolist()


@pytest.mark.parametrize("seed", range(4))
def test_register_match_rate_estimates_probability_jaccard(seed):
    left = random_weighted_set(seed)
    right = random_weighted_set(seed + 10, 10 * seed + 5)
    expected = reference_probability_jaccard(dict(zip(*left)), dict(zip(*right)))
    assert probability_jaccard(left, right) == pytest.approx(expected)
    assert np.equal(*signatures([left, right], 8192)).mean() == pytest.approx(
        expected, abs=0.025
    )


def test_spanning_edges_give_same_components_as_all_pairs():
    weighted_sets = [random_weighted_set(seed, 8, 11) for seed in range(40)]
    indices = np.arange(40)
    similar_pairs = [
        (i, j)
        for i, j in combinations(indices, 2)
        if probability_jaccard(weighted_sets[i], weighted_sets[j]) >= 0.64
    ]
    edges = list(find_spanning_edges(weighted_sets, indices, indices, indices, 0.64))
    assert find_component_roots(40, edges) == find_component_roots(
        40, similar_pairs
    ) and 3 < len(edges) == 40 - len(set(find_component_roots(40, edges)))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(40), 40))) + [
        (99, leaf) for leaf in range(50, 100)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(200, edges))
        if node != root
    ]
    assert_same_rows(
        connected_components(local_frame(spark, edges, "a long, b long")), expected
    )


def near_duplicate_rows():
    original = random_words(1, 150)
    revisions = [random_words(2, 150)]
    for step in range(12):
        revisions.append(apply_random_edits(revisions[-1], 2, step))
    rows = [(i, text(apply_random_edits(original, i % 9, i))) for i in range(70)]
    rows += [
        (100 + (7 * i) % 13, text(words).upper().replace("SS", "ß"))
        for i, words in enumerate(revisions)
    ]
    rows += [
        (200 + i, text(original[:60], random_words(200 + i, 60))) for i in range(10)
    ]
    return (
        edge_case_rows()
        + rows
        + [(300, "a b c d e f g h"), (301, "a b c d e f g h i"), (302, "One!")]
    )


def test_clusters_match_brute_force_with_small_blocks(spark, as_if_large):
    rows = near_duplicate_rows()
    docs = make_dataframe(spark, rows)
    roots = brute_force_clusters(in_corpus_order(docs))
    expected = [
        (i, roots[i, body or ""][0], roots[i, body or ""] == (i, body or ""))
        for i, body in rows
    ]
    assert_same_rows(
        near_duplicate_classes(docs, SimilaritySettings(block_documents=4)), expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_dataframe(spark, near_duplicate_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = set(brute_force_clusters(in_corpus_order(docs)).values())
    assert_same_rows(deduplicated.selectExpr("doc_id", "coalesce(text, '')"), expected)


def test_clusters_match_brute_force_on_sample_documents(spark, sample_dir):
    roots = brute_force_clusters(
        sorted((row["doc_id"], row["text"]) for row in table(sample_dir, "documents"))
    )
    expected = [
        (document[0], root[0], root == document) for document, root in roots.items()
    ]
    assert_same_rows(duplicate_classes(spark, sample_dir), expected)
