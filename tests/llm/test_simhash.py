"""Test SimHash fingerprints against per-bit vote counts and the block index against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from playgauge.llm.simhash import count_near, fingerprint_documents, find_near_pairs
from playgauge.sources.local import local_frame
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import assert_same_rows, executed_plan


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprint_bits_match_weighted_majority_vote(spark):
    words = random_words(1, 20) + ["again", "and"] * 4
    shingles = local_frame(
        spark,
        [(words[i : i + 5],) for i in range(len(words) - 4)],
        "term array<string>",
    )
    hashes = [value for (value,) in shingles.select(xxhash64("term")).collect()]
    votes = [
        sum(1 if value >> bit & 1 else -1 for value in hashes) for bit in range(64)
    ]
    expected = to_signed_int64(
        sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)
    )
    result = fingerprint_documents(
        make_dataframe(
            spark, [(1, text(words)), (2, ",\n ".join(words).replace("k", "K"))]
        )
    )
    assert_same_rows(result, [(1, expected), (2, expected)])
    assert not any(
        keyword in executed_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_fingerprints_preserve_similarity_and_handle_edge_cases(spark):
    words = random_words(1, 2000)
    rows = [
        (1, text(words)),
        (2, text(apply_random_edits(words, 1, 0))),
        (3, text(random_words(2, 2000))),
        *edge_case_rows(),
    ]
    result = fingerprint_documents(make_dataframe(spark, rows)).collect()
    by_id = dict(result)
    assert (
        len(result) == len(rows)
        and None not in by_id.values()
        and by_id[-5] == by_id[-4] == by_id[-2] != by_id[-1]
    )
    assert (
        hamming_distance(by_id[1], by_id[2]) <= 3
        and hamming_distance(by_id[1], by_id[3]) > 16
    )


@pytest.mark.parametrize(
    "radius, max_bucket", [(3, 256), (3, 8), (1, 2), (0, 1), (5, 256)]
)
def test_finds_all_pairs_within_hamming_radius(spark, radius, max_bucket):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = [
        to_signed_int64(c ^ sum(1 << bit for bit in rng.sample(range(64), i % 5)))
        for c in centres
        for i in range(30)
    ]
    fingerprints = local_frame(
        spark, [(value,) for value in [*values, None]], "fingerprint long"
    )
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert_same_rows(find_near_pairs(fingerprints, radius, max_bucket), expected)


def test_counts_include_exact_duplicates_without_enumerating_pairs(spark):
    fingerprints = local_frame(
        spark, [(0,)] * 1000 + [(7,), (7,), (15,), (-1,)], "fingerprint long"
    )
    assert_same_rows(count_near(fingerprints), [(0, 1001), (7, 1002), (15, 2), (-1, 0)])
