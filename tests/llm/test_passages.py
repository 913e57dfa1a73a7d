"""Test anchor chaining against the quadratic recurrence and passage removal against edit distances and synthetic cases."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, udf

from playgauge.llm import chaining, corpus, holders, passages, screening
from playgauge.llm.arrays import sort_hashes, xxhash64
from playgauge.llm.chaining import align_passages, chain_anchors
from playgauge.llm.passages import remove_repeated_passages
from playgauge.llm.queries import repeated_passages
from playgauge.llm.screening import find_candidate_matches
from playgauge.llm.seeds import MatchSettings, SharedSeeds
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_rows,
    random_words,
    text,
    split_words,
)
from tests.support import collect_rows, table


def edit_distance(left, right):
    row = np.arange(len(right) + 1)
    right = np.array(right)
    for word in left:
        min_costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right != word))
        )
        row = np.minimum.accumulate(min_costs - np.arange(len(row))) + np.arange(
            len(row)
        )
    return row[-1]


def anchor_gap(prev_anchor, next_anchor):
    """Return the number of words skipped between two anchors, or None if they overlap or are out of order."""
    gaps = [next_anchor[side] - prev_anchor[side] - prev_anchor[2] for side in (0, 1)]
    return sum(gaps) if min(gaps) >= 0 else None


@pytest.mark.parametrize("seed", range(20))
def test_fenwick_tree_finds_optimal_chain(seed):
    rng = random.Random(seed)
    anchors = sorted(
        {
            (rng.randrange(200), rng.randrange(200), rng.randint(1, 20))
            for _ in range(60)
        }
    )
    scores = []
    for anchor in anchors:
        gains = [
            score - 0.3 * anchor_gap(a, anchor)
            for a, score in zip(anchors, scores)
            if anchor_gap(a, anchor) is not None
        ]
        scores.append(anchor[2] + max([0, *gains]))
    chains = list(chain_anchors(anchors, gap_cost=0.3))
    best_score = sum(length for _, _, length in chains[0]) - 0.3 * sum(
        anchor_gap(*pair) for pair in pairwise(chains[0])
    )
    assert (
        best_score == pytest.approx(max(scores)) and sorted(sum(chains, [])) == anchors
    )


@pytest.mark.parametrize("seed", range(20))
def test_alignments_span_edits_but_not_unrelated_text(seed):
    first = random_words(f"first {seed}", 100)
    second = random_words(f"second {seed}", 100)
    source = first + random_words("between", 40) + second
    head = apply_random_edits(first, 6, seed)
    tail = apply_random_edits(second, 6, -seed)
    copy = head + random_words("other", 40) + tail
    positions = {tuple(source[y : y + 6]): y for y in range(len(source) - 5)}
    seeds = [
        (x, positions[ngram])
        for x in range(0, len(copy), 5)
        if (ngram := tuple(copy[x : x + 6])) in positions
    ]
    head_match, tail_match = sorted(align_passages(copy, source, seeds, 6, 0.8))
    assert head_match[0] < 15 and len(head) - 15 < head_match[1] <= len(head)
    assert 40 <= tail_match[0] - len(head) < 55 and tail_match[1] > len(copy) - 15
    for start, end, source_start, source_end, edits in (head_match, tail_match):
        assert edit_distance(copy[start:end], source[source_start:source_end]) == edits


@pytest.mark.parametrize(("n_held", "n_cut"), [(35, 0), (60, 300)])
def test_repeated_word_runs_are_not_aligned_on_every_diagonal(n_held, n_cut):
    copy = ["echo"] * 300 + random_words("copy", 30)
    source = random_words("source", 30) + ["echo"] * n_held
    seeds = [(x, 30 + y) for x in range(297) for y in range(n_held - 3)]
    with mock.patch.object(
        chaining, "_align_chain", wraps=chaining._align_chain
    ) as align_spy:
        alignments = list(align_passages(copy, source, seeds, 4, 0.8, 50))
    assert {
        position for start, end, *_ in alignments for position in range(start, end)
    } == set(range(n_cut))
    assert align_spy.call_count == n_cut // n_held


def test_removes_duplicate_passages_and_preserves_other_text(spark, as_if_large):
    passage = random_words("passage", 90)
    fragmented = random_words("scrapped", 52)
    fuzzy_copy = [
        f"changed{i}" if i in (20, 41, 70) else word for i, word in enumerate(passage)
    ]
    inserts = {
        1: passage,
        2: passage,
        3: fuzzy_copy,
        4: passage[:50],
        5: passage[:49],
        6: random_words("twice", 60) * 2,
    }
    # Every seed of the second passage first occurs in a document that contains only a fragment of it.
    inserts |= {10 + i: fragmented[i : i + 17] for i in range(36)} | {
        50: fragmented,
        51: fragmented,
    }
    inserts |= dict.fromkeys(range(100, 140), passage)
    context = {
        i: (random_words(f"before {i}", 40), random_words(f"after {i}", 40))
        for i in inserts
    }
    rows = [
        (i, text(context[i][0], [f"a{i}"], inserts[i], [f"z{i}"], context[i][1]))
        for i in inserts
    ]
    result = collect_rows(
        remove_repeated_passages(make_dataframe(spark, rows + edge_case_rows()))
    )

    by_id = {row["doc_id"]: row for row in result}
    originals = dict(rows)
    for i, insert in inserts.items():
        if i in (2, 3, 4, 51) or i >= 100:
            assert by_id[i]["text"] == text(
                context[i][0], [f"a{i}", f"z{i}"], context[i][1]
            )
            assert by_id[i]["n_words_removed"] == len(insert)
            assert min(match["source_id"] for match in by_id[i]["passages"]) == (
                50 if i == 51 else 1
            )
        else:
            assert (
                by_id[i]["text"],
                by_id[i]["n_words_removed"],
                by_id[i]["passages"],
            ) == (originals[i], 0, [])
    assert [match["edits"] for match in by_id[3]["passages"]] == [3]

    duplicate_text = text(random_words("twin", 70))
    expected = [
        (i, "" if (i, body) == (None, duplicate_text) else body, "start")
        for i, body in edge_case_rows()
    ]
    edge_case_results = [
        (row["doc_id"], row["text"], row["start"])
        for row in result
        if row["doc_id"] not in inserts
    ]
    assert sorted(edge_case_results, key=repr) == sorted(expected, key=repr)


def changed(words, positions, prefix):
    """Return a copy of ``words`` with synthetic words substituted at ``positions``."""
    return [f"{prefix}x{i}" if i in positions else word for i, word in enumerate(words)]


def count_removed_words(spark, inserts):
    """Surround each insert with words unique to its document and return the number of words removed from each."""
    rows = [
        (i, text([f"a{i}x{j}" for j in range(30)], insert, [f"z{i}"]))
        for i, insert in enumerate(inserts)
    ]
    result = collect_rows(remove_repeated_passages(make_dataframe(spark, rows)))
    return [
        row["n_words_removed"] for row in sorted(result, key=lambda row: row["doc_id"])
    ]


def test_removes_short_passages_regardless_of_edit_positions(spark):
    rng, cases = random.Random(0), []
    for size in (50, 60, 80, 100):
        cases += [(size, range(2, size, step)) for step in (5, 7, 10)]
        cases += [
            (size, rng.sample(range(5, size - 5), size // divisor))
            for divisor in (5, 7, 10)
            for _ in range(10)
        ]
        cases += [(size, range(2 * size // 5, 3 * size // 5))]
    sources = [random_words(f"case {i}", size) for i, (size, _) in enumerate(cases)]
    copies = [
        changed(sources[i], positions, f"c{i}")
        for i, (_, positions) in enumerate(cases)
    ]
    longer = random_words("dropped", 72)
    shorter = random_words("added", 48)
    sources += [longer, shorter]
    copies += [[word for i, word in enumerate(longer) if i % 6 != 3]]
    copies += [
        [
            token
            for i, word in enumerate(shorter)
            for token in ([word, f"added{i}"] if i % 4 == 1 else [word])
        ]
    ]
    expected = [len(copy) for copy in copies]
    # A single matching word after the last edit may be coincidental, so both are kept unless the match requires them.
    expected[cases.index((60, range(2, 60, 7)))] -= 2
    # A passage must end on a matching word, and the last word of this copy is edited.
    expected[cases.index((80, range(2, 80, 7)))] -= 1
    assert count_removed_words(spark, sources + copies) == [0] * len(sources) + expected


def test_edited_copy_matches_source_despite_many_earlier_fragments(spark):
    inserts, expected = [], []
    for n_fragments in (1, 40):
        passage = random_words(f"scraps {n_fragments}", 80)
        inserts += [passage[:45], passage[35:]] * n_fragments + [
            passage,
            changed(passage, (20, 40, 60), "c"),
        ]
        expected += [0, 0] * n_fragments + [0, 80]
    assert count_removed_words(spark, inserts) == expected


def test_common_phrases_do_not_cause_all_pairs_alignment(spark):
    phrases = random_words("greeting", 7), random_words("farewell", 7)
    inserts = [
        phrases[0] + [f"own{i}x{j}" for j in range(45)] + phrases[1] for i in range(60)
    ]
    pair_counts = []
    original_align = passages._align_in_waves

    def align_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_align(pairs, *args)

    with mock.patch.object(passages, "_align_in_waves", align_spy):
        assert count_removed_words(spark, inserts) == [0] * len(inserts)
    assert sum(pair_counts) < len(inserts)


def test_loads_words_only_for_pairs_sharing_more_than_a_seed(spark, as_if_large):
    inserts = [
        random_words("idiom", 7) + [f"own{i}x{j}" for j in range(60)] for i in range(30)
    ]
    candidate_pairs = []
    original_align = passages._align_in_waves

    def align_spy(pairs, *args):
        candidate_pairs.extend(pairs.collect())
        return original_align(pairs, *args)

    with mock.patch.object(passages, "_align_in_waves", align_spy):
        with mock.patch.object(screening, "MIN_WAVE_BYTES", 5_000):
            assert count_removed_words(
                spark, [*inserts, changed(inserts[5], (30, 40), "c")]
            ) == [0] * 30 + [67]
    assert len(candidate_pairs) == 1


def test_sketches_never_underestimate_shared_bigrams():
    rng = np.random.default_rng(0)
    codes = rng.integers(1 << 32, size=40, dtype="<u4")
    sides = [
        [rng.choice(codes, size) for size in rng.integers(1, 400, 200)]
        for _ in range(2)
    ]
    words, sketches = (
        [pa.array([row.astype(dtype).tobytes() for row in side]) for side in sides]
        for dtype in "IB"
    )
    bigrams = ([Counter(pairwise(row % 256)) for row in side] for side in sides)
    estimates = screening.n_shared_in_sketches(*sketches)
    assert estimates.tolist() == [
        (left & right).total() for left, right in zip(*bigrams)
    ]
    assert (estimates >= screening.n_shared_bigrams(*words)).all()


def test_seeds_of_repeated_word_run_collapse_to_one_entry():
    doc = np.full(400, 7)
    position = np.arange(400)
    n_rows = np.full(400, 900)
    first_doc = np.full(400, 3)
    _, probes = passages._select_probe_seeds(
        SharedSeeds(doc, position, n_rows, first_doc, np.full(400, 20)), MatchSettings()
    )
    assert [probes[name].tolist() for name in ("place", "length", "first_place")] == [
        [0],
        [400],
        [20],
    ]


def test_tiles_emit_each_pair_with_similar_context_once(spark, as_if_large):
    bodies = [np.arange(60, dtype="<u4") + 100 * (doc % 3) for doc in range(30)]
    for doc, body in enumerate(bodies):
        body[20:26], body[2::12] = np.arange(6) + 500, 1000 + doc
    words = spark.createDataFrame(
        [(doc, body.tobytes()) for doc, body in enumerate(bodies)],
        "doc long, words binary",
    )
    rows = [
        (0, 40, doc, 22, 22, is_probe)
        for doc in range(30)
        for is_probe in (True, False)
    ]
    runs = spark.createDataFrame(
        rows, ["first", "first_place", "doc", "low", "high", "seeks"]
    )
    pairs = sorted(
        row[:2]
        for row in find_candidate_matches(
            runs, words, MatchSettings(), tile_rows=8
        ).collect()
    )
    assert pairs == [
        (doc, source) for doc in range(30) for source in range(doc % 3, doc, 3)
    ]


def collect_matches(spark, bodies, low, high):
    """Return the sorted candidate pairs when all ``bodies`` share one seed with tail positions ``low`` to ``high``."""
    encoded_docs = [
        (doc, np.array(body, "<u4").tobytes()) for doc, body in enumerate(bodies)
    ]
    rows = [
        (0, 0, doc, low, high, is_probe)
        for doc in range(len(bodies))
        for is_probe in (True, False)
    ]
    runs = spark.createDataFrame(
        rows, ["first", "first_place", "doc", "low", "high", "seeks"]
    )
    candidates = find_candidate_matches(
        runs,
        spark.createDataFrame(encoded_docs, "doc long, words binary"),
        MatchSettings(),
    )
    return sorted(row[:2] for row in candidates.collect())


def test_common_phrase_near_shared_passage_adds_no_candidate_pairs(spark):
    bodies = [
        [*range(100, 160), *range(1000 * doc, 1000 * doc + 30), *range(200, 208)]
        for doc in range(1, 41)
    ]
    assert collect_matches(spark, [*bodies, bodies[7]], 92, 92) == [(40, 7)]


def test_repeated_word_runs_are_paired_only_within_a_shared_passage(spark):
    bodies = [[5] * 30 + [100 + doc] * 30 + [6] * 30 + [7] * 30 for doc in range(20)]
    bodies += [[5] * 30 + [8] * 25, [5] * 70 + [8] * 25]
    assert collect_matches(spark, bodies, 2, 10) == [(21, 20)]


def test_flank_alignments_are_cached_across_diagonals_of_long_run():
    copy = ["hum"] * 60 + ["echo"] * 45 + ["hum"] * 60
    source = ["echo"] * 2000 + random_words("source", 30) + ["hum"]
    seeds = [(x, y + x - 60) for x in (60, 101) for y in range(1956)]
    chaining._align_flanks_bounded.cache_clear()
    assert list(align_passages(copy, source, seeds, 4, 0.8, 50)) == []
    assert chaining._align_flanks_bounded.cache_info().misses < 100


def test_document_loads_one_excerpt_for_all_seeds_of_a_phrase(spark):
    phrases = random_words("header", 20), random_words("footer", 20)
    inserts = [
        phrases[0] + [f"own{i}x{j}" for j in range(28)] + phrases[1] for i in range(12)
    ]
    row_counts = []
    original_with_excerpt = screening.with_excerpt

    def with_excerpt_spy(df, *args):
        row_counts.append(df.count())
        return original_with_excerpt(df, *args)

    with mock.patch.object(screening, "with_excerpt", with_excerpt_spy):
        assert count_removed_words(spark, inserts) == [0] * len(inserts)
    # Each document containing a phrase appears on both the probe side and the source side.
    assert 0 < sum(row_counts) <= 2 * len(phrases) * len(inserts)


def test_batched_excerpt_loading_gives_same_matches(spark):
    bodies = [
        [*range(8), *range(100 + 100 * (doc % 3), 160 + 100 * (doc % 3))]
        for doc in range(9)
    ]
    with mock.patch.object(screening, "MIN_WAVE_BYTES", 5_000):
        with mock.patch.object(
            screening, "with_excerpt", wraps=screening.with_excerpt
        ) as with_excerpt_spy:
            pairs = collect_matches(spark, bodies, 2, 2)
    assert with_excerpt_spy.call_count == 3 and pairs == [
        (doc, source) for doc in range(9) for source in range(doc % 3, doc, 3)
    ]


@pytest.mark.parametrize("wave_bytes", [5_000, 50_000])
def test_documents_are_assigned_to_tiles_once_regardless_of_batch_count(
    spark, wave_bytes
):
    bodies = [
        [*range(8), *range(100 + 100 * (doc % 3), 160 + 100 * (doc % 3))]
        for doc in range(9)
    ]
    n_assignments = spark.sparkContext.accumulator(0)
    original_explode = explode
    counting_udf = udf(
        lambda tiles: n_assignments.add(len(tiles)) or tiles, "array<long>"
    ).asNondeterministic()
    with mock.patch.object(screening, "MIN_WAVE_BYTES", wave_bytes):
        with mock.patch.object(
            F, "explode", lambda tiles: original_explode(counting_udf(tiles))
        ):
            pairs = collect_matches(spark, bodies, 2, 2)
    assert pairs == [
        (doc, source) for doc in range(9) for source in range(doc % 3, doc, 3)
    ]
    # Eight probes follow a source and eight sources precede a probe. Each is exploded along both tile axes.
    assert n_assignments.value == 2 * (8 + 8)


def test_common_passage_does_not_materialize_a_row_per_document_and_seed(spark):
    passage = random_words("common", 80)
    row_counts = []
    original_materialize = corpus.materialize

    def materialize_spy(df):
        materialized = original_materialize(df)
        row_counts.append(materialized.count())
        return materialized

    # The last document overlaps too little with the first two, so its source must be one of the full copies.
    inserts = [
        passage[:55],
        passage[25:],
        *[passage] * 200,
        changed(passage[10:70], (30,), "c"),
    ]
    with mock.patch.object(corpus, "materialize", materialize_spy):
        assert count_removed_words(spark, inserts) == [0, 0, *[80] * 200, 60]
    assert max(row_counts) < 4 * len(inserts)


@pytest.mark.parametrize("n_groups", [4, 64])
def test_postings_yield_earliest_run_per_group(spark, as_if_large, n_groups):
    rng = random.Random(0)
    seed_ids = [(0, 5), (0, 63), (0, 64), (1, 5), (1, 200)]
    occurrences = [
        (doc, position, *rng.choices(seed_ids, [20, 8, 4, 1, 1])[0])
        for doc in range(40)
        for position in range(30)
    ]
    counts = Counter(row[2:] for row in occurrences)
    tails = defaultdict(set)
    runs = defaultdict(list)
    for doc, position, *seed in occurrences:
        tails[doc, tuple(seed)].add((position + 1) // 2 + MatchSettings().seed_shape[0])
    for (doc, seed), seed_tails in tails.items():
        lows, highs = (
            sorted(tail for tail in seed_tails if tail + step not in seed_tails)
            for step in (-1, 1)
        )
        runs[seed] += [(doc, *run) for run in zip(lows, highs)]
    expected = {}
    for seed in seed_ids[:-1]:
        n_runs = counts[seed] - sum(high - low for _, low, high in runs[seed])
        for run in sorted(runs[seed]):
            (run_hash,) = xxhash64(*np.array(run[:2])[:, None])
            expected.setdefault(
                (seed, run_hash % n_groups if n_runs > n_groups else run_hash),
                (*seed, *run),
            )

    doc, position, first_doc, first_position = np.array(occurrences).T
    doc_ids, fields = holders.build_seed_postings(
        SharedSeeds(doc, position, np.zeros_like(doc), first_doc, first_position)
    )
    target_seeds = spark.createDataFrame(
        [(*seed, counts[seed]) for seed in seed_ids[:-1]],
        ["first", "first_place", "n_rows"],
    )
    postings = holders.filter_postings(
        spark.createDataFrame(pa.table({"doc": doc_ids, **fields})), target_seeds
    )
    earliest_runs = holders.find_earliest_runs(
        postings, target_seeds, 1, n_groups, MatchSettings()
    )
    assert sorted(map(tuple, earliest_runs.collect())) == sorted(expected.values())


def test_numpy_xxhash64_matches_spark_sql(spark):
    rows = (
        spark.range(-50, 50)
        .selectExpr("id * 8589934593 AS doc", "id AS low", "xxhash64(doc, low)")
        .collect()
    )
    doc, low, expected_hashes = np.array(rows).T
    assert xxhash64(doc, low).tolist() == expected_hashes.tolist()


@pytest.mark.parametrize("size", [0, 1, 500])
def test_sorts_hashes_that_differ_only_in_low_bits(size):
    high, low = np.random.default_rng(0).integers(8, size=(2, size), dtype=np.uint64)
    hashes = high << 61 | low
    sorted_hashes, order = sort_hashes(hashes)
    assert (
        sorted_hashes.tolist() == sorted(hashes.tolist())
        and order.tolist() == hashes.argsort(kind="stable").tolist()
    )


def test_seeds_in_same_region_are_aggregated_into_one_row_per_pair(spark):
    body = np.arange(100, 160, dtype="<u4").tobytes()
    rows = [
        (0, 2 * offset, doc, offset + 2, offset + 2, doc == 1)
        for doc in (0, 1)
        for offset in range(40)
    ]
    runs = spark.createDataFrame(
        rows, ["first", "first_place", "doc", "low", "high", "seeks"]
    )
    words = spark.createDataFrame([(0, body), (1, body)], "doc long, words binary")
    seeds = [(tail << 32) + tail for tail in range(2, 42)]
    assert find_candidate_matches(runs, words, MatchSettings()).collect() == [
        (1, 0, seeds, [])
    ]


def test_skips_alignment_for_run_just_below_min_passage_length():
    copy = ["echo"] * 300 + ["hum"] * 30
    source = ["buzz"] * 30 + ["echo"] * 45 + ["purr"] * 30
    seeds = [(x, 30 + y) for x in range(2, 297) for y in range(2, 42)]
    with mock.patch.object(
        chaining, "_align_chain", wraps=chaining._align_chain
    ) as align_spy:
        assert list(align_passages(copy, source, seeds, 4, 0.8, 50)) == []
    assert align_spy.call_count == 0


def test_batched_seed_processing_finds_same_passages(spark, as_if_large):
    sources = [random_words(f"waves {i}", 60) for i in range(20)]
    copies = [
        changed(source, range(2, 60, 5), f"c{i}") for i, source in enumerate(sources)
    ]
    with mock.patch("playgauge.llm.seeds.SHARD_WORDS", 200):
        assert count_removed_words(spark, sources + copies) == [0] * 20 + [60] * 20


def test_removes_only_duplicate_passages_and_leaves_none_in_sample(spark, medium_dir):
    words_by_doc = {
        row["doc_id"]: split_words(row["text"])
        for row in table(medium_dir, "documents")
    }
    docs_by_window, n_fuzzy = defaultdict(set), 0
    for row in collect_rows(repeated_passages(spark, medium_dir)):
        doc_words = words_by_doc[row["doc_id"]]
        keep_mask = [True] * len(doc_words)
        for passage in row["passages"]:
            removed = doc_words[passage["start"] : passage["end"]]
            source = words_by_doc[passage["source_id"]][
                passage["source_start"] : passage["source_end"]
            ]
            assert passage["source_id"] < row["doc_id"] and len(removed) >= 50
            assert removed == source or edit_distance(removed, source) <= passage[
                "edits"
            ] <= 0.2 * len(removed)
            keep_mask[passage["start"] : passage["end"]] = [False] * len(removed)
            n_fuzzy += removed != source
        assert split_words(row["text"]) == [
            word for word, keep in zip(doc_words, keep_mask) if keep
        ]
        for start in range(len(doc_words) - 49):
            if any(keep_mask[start : start + 50]):
                docs_by_window[hash(tuple(doc_words[start : start + 50]))].add(
                    row["doc_id"]
                )
    assert n_fuzzy > 10 and max(map(len, docs_by_window.values())) == 1
