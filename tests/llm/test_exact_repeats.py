"""Test suffix arrays against plain sorting and exact repeat removal against a sliding-window reference."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from playgauge.llm.exact_repeats import remove_exact_repeats
from playgauge.llm.queries import exact_repeat_report
from playgauge.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    in_corpus_order,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import assert_same_rows, table


def reference_repeat_stats(documents, width):
    """Return the removed byte count, removed span count and remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, body in documents:
        data = body.encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = True
            seen.add(data[start : start + width])
        n_spans = int((np.diff(removed, prepend=0) == 1).sum())
        results[doc_id, body] = (
            int(removed.sum()),
            n_spans,
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return results


@hypothesis_settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"b" * 11, b"\xff"]), max_size=40
    ),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, depth):
    raw = b"".join(parts)
    data = np.frombuffer(raw, np.uint8)
    order = suffix_array(data, depth)
    prefixes = [raw[start : start + depth] for start in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(raw))) and padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, order, depth).tolist() == expected


@pytest.mark.parametrize("width, max_group", [(100, 8192), (100, 6), (11, 50)])
def test_repeat_removal_matches_brute_force_with_and_without_salting(
    spark, as_if_large, width, max_group
):
    original = random_words(1, 120)
    banner = text(random_words(2, 30)).encode("ascii", "ignore").decode()
    rows = edge_case_rows() + [
        (i, text(apply_random_edits(original, i % 4, i))) for i in range(25)
    ]
    rows += [
        (
            100 + i,
            f"{text(random_words(100 + i, 9))}{banner[: 85 + i]}{i}{text(random_words(200 + i, 9))}",
        )
        for i in range(30)
    ]
    rows += [
        (200 + period, (text(random_words(-period, 30))[:period] * 200)[: 101 + period])
        for period in range(2, 130, 3)
    ]
    docs = make_dataframe(spark, rows)
    expected = reference_repeat_stats(in_corpus_order(docs), width)
    result = remove_exact_repeats(docs, width, max_group)
    assert_same_rows(
        result.selectExpr("doc_id", "text", "key", "n_removed", "size(spans)", "kept"),
        [(doc_id, body, "key", *expected[doc_id, body or ""]) for doc_id, body in rows],
    )


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in table(sample_dir, "documents")
    )
    expected = [
        (
            doc_id,
            len(body.encode()),
            n_removed,
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, body), (
            n_removed,
            n_spans,
            remaining_bytes,
        ) in reference_repeat_stats(documents, 100).items()
    ]
    assert_same_rows(exact_repeat_report(spark, sample_dir), expected)
