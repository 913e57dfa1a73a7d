"""Integration tests for the pipeline stages, task retries, the CLI and empty input tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playgauge.llm import queries
from playgauge.llm.__main__ import main
from playgauge.llm.corpus import read_corpus_table, store
from playgauge.sources.outputs import read_current
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import assert_same_rows, table
from tests.test_retries import inject_task_failures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_output_of_previous_stage(spark, medium_dir):
    toxic_ids = {row["doc_id"] for row in table(medium_dir, "labels") if row["toxic"]}
    toxic_text = " ".join(
        row["text"]
        for row in table(medium_dir, "documents")
        if row["doc_id"] in toxic_ids
    )
    original = random_words(1, 200)
    passage = random_words(2, 60)
    texts = {i: f"Home | About\n{text(random_words(i, 80))}" for i in range(10, 20)}
    texts |= {
        1: toxic_text,
        2: text(original),
        3: text(apply_random_edits(original, 2, 0)),
        6: "Home | About",
    }
    texts |= {
        4: text(random_words(4, 99), passage),
        5: text(passage, random_words(5, 99)),
    }
    rows = [(i, body, "en", "site", len(body)) for i, body in texts.items()]
    docs = make_dataframe(
        spark, rows + [(*row, None, None, None) for row in edge_case_rows()], SCHEMA
    )

    changes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, medium_dir))
        assert docs.dtypes == read_corpus_table(spark, medium_dir, "documents").dtypes
        assert docs.where("n_chars != length(text)").isEmpty()
        output_texts = dict(
            docs.where("source = 'site'").select("doc_id", "text").collect()
        )
        changes.append(
            {
                i: output_texts.get(i)
                for i, body in texts.items()
                if output_texts.get(i) != body
            }
        )
        texts = output_texts
    boilerplate_changes = {6: None} | {
        i: text(random_words(i, 80)) for i in range(10, 20)
    }
    assert changes == [
        {1: None},
        boilerplate_changes,
        {3: None},
        {5: text(random_words(5, 99))},
    ]
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs, medium_dir)
        .where("start = 0")
        .count()
        == docs.count()
    )


def test_packs_sample_documents_without_gaps(spark, sample_dir):
    segments = corpus_pipeline.run(spark, sample_dir)
    sequence_lengths = [
        length
        for _, length in sorted(
            segments.groupBy("sequence_id").agg(F.sum("length")).collect()
        )
    ]
    assert set(sequence_lengths[:-1]) == {2048}
    assert (
        0.6
        < segments.where("start = 0").count() / len(table(sample_dir, "documents"))
        < 1
    )


def test_packs_each_token_once_when_task_retries_reorder_rows(spark, as_if_large):
    docs = make_dataframe(
        spark, [(i, text(random_words(i, 50 + i))) for i in range(150)]
    )
    segments = queries.pack_documents(
        inject_task_failures(docs.select("doc_id", "text"))
    )
    spans = sorted(
        segments.selectExpr("sequence_id * 2048 + offset", "length").collect()
    )
    assert [start for start, _ in spans] == [
        0,
        *(start + length for start, length in spans[:-1]),
    ]
    expected = (
        queries.pack_documents(docs).where("start = 0").select("doc_id", "doc_tokens")
    )
    assert_same_rows(segments.groupBy("doc_id").sum("length"), expected)


def test_cli_publishes_query_result(spark, sample_dir, tmp_path):
    main(["document_fingerprints", "--tables", sample_dir, "--output", str(tmp_path)])
    n_near = dict(
        read_current(spark, f"{tmp_path}/document_fingerprints")
        .select("doc_id", "n_near")
        .collect()
    )
    text_counts = Counter(row["text"] for row in table(sample_dir, "documents"))
    assert all(
        n_near[row["doc_id"]] >= text_counts[row["text"]] - 1
        for row in table(sample_dir, "documents")
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.embedding_neighbours,
        queries.document_licences,
        queries.document_fingerprints,
        queries.toxicity_scores,
        queries.pages_without_boilerplate,
        queries.exact_repeat_report,
        queries.sentence_piece_round_trip,
    ],
)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, query):
    for name in ("documents", "embeddings", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
