"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered first so they do not affect any statistics. Boilerplate is removed before
near-duplicate detection because it makes unrelated pages look similar. Document-level deduplication runs
before the more expensive passage-level deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from playgauge.llm.boilerplate import drop_boilerplate
from playgauge.llm.corpus import read_corpus_table, store
from playgauge.llm.near_duplicates import drop_near_duplicates
from playgauge.llm.passages import remove_repeated_passages
from playgauge.llm.queries import pack_documents, toxicity_model
from playgauge.llm.toxicity import drop_toxic
from playgauge.sources.scratch import release_tables, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``. Rows with null text are kept."""
    return drop_toxic(docs.select(COLUMNS), toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines within each ``source`` and drop documents that become blank."""
    return _apply_text_edits(
        drop_boilerplate(docs.select(COLUMNS), col("source")),
        col("n_lines_removed") > 0,
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents that become blank."""
    return _apply_text_edits(
        remove_repeated_passages(docs.select(COLUMNS)), col("n_words_removed") > 0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and split them into segments of packed sequences. Null text yields only the EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as keep:
            previous_docs, docs = docs, keep(store(stage(spark, docs, sf_dir)))
        release_tables(previous_docs)
    return docs


def _apply_text_edits(docs: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute ``n_chars`` for edited documents and drop those left with only whitespace."""
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return (
        docs.where(~is_changed | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(COLUMNS)
    )
