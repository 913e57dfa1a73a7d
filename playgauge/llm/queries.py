"""Queries that run each corpus operator with production settings on a full table from a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from playgauge.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from playgauge.llm.corpus import (
    join_large_table,
    or_empty,
    read_corpus_table,
    store,
    tokenizer_file,
)
from playgauge.llm.exact_repeats import remove_exact_repeats
from playgauge.llm.licences import scan_licences
from playgauge.llm.near_duplicates import near_duplicate_classes
from playgauge.llm.neighbour_graph import nearest_neighbours
from playgauge.llm.packing import pack
from playgauge.llm.passages import remove_repeated_passages
from playgauge.llm.sentence_pieces import encode
from playgauge.llm.simhash import count_near, fingerprint_documents
from playgauge.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
QUERY_SPACING = 20
N_NEIGHBOURS = 20


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding, using graph search."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, col("vec_id") % QUERY_SPACING == 0, N_NEIGHBOURS
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, to decide whether it can be used for training."""
    return scan_licences(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on the labels that are not ``held_out``."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_matches",
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove boilerplate lines repeated across its host."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"),
        extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate(store(pages), col("host")).withColumnRenamed(
        "doc_id", "page_id"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash and count the other documents within a Hamming distance of 3."""
    fingerprints = store(
        fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))
    )
    with_counts = join_large_table(
        fingerprints, store(count_near(fingerprints)), "fingerprint"
    )
    return with_counts.select("doc_id", "fingerprint", "n_near")


def exact_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in exact repeats of earlier text (100 bytes or more) and hash the remainder."""
    return remove_exact_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, tokenizer_file(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document; return the cleaned text and those passages."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 2048 byte-level BPE tokens; return each piece with its ``ids`` and checksum."""
    return pack(docs, tokenizer_file(PACKING_VOCABULARY), END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
