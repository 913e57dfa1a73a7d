"""Shared helpers for document operators: building document keys and joining results back to input rows.

A document table has an integer ``doc_id`` and a ``text``. Both may contain duplicates and nulls:

- A null text is treated as empty.
- The document key is ``id`` and ``tag``: the ``doc_id`` and a hash of the text. Rows with the same key are
  one document, and each gets that document's result. Rows that share only the id are different documents.
- *Earlier* means smaller ``doc_id``, then smaller tag. Null ids sort last.
- Other columns are passed through in one struct, so their names cannot collide with intermediate columns. A result
  column replaces an input column of the same name.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from playgauge.sources.local import nested_literal
from playgauge.sources.scratch import freeing_shuffles, materialize

KEY = ["id", "tag"]
NULL_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder) / name


def or_empty(text: Column | str) -> Column:
    """Replace a null text with an empty string."""
    return coalesce(text, lit(""))


def document_key(*extra_cols: Column) -> list[Column]:
    """Build the key columns ``id`` and ``tag``. Any ``extra_cols`` are hashed into ``tag`` along with the text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID)).alias("id"),
        xxhash64(or_empty("text"), *extra_cols).alias("tag"),
    ]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and a non-null ``text`` for every row."""
    return docs.select(*document_key(), or_empty("text").alias("text"))


def join_texts(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each document's ``text`` to ``targets``, which must have one row per document."""
    return join_large_table(select_texts(docs).dropDuplicates(KEY), targets, KEY)


def with_document_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``id`` and ``tag``, with all input columns packed into the ``row`` struct."""
    return docs.select(*document_key(*extra_cols), struct("*").alias("row"))


def join_results(docs: DataFrame, results: DataFrame, *extra_cols: Column) -> DataFrame:
    """Left join the output of ``with_document_key`` to the per-document ``results``."""
    return join_large_table(with_document_key(docs, *extra_cols), results, KEY, "left")


def unpack_row(joined_df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. ``results`` replace columns of the same name or are appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in joined_df.schema["row"].dataType.names
    }
    return joined_df.select(
        *{
            **columns,
            **{name: value.alias(name) for name, value in results.items()},
        }.values()
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and free its shuffle files immediately, since task recovery no longer needs them."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def join_large_table(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle hash join to a table with one row per key. It grows with the corpus, so it is never broadcast.

    The join needs no sort. If ``table`` is materialized, adaptive query execution splits skewed partitions.
    """
    return rows.join(table.hint("shuffle_hash"), on, how)


def filter_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once, adding its count as ``n_rows``."""
    counts = rows.groupBy("key").agg(count("*").alias("n_rows"))
    return join_large_table(rows, store(counts.where("n_rows > 1")), "key")


def merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans per group. Groups must be no larger than a document."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", when(col("start") > prev_max_end, 1).otherwise(0)
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window)).groupBy(
        *group_cols, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def literal_table(spark: SparkSession, rows: list[dict], columns: str) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan as a literal."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{columns}>>"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]
