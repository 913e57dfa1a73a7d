"""Contiguous integer indexes for usernames and product ids.

Unlike MLlib's StringIndexer, which keeps its labels on the driver, an index is a DataFrame, so it scales to any
number of ids. The ordering is the same: descending frequency, with ties broken by id.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from playgauge.operators.joins import lookup_join
from playgauge.operators.ordering import with_row_number


class Axis(NamedTuple):
    """One dimension of the rating matrix: its name, id column and index column."""

    name: str
    key: str
    number: str


USER = Axis("user", "username", "user_index")
PRODUCT = Axis("product", "product_id", "product_index")
AXES = (USER, PRODUCT)


def count_ids(df: DataFrame, axis: Axis) -> DataFrame:
    """Count the rows for each non-null id as ``n_ratings``."""
    return (
        df.where(col(axis.key).isNotNull())
        .groupBy(axis.key)
        .agg(count("*").alias("n_ratings"))
    )


def build_index(df: DataFrame, axis: Axis) -> DataFrame:
    """Return each non-null id with its ``n_ratings`` and zero-based index."""
    return assign_indexes(count_ids(df, axis), axis)


def extend_index(index: DataFrame, df: DataFrame, axis: Axis) -> DataFrame:
    """Append unseen ids from ``df`` to ``index``, flagged with ``is_new``. Existing indexes are unchanged."""
    new_ids = count_ids(df, axis).join(index, axis.key, "anti")
    new_entries = assign_indexes(new_ids, axis, start=index.count())
    return index.withColumn("is_new", lit(False)).unionByName(
        new_entries.withColumn("is_new", lit(True))
    )


def with_indexes(
    df: DataFrame, user_index: DataFrame, product_index: DataFrame
) -> DataFrame:
    """Add the user and product index columns, dropping rows where either id is not indexed."""
    for axis, index in zip(AXES, (user_index, product_index)):
        df = lookup_join(df, index.select(axis.key, axis.number), axis.key)
    return df


def assign_indexes(counts: DataFrame, axis: Axis, start: int = 0) -> DataFrame:
    """Assign consecutive indexes from ``start``, ordered by descending ``n_ratings``, then id."""
    return with_row_number(counts, [desc("n_ratings"), axis.key], axis.number, start)
