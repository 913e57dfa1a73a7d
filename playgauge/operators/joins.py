"""Skew-aware joins between a large DataFrame and lookup tables with one row per join key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from playgauge.session import shuffle_partitions

# Maximum number of hot values per join key, regardless of the partition count.
MAX_HOT_KEYS = 10_000
# Fraction of rows sampled to detect hot keys. Sampling only affects salting; every row is still joined.
SKEW_SAMPLE_FRACTION = 0.01
# Salt buckets are sized so that this many fill an average partition, so a few can collide without causing skew.
SALTS_PER_PARTITION = 16


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which uses file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def hot_key_threshold(spark: SparkSession) -> float:
    """Return the minimum fraction of rows that makes a key hot: enough to fill half a shuffle partition."""
    return max(0.5 / shuffle_partitions(spark), 1 / MAX_HOT_KEYS)


@dataclass(frozen=True)
class Salting:
    """Distributes the rows of each hot key across multiple shuffle partitions.

    ``salts`` maps each hot key's hash to its number of salt buckets. Using hashes avoids special-casing nulls
    and keeps long key values out of the query plan.
    """

    key: str
    salts: Mapping[int, int]
    salt_column: str = "_salt"

    @property
    def columns(self) -> list[str]:
        """The columns to join or partition on."""
        return [self.key, self.salt_column] if self.salts else [self.key]

    def deal(self, df: DataFrame) -> DataFrame:
        """Salt each row with a hash of all its columns, which is deterministic across task retries."""
        if not self.salts:
            return df
        return df.withColumn(
            self.salt_column, pmod(F.hash(*df.columns), self._salts_of_key())
        )

    def copy(self, lookup_table: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once per salt value."""
        if not self.salts:
            return lookup_table
        return lookup_table.withColumn(
            self.salt_column, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def join(
        self, df: DataFrame, lookup_table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup_table`` on the salted key, spreading hot keys across partitions."""
        return (
            self.deal(df)
            .join(self.copy(lookup_table), self.columns, how)
            .drop(self.salt_column)
        )

    def _salts_of_key(self) -> Column:
        key_hash = f"xxhash64({self.key})"
        hot_hashes = ", ".join(map(str, self.salts))
        entries = ", ".join(
            f"{hot_hash}L, {n_salts}" for hot_hash, n_salts in self.salts.items()
        )
        return expr(f"if({key_hash} IN ({hot_hashes}), map({entries})[{key_hash}], 1)")


def plan_salting(
    df: DataFrame, keys: Sequence[str], fraction: float = SKEW_SAMPLE_FRACTION
) -> dict[str, Salting]:
    """Build a ``Salting`` for each column in ``keys``, counting values in a single scan of a sample of ``df``."""
    spark = df.sparkSession
    threshold = hot_key_threshold(spark)
    hashes = posexplode(array(*map(xxhash64, keys))).alias("key_no", "key_hash")
    sampled_hashes = df.select(*keys).sample(fraction, seed=0).select(hashes)
    counts = sampled_hashes.groupingSets(
        [["key_no", "key_hash"], ["key_no"]], "key_no", "key_hash"
    ).count()
    # Each key column has at most 1 / threshold hot values, plus one subtotal row with a null hash.
    top_counts = counts.orderBy(desc("count")).take(
        len(keys) * (math.ceil(1 / threshold) + 1)
    )
    salts = {key: {} for key in keys}
    n_buckets = SALTS_PER_PARTITION * shuffle_partitions(spark)
    for key_no, key_hash, count in top_counts:
        frequency = count / top_counts[0]["count"]
        if key_hash is not None and frequency >= threshold:
            salts[keys[key_no]][key_hash] = math.ceil(frequency * n_buckets)
    return {key: Salting(key, salts[key]) for key in keys}


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_table``, which must be unique on ``key``. Supports inner, left, semi and anti joins.

    The lookup table is broadcast if it is small enough. If only ``df`` is, as in a micro-batch, its keys are
    broadcast to pre-filter the lookup table. Otherwise both sides are shuffled, with the hot keys salted.
    """
    return lookup_join_all(df, {key: lookup_table}, how)


def lookup_join_all(
    df: DataFrame, lookup_tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Perform a ``lookup_join`` for each key and table. Hot keys are detected up front, so no join runs twice."""
    large_table_keys = [
        key
        for key, lookup_table in lookup_tables.items()
        if not fits_broadcast(lookup_table)
    ]
    salting_by_key = (
        plan_salting(df, large_table_keys)
        if large_table_keys and not fits_broadcast(df)
        else {}
    )
    joined = df
    for key, lookup_table in lookup_tables.items():
        if key in salting_by_key:
            joined = salting_by_key[key].join(joined, lookup_table, how)
        elif key in large_table_keys:
            joined = joined.join(
                lookup_table.join(broadcast(df.select(key).distinct()), key, "semi"),
                key,
                how,
            )
        else:
            joined = joined.join(broadcast(lookup_table), key, how)
    return joined
