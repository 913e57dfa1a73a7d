"""SimHash fingerprinting and near-duplicate search by Hamming distance, using only built-in DataFrame functions.

Based on Charikar (2002) and Manku, Jain and Das Sarma (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from playgauge.llm.corpus import (
    KEY,
    document_key,
    join_large_table,
    let,
    literal_table,
    or_empty,
    store,
    select_texts,
    filter_duplicate_keys,
)
from playgauge.sources.scratch import scratch_scope

BITS = 64
TERM_WORDS = 5
RADIUS = 3
MAX_BUCKET = 256

# Bit counts are pre-aggregated in the sixteen 4-bit lanes of a long, in chunks small enough to avoid signed overflow.
_LANE_BITS = 4
_LANE_ONES = 0x1111111111111111
_TERMS_PER_BALLOT = 7


def fingerprint_documents(docs: DataFrame, shingle_size: int = TERM_WORDS) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, ignoring other columns. See ``corpus`` for id edge cases."""
    fingerprints = simhash(select_texts(docs), KEY, shingle_size)
    return join_large_table(
        docs.select("doc_id", *document_key()), fingerprints, KEY
    ).select("doc_id", "fingerprint")


def simhash(
    rows: DataFrame, keys: Sequence[str], shingle_size: int = TERM_WORDS
) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` of each full ``text``. ``keys`` must uniquely identify the texts.

    A shingle is ``shingle_size`` consecutive lower-cased alphanumeric words, and is weighted by its frequency. A
    fingerprint bit is set if it is set in more than half of the shingle hashes. A shorter text forms a single
    shingle, and all texts without words, including null, share one fingerprint. Each text's bit counts are
    aggregated map-side.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_size))
        )

    def chunk_hashes(hashes: Column) -> Column:
        starts = sequence(lit(1), size(hashes), lit(_TERMS_PER_BALLOT))
        return transform(
            starts, lambda start: F.slice(hashes, start, _TERMS_PER_BALLOT)
        )

    def build_lane_sum_sql(shift: int) -> str:
        masked_bits = (
            f"(shiftright(nvl(get(ballot, {i}), 0L), {shift}) & {_LANE_ONES}L)"
            for i in range(_TERMS_PER_BALLOT)
        )
        return f"{' + '.join(masked_bits)} AS lanes{shift}"

    def build_majority_bit_sql(bit: int) -> str:
        count_sql = f"sum(shiftright(lanes{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {2**_LANE_BITS - 1})"
        return f"if(2 * {count_sql} > sum(n_terms), shiftleft(1L, {bit}), 0L)"

    normalised = regexp_replace(
        lower(or_empty("text")), r"[^a-z \p{L}\p{M}\p{N}]+", " "
    )
    hashes = let(array_remove(split(normalised, " "), ""), hash_shingles)
    chunks = rows.select(*keys, explode(let(hashes, chunk_hashes)).alias("ballot"))
    partial_counts = chunks.selectExpr(
        *keys, "size(ballot) AS n_terms", *map(build_lane_sum_sql, range(_LANE_BITS))
    )
    return partial_counts.groupBy(*keys).agg(
        expr(" | ".join(map(build_majority_bit_sql, range(BITS)))).alias("fingerprint")
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def find_near_pairs(
    rows: DataFrame, radius: int = RADIUS, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Return all pairs ``fingerprint < other`` in ``rows`` with a Hamming ``distance`` of at most ``radius``.

    When a set of bits is split into ``radius + 1`` blocks, such a pair matches exactly on at least one block. Each
    hash table masks one block of all bits and one block of the remaining bits to form a bucket key, and only
    fingerprints in the same bucket are compared. Buckets larger than ``max_bucket`` are split again on the unused
    bits, which bounds their size without losing pairs. Fingerprints are deduplicated and nulls are dropped.
    """
    if not 0 <= radius < BITS or max_bucket < 2**radius:
        raise ValueError(
            "radius must lie in 0..63, and max_bucket must be at least 2 ** radius."
        )
    spark = rows.sparkSession
    with scratch_scope(spark) as keep:
        fingerprints = store(rows.select("fingerprint").dropna().distinct())
        masks = _extend_mask(0, radius)
        to_split = fingerprints.withColumn(
            "mask", explode(array(*[lit(mask).cast("long") for mask in masks]))
        )
        buckets = []
        while masks:
            mask_extensions = [
                dict(mask=mask, wider=wider)
                for mask in masks
                for wider in _extend_mask(mask, radius)
            ]
            hash_tables = to_split.join(
                literal_table(spark, mask_extensions, "mask long, wider long"), "mask"
            )
            bucket_key = struct(
                "wider", col("fingerprint").bitwiseAND(col("wider")).alias("front")
            )
            collisions = store(
                filter_duplicate_keys(
                    hash_tables.select("fingerprint", bucket_key.alias("key"))
                )
            )
            buckets.append(collisions.where(col("n_rows") <= max_bucket).drop("n_rows"))
            to_split = collisions.where(col("n_rows") > max_bucket).select(
                "fingerprint", col("key.wider").alias("mask")
            )
            to_split = to_split.distinct()
            masks = [mask for (mask,) in to_split.select("mask").distinct().collect()]

        bucketed = reduce(DataFrame.union, buckets)
        pairs = bucketed.join(
            bucketed.withColumnRenamed("fingerprint", "other"), "key"
        ).where("fingerprint < other")
        hamming_distance = distance(col("fingerprint"), col("other"))
        scored_pairs = pairs.select(
            "fingerprint", "other", hamming_distance.alias("distance")
        )
        return keep(store(scored_pairs.where(col("distance") <= radius).distinct()))


def count_near(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Count the other rows within ``radius`` of each distinct ``fingerprint`` as ``n_near``, including duplicates."""
    counts = store(rows.groupBy("fingerprint").count())
    pairs = find_near_pairs(counts, radius)
    edges = pairs.select("fingerprint", "other").union(
        pairs.select("other", "fingerprint")
    )
    neighbour_counts = join_large_table(
        edges, counts.withColumnRenamed("fingerprint", "other"), "other"
    ).select("fingerprint", "count")
    return (
        counts.union(neighbour_counts)
        .groupBy("fingerprint")
        .agg((F.sum("count") - 1).alias("n_near"))
    )


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` combined with each of ``radius + 1`` blocks of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]
