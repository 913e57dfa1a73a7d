"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding, verification and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playgauge.llm.arrays import (
    list_array,
    run_bounds,
    rebatch_by_size,
    rebatch_by_group,
)
from playgauge.llm.components import connected_components
from playgauge.llm.corpus import (
    KEY,
    NULL_ID,
    join_results,
    join_large_table,
    with_document_key,
    store,
    select_texts,
    join_texts,
    unpack_row,
    filter_duplicate_keys,
)
from playgauge.llm.probminhash import (
    ROUNDING_TOLERANCE,
    Bag,
    build_weighted_bag,
    band_keys,
    find_spanning_edges,
    probability_jaccard,
    shingles,
    signatures,
)
from playgauge.sources.scratch import scratch_scope

SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 24 bands of 5 registers, a pair at the 0.8 threshold has a false negative rate of about 1 in 14,000.
    The block sizes limit task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    block_documents: int = 512
    block_shingles: int = 400_000


def near_duplicate_classes(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and whether the document is ``kept``.

    Two texts are linked if the probability Jaccard similarity of their count-weighted word shingles meets the
    threshold. A cluster is a connected component; its earliest document is kept and provides the cluster id.

    Exact duplicates are collapsed first. Texts that share a band are verified against one pivot, which resolves a
    group of close copies in linear time. Only those that fail this check are also compared with the rest of their
    group, in tiles of bounded size, so no link is missed and no group has to fit in a single task.

    A text shorter than a shingle counts as one shingle. A text without words, such as a null or empty one, matches
    only identical texts. Texts are never truncated and other columns are ignored. See ``corpus`` for the handling
    of null ids and duplicate rows.
    """
    return join_results(docs, _find_cluster_roots(docs, settings)).select(
        "row.doc_id",
        nullif(col("root.id"), lit(NULL_ID)).alias("class_id"),
        (col("root") == struct(*KEY)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row for the earliest document in each cluster."""
    roots = _find_cluster_roots(docs, settings).where(col("root") == struct(*KEY))
    return unpack_row(
        join_large_table(with_document_key(docs).dropDuplicates(KEY), roots, KEY)
    )


def _find_cluster_roots(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Map each document key to its ``root``, the key of the earliest document in its cluster."""
    with scratch_scope(docs.sparkSession) as retain:
        sketches = store(_compute_sketches(select_texts(docs), settings))
        distinct_texts = sketches.groupBy("tag", "bands", "size").agg(
            F.min("id").alias("id")
        )
        nodes = store(
            distinct_texts.select(struct(*KEY).alias("node"), "bands", "size")
        )
        bucket_members = store(
            filter_duplicate_keys(
                nodes.select("node", "size", explode("bands").alias("key"))
            )
        )
        bags = store(
            _shingle_bags(
                join_texts(docs, store(bucket_members.select("node.*").distinct())),
                settings,
            )
        )

        candidates = store(_with_pivots(bucket_members))
        pivot_edges = store(
            _verify_pairs(candidates.select("node", "pivot"), bags, settings.threshold)
        )
        tile_edges = _compare_in_tiles(
            _build_unresolved_blocks(candidates, pivot_edges, settings),
            bags,
            settings.threshold,
        )
        roots = connected_components(pivot_edges.union(tile_edges))

        content_hash = xxhash64("bands").alias("content")
        nodes_with_roots = join_large_table(nodes, roots, "node", "left")
        text_roots = nodes_with_roots.select(
            "node.tag", content_hash, coalesce("root", "node").alias("root")
        )
        doc_hashes = sketches.select(*KEY, content_hash).distinct()
        return retain(
            store(
                join_large_table(doc_hashes, text_roots, ["tag", "content"]).select(
                    *KEY, "root"
                )
            )
        )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    shingle_size = settings.shingle_words
    n_bands = settings.n_bands
    n_registers = n_bands * settings.band_size

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
            hashes = shingles(batch["text"], batch["tag"].to_numpy(), shingle_size)
            keys = band_keys(
                signatures([build_weighted_bag(h) for h in hashes], n_registers),
                n_bands,
            )
            bands = list_array(keys.ravel(), n_bands * np.arange(len(batch) + 1))
            yield batch.select(KEY).append_column("bands", bands).append_column(
                "size", pa.array(map(len, hashes))
            )

    return texts.mapInArrow(
        sketch_batches, "id long, tag long, bands array<long>, size long"
    )


def _shingle_bags(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each text's sorted shingle hashes, truncated to 32 bits, which is enough for pairwise comparison."""
    shingle_size = settings.shingle_words

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
            hashes = shingles(batch["text"], batch["tag"].to_numpy(), shingle_size)
            yield batch.select(KEY).append_column(
                "bag", pa.array((h >> 32).astype("<u4").tobytes() for h in hashes)
            )

    return texts.mapInArrow(pack_shingles, "id long, tag long, bag binary").select(
        struct(*KEY).alias("node"), "bag"
    )


def _read_bags(column: pa.Array) -> list[Bag]:
    return [build_weighted_bag(np.frombuffer(bag, "<u4")) for bag in column.to_pylist()]


def _with_pivots(bucket_members: DataFrame) -> DataFrame:
    """Pair each text with the ``pivot`` of each of its buckets: the member with most collisions, likely the original.

    A pivot's candidates include all other members of its buckets, and are mostly the same in every band.
    """
    n_collisions = F.sum("n_rows").over(Window.partitionBy("node"))
    ranked = bucket_members.select(
        "key", struct((-n_collisions).alias("rank"), "node").alias("ranked")
    )
    pivots = store(ranked.groupBy("key").agg(F.min("ranked")["node"].alias("pivot")))
    return (
        join_large_table(bucket_members, pivots, "key")
        .where("node != pivot")
        .select("node", "size", "pivot")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "bag", SLICE_BYTES):
            scores = map(
                probability_jaccard,
                _read_bags(batch["bag"]),
                _read_bags(batch["pivot_bag"]),
            )
            yield batch.select(["node", "pivot"]).filter(
                [score >= threshold - ROUNDING_TOLERANCE for score in scores]
            )

    with_bags = join_large_table(
        join_large_table(pairs, bags, "node"), bags.toDF("pivot", "pivot_bag"), "pivot"
    )
    return with_bags.mapInArrow(verify, pairs.schema)


def _build_unresolved_blocks(
    candidates: DataFrame, pivot_edges: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Hash-partition each pivot's candidates into blocks, unless pivot edges already connect them all.

    Candidates that matched the pivot go in the last blocks, which need not be compared with each other.
    """
    flagged = join_large_table(
        candidates,
        pivot_edges.withColumn("inside", lit(True)),
        ["node", "pivot"],
        "left",
    )
    with_anchors = join_large_table(
        flagged,
        pivot_edges.groupBy("node").agg(F.min("pivot").alias("anchor")),
        "node",
        "left",
    )
    label = when(col("inside"), col("pivot")).otherwise(coalesce("anchor", "node"))
    matches_pivot = col("inside").isNotNull()
    labelled = store(
        with_anchors.select("pivot", "node", "size", "inside", label.alias("label"))
    )

    def count_blocks(condition: Column) -> Column:
        blocks_by_shingles = (
            F.sum(when(condition, col("size")).otherwise(0)) / settings.block_shingles
        )
        n_required = ceil(
            greatest(count_if(condition) / settings.block_documents, blocks_by_shingles)
        )
        return least(n_required, count_if(condition))

    group_stats = labelled.groupBy("pivot").agg(
        (F.min("label") != F.max("label")).alias("open"),
        count_blocks(~matches_pivot).alias("n_outer"),
        count_blocks(matches_pivot).alias("n_inner"),
    )
    matched_block = col("n_outer") + pmod(xxhash64("node"), "n_inner")
    block = when(matches_pivot, matched_block).otherwise(
        pmod(xxhash64("node"), "n_outer")
    )
    n_partners = col("n_outer") + when(matches_pivot, 0).otherwise(col("n_inner"))
    return join_large_table(labelled, store(group_stats.where("open")), "pivot").select(
        "pivot", "node", "label", block.alias("block"), n_partners.alias("n_partners")
    )


def _compare_in_tiles(
    blocks: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Compare each pivot's candidates in tiles (pairs of blocks). A tile emits no more edges than it has members."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile", "bag", SLICE_BYTES):
            batch_bags = _read_bags(batch["bag"])
            side = batch["side"].to_numpy()
            labels, edges = batch["label"].dictionary_encode().indices.to_numpy(), []
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                left = np.flatnonzero(side[start:end] <= 0)
                right = np.flatnonzero(side[start:end] >= 0)
                tile_edges = find_spanning_edges(
                    batch_bags[start:end], labels[start:end], left, right, threshold
                )
                edges += [(start + src, start + dst) for src, dst in tile_edges]
            if edges:
                yield pa.record_batch(
                    [batch["node"].take(list(indices)) for indices in zip(*edges)],
                    ["one", "other"],
                )

    partner_block = explode(sequence(lit(0), col("n_partners") - 1))
    replicated = join_large_table(blocks, bags, "node").withColumn(
        "partner", partner_block
    )
    tiles = replicated.select(
        xxhash64(
            "pivot", least("block", "partner"), greatest("block", "partner")
        ).alias("tile"),
        (col("block") - col("partner")).alias("side"),
        col("label").cast("string"),
        "node",
        "bag",
    )
    edge_schema = tiles.select(
        col("node").alias("one"), col("node").alias("other")
    ).schema
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare, edge_schema)
    )
