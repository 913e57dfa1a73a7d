"""Approximate nearest neighbours by cosine similarity, in time nearly linear in the number of rows.

Unit vectors are sorted along several randomly rotated Z-order curves. Each curve is split into equal-sized
blocks, and vectors are compared only within a block. Similar vectors share a block on some curve with high
probability. Because blocks are split by position rather than by region, dense regions and duplicate
vectors do not skew block sizes.

Rows are shuffled with numeric IDs instead of string keys, and candidates that cannot enter the top k are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, floor, lit, try_mod, xxhash64

from playgauge.functions.batches import rebatch_by_key
from playgauge.functions.vectors import to_matrix, normalize_factors
from playgauge.operators.block_search import best_per_row
from playgauge.operators.joins import lookup_join
from playgauge.operators.ordering import with_row_number
from playgauge.operators.top_matches import top_matches
from playgauge.sources.scratch import (
    freeing_shuffles,
    materialize,
    release_tables,
    scratch_scope,
)

BLOCK_ROWS = 2_048
# Curves are added until recall, measured on N_PROBES hash-sampled rows, reaches MIN_RECALL.
MIN_RECALL = 0.97
N_PROBES = 500
_FIRST_CURVES = 6
# These initial curves emit all their candidates, as there are no neighbour lists to prune against yet.
_OPENING_CURVES = 2
_BITS_PER_FACTOR = 16
_ROWS_IN_MEMORY = 256
_FIND = np.dtype([("dissimilarity", "<f8"), ("other", "<i8")])


def approximate_neighbours(
    df: DataFrame, key: str, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``k`` neighbours per row of ``df``: ``key``, ``rank``, ``other_<key>`` and exact cosine ``similarity``.

    ``df`` must have a unique string ``key`` and ``factors``. Zero vectors have no direction and are excluded.
    Raises ArithmeticError if recall is below ``MIN_RECALL`` and adding curves no longer improves it.
    """
    vectors = df.where(exists("factors", lambda x: x != 0)).select(
        col(key).alias("name"), "factors"
    )
    with freeing_shuffles(df.sparkSession):
        indexed = with_row_number(vectors, ["name"], "id")
        lists = _build_neighbour_lists(indexed, k, block_rows)

    def explode_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, candidates = _unpack_candidates(batch["near"])
            ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
                np.int32
            )
            columns = [
                batch["name"].take(rows),
                ranks,
                candidates["other"],
                0.0 - candidates["dissimilarity"],
            ]
            yield pa.record_batch(columns, ["name", "rank", "id", "similarity"])

    keyed_lists = lists.join(indexed, "id").select("name", "near")
    neighbours = keyed_lists.mapInArrow(
        explode_neighbours, "name string, rank int, id long, similarity double"
    )
    key_lookup = indexed.select("id", col("name").alias("other"))
    result = lookup_join(neighbours, key_lookup, "id").select(
        "name", "rank", "other", "similarity"
    )
    return result.toDF(key, "rank", f"other_{key}", "similarity")


def _build_neighbour_lists(indexed: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Build each row's top-k neighbour list, adding curves until recall reaches ``MIN_RECALL``."""
    vectors = indexed.select("id", "factors")
    n = indexed.count()
    thresholds = dict(_exact_similarity_thresholds(indexed, k).collect())
    lists = materialize(
        _top_k_candidates(
            _finds_on(range(_OPENING_CURVES), vectors, None, n, k, block_rows), k
        )
    )
    curves = range(_OPENING_CURVES, _FIRST_CURVES)
    recall = -1.0
    while recall < MIN_RECALL:
        previous_lists, previous_recall = lists, recall
        with scratch_scope(vectors.sparkSession) as keep:
            candidates = _finds_on(curves, vectors, lists, n, k, block_rows)
            lists = keep(
                materialize(
                    _top_k_candidates(lists.select("id", "near").union(candidates), k)
                )
            )
        release_tables(previous_lists)
        recall = _estimate_recall(lists, thresholds)
        if recall <= previous_recall:
            raise ArithmeticError(
                f"Recall stays at {recall:.3f} with {curves.stop} curves; use larger blocks."
            )
        curves = range(curves.stop, curves.stop * 3 // 2)
    return lists


def _estimate_recall(lists: DataFrame, thresholds: dict[int, float]) -> float:
    """Return the fraction of the probe rows' neighbours that meet their probe's similarity threshold."""
    probe_lists = (
        lists.where(col("id").isin(list(thresholds))).select("id", "near").collect()
    )
    hits = [
        hit
        for probe, near in probe_lists
        for hit in -np.frombuffer(near, _FIND)["dissimilarity"] >= thresholds[probe]
    ]
    return np.mean(hits) if hits else 1.0


def _exact_similarity_thresholds(indexed: DataFrame, k: int) -> DataFrame:
    """Compute the exact top-k cosine threshold for ``N_PROBES`` rows. Uses k + 1, as each row matches itself."""
    unit_vectors = normalize_factors(indexed).select(
        col("id").cast("string"), "factors", "name"
    )
    probes = materialize(
        unit_vectors.orderBy(xxhash64("name"), "name").limit(N_PROBES).drop("name")
    )
    exact_matches = top_matches(
        probes, unit_vectors.selectExpr("id AS other", "factors"), k + 1
    )
    return exact_matches.groupBy(col("id").cast("long")).agg(
        (F.min("score") - 1e-6).alias("floor")
    )


def _finds_on(
    curves: range,
    vectors: DataFrame,
    lists: DataFrame | None,
    n: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Find each row's ``k`` nearest within its block on each curve, pruning those that cannot enter its list."""

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _normalize_rows(batch["factors"])
            for curve in curves:
                curve_batch = batch.append_column(
                    "curve", pa.array(np.full(len(batch), curve, np.int32))
                )
                yield curve_batch.append_column("place", _z_order(points, seed=curve))

    if lists is None:
        rows = vectors.withColumn("ceiling", lit(math.inf).cast("float"))
    else:
        rows = vectors.join(lists.select("id", "ceiling"), "id")
    keyed = rows.mapInArrow(
        add_z_order_keys, f"{rows.schema.toDDL()}, curve int, place binary"
    )
    numbered = with_row_number(
        keyed, ["curve", "place", "id"], "position", without=["place"]
    )
    n_blocks = max(math.ceil(n / block_rows), 1)
    block_id = col("curve") * n_blocks + floor(
        try_mod("position", lit(n)) / (max(n, 1) / n_blocks)
    )
    blocks = numbered.select(block_id.alias("block"), *rows.columns).groupBy("block")
    return blocks.applyInArrow(
        lambda block: _search_block(block, k), "id long, near binary"
    )


def _top_k_candidates(found: DataFrame, k: int) -> DataFrame:
    """Merge candidates into a deduplicated top-k list ``near`` per row, with its dissimilarity cutoff ``ceiling``."""

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "id"):
            rows, candidates = _unpack_candidates(batch["near"])
            query_ids = batch["id"].to_numpy()[rows]
            order = np.lexsort(
                (candidates["other"], candidates["dissimilarity"], query_ids)
            )
            order = order[
                (
                    np.diff(query_ids[order], prepend=-1)
                    | np.diff(candidates["other"][order], prepend=-1)
                )
                != 0
            ]
            order = order[
                np.arange(len(order))
                - np.searchsorted(query_ids[order], query_ids[order])
                < k
            ]
            ids, near, offsets = _pack_candidates(query_ids[order], candidates[order])
            cutoffs = np.where(
                np.diff(offsets) == k,
                candidates["dissimilarity"][order[offsets[1:] - 1]],
                np.inf,
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "near": near,
                    "ceiling": np.nextafter(cutoffs.astype(np.float32), np.inf),
                }
            )

    return (
        found.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(merge_candidates, "id long, near binary, ceiling float")
    )


def _pack_candidates(
    query_ids: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Serialize candidates by ``query_ids``, which must be sorted. Return distinct IDs, packed lists and offsets."""
    offsets = np.append(np.flatnonzero(np.diff(query_ids, prepend=-1)), len(query_ids))
    buffers = [
        None,
        pa.py_buffer((offsets * _FIND.itemsize).astype(np.int32)),
        pa.py_buffer(candidates.tobytes()),
    ]
    return (
        query_ids[offsets[:-1]],
        pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
        offsets,
    )


def _unpack_candidates(near: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed lists into each candidate's source row index and a flat array of candidates."""
    rows = np.repeat(
        np.arange(len(near)), pc.binary_length(near).to_numpy() // _FIND.itemsize
    )
    return rows, np.frombuffer(b"".join(near.to_numpy(zero_copy_only=False)), _FIND)


def _normalize_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(lists)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _z_order(points: np.ndarray, seed: int) -> pa.Array:
    """Compute Z-order sort keys by interleaving coordinate bits after a random rotation and shift."""
    n_points, n_dims = points.shape
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    in_unit_cube = (points @ rotation + 1 + 2 * rng.random(n_dims)) / 4
    quantized = (in_unit_cube * 2**_BITS_PER_FACTOR).astype(">u2").view(np.uint8)
    bits = np.unpackbits(quantized, axis=1).reshape(n_points, n_dims, _BITS_PER_FACTOR)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(n_points, -1), axis=1)
    return pa.Array.from_buffers(
        pa.binary(keys.shape[1]), n_points, [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _search_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    points = _normalize_rows(block["factors"])
    points_f32 = points.astype(np.float32)
    candidates = []
    for start in range(0, len(points), _ROWS_IN_MEMORY):
        cosines = points_f32[start : start + _ROWS_IN_MEMORY] @ points_f32.T
        np.fill_diagonal(cosines[:, start:], -np.inf)
        rows, columns, _ = best_per_row(cosines, k)
        candidates.append((start + rows, columns))
    rows, columns = map(np.concatenate, zip(*candidates))
    exact_cosines = (points[rows] * points[columns]).sum(axis=1)
    mask = -exact_cosines <= block["ceiling"].to_numpy()[rows]
    query_ids, near, _ = _pack_candidates(
        ids[rows[mask]],
        np.rec.fromarrays([-exact_cosines[mask], ids[columns[mask]]], _FIND),
    )
    return pa.table({"id": query_ids, "near": near})
