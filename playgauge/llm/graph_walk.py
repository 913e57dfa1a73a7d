"""Greedy beam search over a sharded neighbour graph. Queries are shuffled to each shard once, regardless of hop count."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, pmod, sequence

from playgauge.llm.arrays import lengths_to_offsets, list_array


def beam_search_shards(
    nodes: DataFrame, n_shards: int, queries: DataFrame, beam_width: int, top_k: int
) -> DataFrame:
    """Return the ``top_k`` (``cost``, ``node``) entries of the converged beam as ``found``, per ``owner`` and shard.

    ``nodes`` has ``shard``, ``node``, ``vector`` and ``links``. A shard is a range of nodes that link only to each
    other. ``queries`` has ``owner``, ``vector`` and ``links``, which holds arbitrary integers that select entry points.
    A shard's nodes sort before its queries, so it is loaded first and the queries are streamed. When there are few
    shards, they are replicated to increase parallelism.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_batches = []
        for batch in batches:
            n_nodes = batch["owner"].null_count
            if n_nodes:
                node_batches.append(batch.slice(0, n_nodes))
            if not len(query_batch := batch.slice(n_nodes)):
                continue
            if node_batches:
                (first_node, matrix, adjacency), node_batches = (
                    _unpack_shard(pa.concat_batches(node_batches)),
                    [],
                )
            costs, node_ids = [], []
            for vector, entry_points in zip(
                query_batch["vector"], query_batch["links"]
            ):
                cost, beam = _beam_search(
                    matrix,
                    adjacency,
                    vector.values.to_numpy(),
                    entry_points.values.to_numpy(),
                    beam_width,
                )
                costs.append(cost[:top_k].copy())
                node_ids.append(beam[:top_k] + first_node)
            results = pa.StructArray.from_arrays(
                [np.concatenate(costs), np.concatenate(node_ids)], ["cost", "node"]
            )
            yield pa.record_batch(
                {
                    "owner": query_batch["owner"],
                    "found": list_array(
                        results, lengths_to_offsets([*map(len, costs)])
                    ),
                }
            )

    n_replicas = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    shard_ids, replica_ids = (
        explode(sequence(lit(0), lit(n - 1))) for n in (n_shards, n_replicas)
    )
    routed_queries = queries.withColumns(
        {"copy": pmod(F.hash("owner"), lit(n_replicas)), "shard": shard_ids}
    )
    rows = routed_queries.unionByName(
        nodes.withColumn("copy", replica_ids), allowMissingColumns=True
    )
    partitioned = rows.repartitionById(
        n_shards * n_replicas, (col("shard") * n_replicas + col("copy")).cast("int")
    )
    ordered = partitioned.sortWithinPartitions(asc_nulls_last("node"))
    return ordered.mapInArrow(
        search_partition, "owner long, found array<struct<cost double, node long>>"
    )


def _unpack_shard(shard: pa.RecordBatch) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the first node id, the vector matrix and the adjacency lists, which are padded with self-loops."""
    first_node = shard["node"][0].as_py()
    degrees = shard["links"].value_lengths().to_numpy()
    adjacency = np.repeat(
        np.arange(len(shard), dtype=np.int32)[:, None], degrees.max(), axis=1
    )
    adjacency[np.arange(degrees.max()) < degrees[:, None]] = (
        shard["links"].flatten().to_numpy() - first_node
    )
    return (
        first_node,
        shard["vector"].flatten().to_numpy().reshape(len(shard), -1),
        adjacency,
    )


def _beam_search(
    matrix: np.ndarray,
    adjacency: np.ndarray,
    vector: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the beam's costs and node indices once all its nodes are expanded. Each node is scored at most once."""
    vector = vector.astype(np.float64)
    unvisited = np.ones(len(matrix), bool)
    costs = np.zeros(0)
    beam = np.zeros(0, np.int64)
    frontier = entry_points % len(matrix)
    while len(frontier):
        reached = np.zeros(len(matrix), bool)
        reached[adjacency.take(frontier, axis=0).ravel()] = True
        candidates = np.flatnonzero(reached & unvisited)
        unvisited[candidates] = False
        cost = -np.einsum(
            "ij,j->i",
            matrix.take(candidates, axis=0).astype(np.float64, copy=False),
            vector,
        )
        eligible = cost <= (costs[-1] if len(beam) == beam_width else math.inf)
        prev_size = len(beam)
        costs = np.concatenate([costs, cost[eligible]])
        beam = np.concatenate([beam, candidates[eligible]])
        best = np.lexsort((beam, costs))[:beam_width]
        costs, beam = costs[best], beam[best]
        frontier = beam[best >= prev_size]
    return costs, beam
