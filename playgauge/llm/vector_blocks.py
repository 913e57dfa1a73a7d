"""Partition vectors into blocks of bounded size, and route queries to the blocks to score candidate nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from playgauge.llm.arrays import (
    lengths_to_offsets,
    list_array,
    run_bounds,
    rebatch_by_size,
)
from playgauge.llm.corpus import store

BLOCK_VALUES = 1 << 20
SLICE_NODES = 1 << 19


@dataclass(frozen=True)
class VectorBlocks:
    """Each row of ``table`` holds the concatenated vectors of consecutive nodes, starting at ``block * size``."""

    table: DataFrame
    n_blocks: int
    size: int

    @classmethod
    def of(
        cls,
        nodes: DataFrame,
        n_nodes: int,
        dimension: int,
        block_values: int = BLOCK_VALUES,
    ) -> VectorBlocks:
        """Build blocks from the ``node`` and ``vector`` columns. Node ids must be contiguous and start at 0."""
        block_size = math.ceil(n_nodes / math.ceil(n_nodes * dimension / block_values))
        by_block = nodes.groupBy(expr(f"node div {block_size}").alias("block"))
        sorted_nodes = sort_array(collect_list(struct("node", "vector")))
        return cls(
            store(by_block.agg(flatten(sorted_nodes["vector"]).alias("vector"))),
            math.ceil(n_nodes / block_size),
            block_size,
        )

    def score(self, requests: DataFrame, top_k: int) -> DataFrame:
        """Score each ``owner``'s query ``vector`` against its distinct candidate ``nodes``.

        For each owner and block, returns the ``top_k`` candidates with a cost of at most the owner's ``ceiling``, as
        a ``found`` array of (``cost``, ``node``). Cost is the negated inner product, so the best matches sort first.
        """
        block_size = self.size
        schema = requests.select(
            "owner", "vector", "ceiling", "nodes", expr("0L AS block")
        ).schema

        def split_by_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "nodes", SLICE_NODES):
                row_indices = batch["nodes"].value_parent_indices().to_numpy()
                nodes = batch["nodes"].flatten().to_numpy()
                stride = (nodes.max(initial=0) // block_size + 1) * block_size
                sorted_keys = np.sort(row_indices * stride + nodes)
                offsets = run_bounds(sorted_keys // block_size)
                nodes = sorted_keys - row_indices * stride
                queries = batch.select(schema.names[:3]).take(row_indices[offsets[:-1]])
                yield pa.record_batch(
                    [
                        *queries,
                        list_array(nodes, offsets),
                        nodes[offsets[:-1]] // block_size,
                    ],
                    schema.names,
                )

        return self._score_in_blocks(requests.mapInArrow(split_by_block, schema), top_k)

    def score_all(self, queries: DataFrame, top_k: int) -> DataFrame:
        """Like ``score``, but against every node. This is O(queries * nodes), so ``queries`` must be small."""
        all_blocks = explode(sequence(lit(0), lit(self.n_blocks - 1))).alias("block")
        no_filter_cols = [
            lit(math.inf).alias("ceiling"),
            lit(None).cast("array<long>").alias("nodes"),
        ]
        return self._score_in_blocks(
            queries.select("owner", "vector", *no_filter_cols, all_blocks), top_k
        )

    def _score_in_blocks(self, requests: DataFrame, top_k: int) -> DataFrame:
        """Sort each block before its requests to score them in one pass. If blocks are few, replicate for parallelism."""
        block_size = self.size

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "nodes", SLICE_NODES):
                owners, costs, nodes = [], [], []
                scalar_cols = (
                    batch[name].to_pylist() for name in ("owner", "block", "ceiling")
                )
                for owner, block, max_cost, vector, candidates in zip(
                    *scalar_cols, batch["vector"], batch["nodes"]
                ):
                    vector = vector.values.to_numpy().astype(np.float64)
                    if owner is None:
                        block_vectors = vector
                        continue
                    matrix = block_vectors.reshape(-1, len(vector))
                    local_indices = (
                        candidates.values.to_numpy() - block * block_size
                        if candidates.is_valid
                        else np.arange(len(matrix))
                    )
                    cost = -np.einsum(
                        "ij,j->i", matrix.take(local_indices, axis=0), vector
                    )
                    top_indices = np.flatnonzero(cost <= max_cost)
                    if len(top_indices) > top_k:
                        top_indices = top_indices[
                            np.argsort(cost[top_indices], kind="stable")[:top_k]
                        ]
                    if len(top_indices):
                        owners.append(owner)
                        costs.append(cost[top_indices])
                        nodes.append(local_indices[top_indices] + block * block_size)
                if owners:
                    matches = pa.StructArray.from_arrays(
                        [np.concatenate(costs), np.concatenate(nodes)], ["cost", "node"]
                    )
                    yield pa.record_batch(
                        {
                            "owner": owners,
                            "found": list_array(
                                matches, lengths_to_offsets([*map(len, nodes)])
                            ),
                        }
                    )

        n_replicas = math.ceil(
            requests.sparkSession.sparkContext.defaultParallelism / self.n_blocks
        )
        salted_requests = requests.withColumn(
            "copy", pmod(F.hash("owner"), lit(n_replicas))
        )
        replicated_blocks = self.table.withColumn(
            "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        partition_id = (col("block") * n_replicas + col("copy")).cast("int")
        partitioned_df = salted_requests.unionByName(
            replicated_blocks, allowMissingColumns=True
        ).repartitionById(self.n_blocks * n_replicas, partition_id)
        sorted_df = partitioned_df.sortWithinPartitions(
            "block", col("owner").isNotNull()
        )
        return sorted_df.mapInArrow(
            score_partition, "owner long, found array<struct<cost double, node long>>"
        )
