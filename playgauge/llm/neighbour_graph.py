"""Approximate nearest neighbours by inner product: NN-descent (Dong, Charikar and Li, 2011) and greedy graph search.

Both keep a *beam* of the best nodes seen so far for each ``owner``. In NN-descent the owners are the nodes. Each step
joins every beam's *frontier* to the graph defined by the beams, scores the resulting neighbours of neighbours, and
merges them into the beam. During search the owners are the queries and the graph is fixed.

Edges stay within *shards* of bounded size. A node's vector is therefore shuffled to a bounded number of blocks in
each step, and a query traverses each shard without a shuffle between hops.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exists,
    explode,
    expr,
    flatten,
    forall,
    get,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from playgauge.llm.corpus import join_large_table, store
from playgauge.llm.graph_walk import beam_search_shards
from playgauge.llm.vector_blocks import BLOCK_VALUES, VectorBlocks
from playgauge.operators.ordering import with_row_number
from playgauge.sources.local import local_frame
from playgauge.sources.scratch import release_tables, scratch_scope

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the graph.

    Each node has up to ``degree`` neighbours and as many reverse neighbours, and expands ``fan_out`` new ones per
    iteration. Search starts with beams of ``beam_width``. Recall is measured against brute force on ``n_probes``
    queries, and the beam width doubles until recall reaches ``min_recall``. A shard holds at most ``shard_blocks``
    blocks of about ``block_values`` values each.
    """

    degree: int = 32
    fan_out: int = 12
    beam_width: int = 192
    min_recall: float = 0.93
    n_probes: int = 200
    block_values: int = BLOCK_VALUES
    shard_blocks: int = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph with one node per distinct vector.

    ``members`` maps ``node`` to ``vec_id``, ``links`` holds the adjacency lists, and ``nodes`` holds each node's
    ``vector`` and ``shard``.
    """

    members: DataFrame
    links: DataFrame
    vectors: VectorBlocks
    n_nodes: int
    nodes: DataFrame
    shard_size: int


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each ``vec_id`` that satisfies ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``. Ties are broken by smaller
    id. If there are fewer than ``k`` candidates, all are returned. Both query and non-query rows are indexed.

    A row is excluded if its id is null, or if its ``embedding`` is null, all zeros, has a null or non-finite value,
    or does not have the most common dimension. Duplicate ids keep the lexicographically smallest vector. Other
    columns are ignored, and empty input gives an empty result.
    """
    spark = embeddings.sparkSession
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = embeddings.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    most_common = (
        valid.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common is None:
        return local_frame(spark, [], RESULT_SCHEMA)
    with scratch_scope(spark) as retain:
        same_dimension = valid.where(size("embedding") == most_common.size)
        by_id = same_dimension.groupBy(col("vec_id").cast("long").alias("vec_id"))
        deduplicated = store(by_id.agg(F.min("embedding").alias("vector")))
        graph = build_graph(deduplicated, most_common.size, settings)
        return retain(
            store(search_graph(graph, deduplicated.where(is_query), k, settings))
        )


def build_graph(
    rows: DataFrame, dimension: int, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Build the neighbour graph with NN-descent, starting from random edges.

    ``rows`` must be non-empty, with a unique ``vec_id`` and a finite ``vector`` in each row. Each iteration grows
    a node's reachable set by a factor of about ``fan_out``, so the iteration count is logarithmic in the shard size.
    Identical vectors are deduplicated into one node, so they cannot fill each other's neighbour lists.
    """
    distinct_vectors = rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    nodes = with_row_number(distinct_vectors, ["first_id"], "node").select(
        "node", "vector"
    )
    n_nodes = nodes.count()
    vectors = VectorBlocks.of(nodes, n_nodes, dimension, settings.block_values)
    shard_size = min(vectors.size * settings.shard_blocks, n_nodes)

    beams = _init_beams(nodes.withColumnRenamed("node", "owner"))
    draws = _random_numbers("node", settings.degree * settings.fan_out)
    links = nodes.select(
        "node",
        transform(
            draws, lambda draw: _pick_node_in_shard(draw, shard_size, n_nodes)
        ).alias("links"),
    )
    next_node = _pick_node_in_shard(col("node") % shard_size + 1, shard_size, n_nodes)
    for _ in range(math.ceil(math.log(shard_size + 1, settings.fan_out + 4))):
        previous_tables = beams, links
        beams_with_self = beams.withColumn(
            "frontier", array_union("frontier", array("owner"))
        )
        beams = store(
            _step(
                beams_with_self, links, vectors, settings.degree + 1, settings.fan_out
            )
        )
        links = store(_build_bidirectional_links(beams, settings.degree, next_node))
        release_tables(*previous_tables)
    members = join_large_table(rows, nodes, "vector").select("node", "vec_id")
    sharded_nodes = nodes.withColumn("shard", expr(f"node div {shard_size}"))
    return NeighbourGraph(members, links, vectors, n_nodes, sharded_nodes, shard_size)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the top ``k`` neighbours of each query (a unique ``vec_id`` and its ``vector``), excluding itself."""
    entry_points = _random_numbers("vec_id", settings.degree).alias("links")
    all_queries = queries.select(col("vec_id").alias("owner"), "vector", entry_points)
    probes = store(
        all_queries.orderBy(xxhash64("owner"), "owner").limit(settings.n_probes)
    )
    exact_scores = graph.vectors.score_all(probes, k + 1).select(
        "owner", inline("found")
    )
    ground_truth = store(
        _top_k_per_group("owner", exact_scores, ["cost", "node"], k + 1).select(
            "owner", "node"
        )
    )

    adjacency = store(join_large_table(graph.nodes, graph.links, "node"))
    n_shards = math.ceil(graph.n_nodes / graph.shard_size)

    def find_top_nodes(query_df: DataFrame, width: int) -> DataFrame:
        candidates = beam_search_shards(
            adjacency, n_shards, query_df, width, k + 1
        ).select("owner", inline("found"))
        return _top_k_per_group("owner", candidates, ["cost", "node"], k + 1).drop(
            "rank"
        )

    width = max(settings.beam_width, k + 1)
    while True:
        comparison = ground_truth.join(
            store(find_top_nodes(probes, width)), ["owner", "node"], "left"
        )
        (recall,) = comparison.agg(avg(col("cost").isNotNull().cast("int"))).first()
        log.info("Recall with beams of %d: %s", width, recall)
        if recall is None or recall >= settings.min_recall or width >= graph.shard_size:
            break
        width *= 2

    top_nodes = find_top_nodes(all_queries, width).withColumnRenamed(
        "owner", "query_id"
    )
    members = store(
        _top_k_per_group("node", graph.members, ["vec_id"], k + 1).drop("rank")
    )
    neighbours = join_large_table(top_nodes, members, "node").where(
        "vec_id != query_id"
    )
    ranked = _top_k_per_group("query_id", neighbours, ["cost", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", (0 - col("cost")).alias("score"))


def _step(
    beams: DataFrame, links: DataFrame, vectors: VectorBlocks, width: int, fan_out: int
) -> DataFrame:
    """Expand each frontier. The next frontier is the new beam's top ``fan_out`` nodes not yet ``expanded``."""
    frontier_links = join_large_table(
        beams.select("owner", explode("frontier").alias("node")), links, "node"
    )
    candidates = frontier_links.groupBy("owner").agg(
        flatten(collect_list("links")).alias("nodes")
    )
    requests = join_large_table(candidates, beams, "owner").select(
        "owner",
        "vector",
        coalesce(get("beam", width - 1)["cost"], lit(math.inf)).alias("ceiling"),
        array_except("nodes", "beam.node").alias("nodes"),
    )
    scored = (
        vectors.score(requests, width)
        .groupBy("owner")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    merged_beam = F.slice(
        sort_array(concat("beam", coalesce("found", array()))), 1, width
    )
    return (
        join_large_table(beams, scored, "owner", "left")
        .withColumn("beam", merged_beam)
        .withColumn(
            "expanded", array_intersect("beam.node", concat("expanded", "frontier"))
        )
        .withColumn(
            "frontier", F.slice(array_except("beam.node", "expanded"), 1, fan_out)
        )
        .drop("found")
    )


def _build_bidirectional_links(
    beams: DataFrame, degree: int, next_node: Column
) -> DataFrame:
    """Link each node to its neighbours, top reverse neighbours and ``next_node``, which keeps the shard connected."""
    edges = beams.select("owner", inline("beam")).where("owner != node")
    top_edges = _top_k_per_group("node", edges, ["cost", "owner"], degree)
    reverse = top_edges.groupBy("node").agg(collect_list("owner").alias("back"))
    forward = beams.select(col("owner").alias("node"), col("beam.node").alias("forth"))
    all_links = concat("forth", coalesce("back", array()), array(next_node))
    return join_large_table(forward, reverse, "node", "left").select(
        "node", array_distinct(all_links).alias("links")
    )


def _init_beams(owners: DataFrame) -> DataFrame:
    return owners.withColumns(
        {
            "beam": array().cast("array<struct<cost double, node long>>"),
            "expanded": array().cast("array<long>"),
            "frontier": array().cast("array<long>"),
        }
    )


def _random_numbers(seed: str, count: int) -> Column:
    return transform(sequence(lit(1), lit(count)), lambda i: xxhash64(seed, i))


def _pick_node_in_shard(offset: Column, shard_size: int, n_nodes: int) -> Column:
    """Return the node at ``offset``, modulo the shard length, in the shard that contains the row's ``node``."""
    shard_start = col("node") - col("node") % shard_size
    return shard_start + pmod(offset, least(lit(shard_size), n_nodes - shard_start))


def _top_k_per_group(
    group_col: str, rows: DataFrame, order_cols: list[str], count: int
) -> DataFrame:
    """Return each group's top ``count`` rows with their ``rank``. Spark pushes this limit below the shuffle."""
    ranked = rows.withColumn(
        "rank", row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    )
    return ranked.where(col("rank") <= count)
