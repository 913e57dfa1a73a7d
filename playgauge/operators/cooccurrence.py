"""Exact top-k product co-occurrence by shared users, avoiding pair explosion for the most active users.

A user with d products generates d^2 pairs, so one shared username such as "guest" could dominate the job.
A user whose pairs would cost more than one bitmask bit per product is therefore treated as a *hub*. The hubs
that two products share are given by the bitwise AND of their bitmasks. All other users are counted in
baskets of bounded size, with partial aggregation before the shuffle.

The result is exact. A neighbor that shares only hubs with a product can be in its top k only if it also ranks
in the top k by shared hubs alone. Those few candidates are computed once per distinct bitmask.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from playgauge.operators.block_search import BLOCK_ROWS
from playgauge.operators.joins import lookup_join, lookup_join_all
from playgauge.operators.ordering import with_row_number
from playgauge.operators.top_matches import top_matches
from playgauge.sources.scratch import materialize

# Approximate maximum number of a user's products collected into one basket. Only users with more can be hubs.
BASKET_SIZE = 512
# Approximate cost of emitting one pair as a row, measured in multiplications in a bitmask comparison.
LINK_COST = 256


def top_co_reviewed(
    reviews: DataFrame,
    k: int,
    basket_size: int = BASKET_SIZE,
    link_cost: float = LINK_COST,
) -> DataFrame:
    """Return each product's top ``k`` neighbors by shared users, with Jaccard ``overlap``. Ties are broken by id."""
    pairs = materialize(reviews.select("username", "product_id").dropna().distinct())
    # Integer indexes assigned in id order are cheaper to group by and break ties the same way.
    products = pairs.groupBy("product_id").agg(count("*").alias("n_users"))
    products = with_row_number(products, ["product_id"], "product")
    pairs, n_hubs = _with_hub_and_basket_columns(
        pairs, basket_size, products.count() / math.sqrt(link_cost)
    )
    if n_hubs:
        products = materialize(
            products.join(_build_hub_bitmasks(pairs, n_hubs), "product_id", "left")
        )

    # Each product has at most one row per neighbor here, so the window's partition key cannot be heavily skewed.
    shared_counts = _count_shared_users(pairs, products, n_hubs, k)
    rank = row_number().over(
        Window.partitionBy("product").orderBy(desc("n_shared_users"), "other_product")
    )
    top_k = materialize(shared_counts.withColumn("rank", rank).where(col("rank") <= k))

    enriched = lookup_join_all(
        top_k, {"product": products, "other_product": _with_other_prefix(products)}
    )
    overlap = col("n_shared_users") / (
        col("n_users") + col("other_n_users") - col("n_shared_users")
    )
    return enriched.select(
        "product_id",
        "rank",
        "other_product_id",
        "n_shared_users",
        overlap.alias("overlap"),
    )


def _with_hub_and_basket_columns(
    pairs: DataFrame, basket_size: int, hub_threshold: float
) -> tuple[DataFrame, int]:
    """Add each user's ``hub`` index (null for non-hubs) and ``n_baskets``. Return the pairs and the hub count."""
    active_users = pairs.groupBy("username").count().where(col("count") > basket_size)
    ranked_users = with_row_number(active_users, [desc("count"), "username"], "place")
    hub = when(col("count") > hub_threshold, col("place"))
    user_lookup = ranked_users.select(
        "username",
        hub.alias("hub"),
        ceil(col("count") / basket_size).alias("n_baskets"),
    )
    return (
        lookup_join(pairs, user_lookup, "username", "left").fillna({"n_baskets": 1}),
        user_lookup.dropna().count(),
    )


def _build_hub_bitmasks(pairs: DataFrame, n_hubs: int) -> DataFrame:
    """Build a ``hubs`` bitmask, stored as an array of 64-bit words, for each product reviewed by a hub."""
    words = pairs.dropna().groupBy("product_id", expr("int(hub div 64) AS word"))
    words = words.agg(expr("bit_or(shiftleft(1L, int(hub % 64))) AS bits"))
    bits_by_word = map_from_entries(collect_list(struct("word", "bits"))).alias("bits")
    bitmask_expr = f"transform(sequence(0, {(n_hubs - 1) // 64}), word -> nvl(bits[word], 0L)) AS hubs"
    return (
        words.groupBy("product_id")
        .agg(bits_by_word)
        .selectExpr("product_id", bitmask_expr)
    )


def _count_shared_users(
    pairs: DataFrame, products: DataFrame, n_hubs: int, k: int
) -> DataFrame:
    """Compute the exact ``n_shared_users`` for every top-k candidate pair of ``product`` and ``other_product``."""
    product_pairs = _basket_links(
        lookup_join(
            pairs.where("hub IS NULL"),
            products.select("product_id", "product"),
            "product_id",
        )
    )
    if n_hubs:
        product_pairs = product_pairs.unionByName(
            _hub_candidates(products, n_hubs, k).withColumn("n_shared_users", lit(0))
        )
    product_pairs = product_pairs.where(col("product") != col("other_product"))
    shared_counts = product_pairs.groupBy("product", "other_product").agg(
        F.sum("n_shared_users").alias("n_shared_users")
    )
    if not n_hubs:
        return shared_counts
    masks = products.select("product", "hubs")
    shared_hubs = "aggregate(zip_with(hubs, other_hubs, (a, b) -> bit_count(a & b)), 0, (total, n) -> total + n)"
    return (
        shared_counts.join(masks, "product")
        .join(_with_other_prefix(masks), "other_product")
        .selectExpr(
            "product",
            "other_product",
            f"n_shared_users + nvl({shared_hubs}, 0) AS n_shared_users",
        )
    )


def _with_other_prefix(products: DataFrame) -> DataFrame:
    return products.toDF(*[f"other_{name}" for name in products.columns])


def _basket_links(pairs: DataFrame) -> DataFrame:
    """Emit one row per user and product pair. Large product sets are split into baskets and combined pairwise."""
    basket = pmod(xxhash64("product"), col("n_baskets"))
    other_basket = col("other_basket")
    replicated = pairs.withColumn(
        "other_basket", explode(sequence(lit(0), col("n_baskets") - 1))
    )
    basket_pairs = replicated.groupBy(
        "username",
        least(basket, other_basket).alias("low"),
        greatest(basket, other_basket).alias("high"),
    ).agg(
        collect_list(when(basket <= other_basket, col("product"))).alias("a"),
        collect_list(when(basket > other_basket, col("product"))).alias("b"),
    )
    directions = "if(low = high, array(struct(a, a AS b)), array(struct(a, b), struct(b AS a, a AS b)))"
    return (
        basket_pairs.selectExpr(f"inline({directions})")
        .select(explode("a").alias("product"), "b")
        .select(
            "product",
            explode("b").alias("other_product"),
            lit(1).alias("n_shared_users"),
        )
    )


def _hub_candidates(products: DataFrame, n_hubs: int, k: int) -> DataFrame:
    """Return each product's top ``k + 1`` neighbors by shared hubs, which may include the product itself."""
    hub_products = products.where("hubs IS NOT NULL").select(
        "product",
        col("hubs").cast("string").alias("mask"),
        expr(
            f"transform(sequence(0, {n_hubs - 1}), i -> float(getbit(hubs[i div 64], i % 64)))"
        ).alias("factors"),
    )
    masks = materialize(hub_products.drop("product").distinct())
    # Products with the same bitmask always tie, so only the first k + 1 per bitmask can be candidates.
    rank = row_number().over(Window.partitionBy("mask").orderBy("product"))
    candidates = hub_products.withColumn("place", rank).where(col("place") <= k + 1)
    candidates = materialize(
        candidates.select(lpad("product", 19, "0").alias("leader"), "factors")
    )
    block_rows = math.ceil(BLOCK_ROWS / math.ceil(n_hubs / 64))
    matches = top_matches(masks, candidates, k + 1, block_rows=block_rows).where(
        "score > 0"
    )
    neighbors = matches.groupBy("mask").agg(
        collect_list(col("leader").cast("long")).alias("partners")
    )
    with_neighbors = lookup_join(hub_products.drop("factors"), neighbors, "mask")
    return with_neighbors.select("product", explode("partners").alias("other_product"))
