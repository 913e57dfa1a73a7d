"""Scoring, top-k recommendations, nearest neighbours and evaluation for the saved factor model."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, log2, zeroifnull

from playgauge.functions.buckets import power_of_ten_band
from playgauge.functions.fields import has_both_ids
from playgauge.functions.metrics import regression_metrics
from playgauge.functions.vectors import normalize_factors
from playgauge.jobs.serving import LIST_LENGTH, answer_requests, list_top_products
from playgauge.models.factors import FactorModel, saved_factor_model
from playgauge.operators.features import read_ratings
from playgauge.operators.indexing import AXES, Axis, count_ids
from playgauge.operators.joins import lookup_join_all
from playgauge.operators.neighbours import approximate_neighbours
from playgauge.operators.top_matches import top_matches
from playgauge.session import run_concurrently
from playgauge.sources.local import nested_literal
from playgauge.sources.outputs import publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

AUDIENCE_SIZE = 100


def score_requested_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict hours for requests with known ids, and write the predictions and the number of dropped requests."""
    requests = read_table(spark, data_dir, "score_requests")
    return answer_requests(
        saved_factor_model(spark, data_dir),
        requests,
        resolve_output_folder(spark, out_dir),
    )


def factor_errors_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's coverage and errors by power-of-ten bands of user and product rating counts.

    A single overall metric can hide a model that performs well only for active users and popular games.
    """
    ratings = read_ratings(spark, data_dir)
    model = saved_factor_model(spark, data_dir)

    def build_lookup(axis: Axis) -> DataFrame:
        bands = count_ids(ratings, axis).select(
            axis.key, power_of_ten_band("n_ratings").alias(f"{axis.name}_band")
        )
        return materialize(bands.join(model.table(axis), axis.key, "left"))

    # Join bands to factors by id first, so that the ratings are joined only once per axis.
    scored = FactorModel(*run_concurrently(spark, build_lookup, AXES)).predict(
        ratings, ["user_band", "product_band"]
    )
    return scored.groupBy("user_band", "product_band").agg(
        count("*").alias("n_ratings"),
        count("prediction").alias("n_scored"),
        *regression_metrics(col("prediction"), col("log_hours")),
    )


def top_products_per_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute and save the top ten unreviewed products by predicted hours for each user in the saved model."""
    reviews = read_table(spark, data_dir, "reviews")
    return list_top_products(
        saved_factor_model(spark, data_dir),
        reviews,
        resolve_output_folder(spark, out_dir),
    )


def top_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by predicted hours for each product in the saved model, excluding its reviewers.

    These users are the game's target audience. ``score`` is the predicted log hours; ties are broken by username.
    """
    model = saved_factor_model(spark, data_dir)
    return top_matches(
        model.products,
        model.users,
        AUDIENCE_SIZE,
        excluded=read_table(spark, data_dir, "reviews"),
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbours by exact cosine similarity of the saved factors.

    Similarities are compared to nine decimal places, with ties broken by id. Products with all-zero factors are
    excluded because their cosine similarity is undefined.
    """
    products = normalize_factors(read_table(spark, data_dir, "saved_product_factors"))
    candidates = products.withColumnRenamed("product_id", "other_product_id")
    self_pairs = products.withColumn("other_product_id", col("product_id"))
    neighbours = top_matches(
        products, candidates, LIST_LENGTH, excluded=self_pairs, decimals=9
    )
    return neighbours.withColumnRenamed("score", "similarity")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each user in the saved model.

    An all-pairs comparison is too expensive, so a few results are not in the true top ten. ``similarity`` is always
    the exact cosine similarity of the two users' factors.
    """
    return approximate_neighbours(
        read_table(spark, data_dir, "saved_user_factors"), "username", LIST_LENGTH
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute precision, recall and NDCG at 10 against each user's later reviews, and publish the means.

    Recommendations are generated only for users with at least one relevant product.
    """
    model = saved_factor_model(spark, data_dir)
    reviews = read_table(spark, data_dir, "reviews")
    history_pairs, feed_pairs = (
        table.where(has_both_ids()).select("username", "product_id").distinct()
        for table in (reviews, read_table(spark, data_dir, "review_feed"))
    )
    scorable = lookup_join_all(
        feed_pairs,
        {axis.key: model.table(axis).select(axis.key) for axis in AXES},
        "semi",
    )
    relevant = materialize(scorable.join(history_pairs, feed_pairs.columns, "anti"))

    eval_users = model.users.join(
        relevant.select("username").distinct(), "username", "semi"
    )
    recommendations = top_matches(
        eval_users, model.products, LIST_LENGTH, excluded=reviews
    )
    by_user = relevant.join(recommendations, feed_pairs.columns, "left").groupBy(
        "username"
    )
    n_relevant, n_hits = count("*"), count("rank")
    dcg = zeroifnull(F.sum(1 / log2(col("rank") + 1)))
    ideal_dcgs = accumulate(
        (1 / math.log2(rank + 1) for rank in range(1, LIST_LENGTH + 1)), initial=0.0
    )
    ideal_dcg = nested_literal(list(ideal_dcgs), "array<double>")[
        least(n_relevant, lit(LIST_LENGTH))
    ]
    metrics = {
        "precision_at_10": n_hits / LIST_LENGTH,
        "recall_at_10": n_hits / n_relevant,
        "ndcg_at_10": dcg / ideal_dcg,
    }
    columns = {"n_relevant": n_relevant, "n_hits": n_hits, **metrics}
    user_metrics = materialize(
        by_user.agg(*[column.alias(name) for name, column in columns.items()])
    )

    mean_metrics = user_metrics.agg(
        count("*").alias("n_users"), *[avg(name).alias(name) for name in metrics]
    )
    publish_report(
        mean_metrics, f"{resolve_output_folder(spark, out_dir)}/ranking_report"
    )
    return user_metrics
