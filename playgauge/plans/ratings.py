"""Rating preparation and analysis before factorisation: indexes, coverage, sparsity, baseline and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from playgauge.functions.buckets import power_of_two_band
from playgauge.functions.fields import has_both_ids, has_hours, has_log_hours, log_hours
from playgauge.functions.metrics import mean_squared_error, over_under_counts
from playgauge.models.offsets import fit_offsets
from playgauge.operators.cooccurrence import top_co_reviewed
from playgauge.operators.features import unpivot_columns, read_ratings
from playgauge.operators.indexing import (
    AXES,
    PRODUCT,
    USER,
    Axis,
    build_index,
    extend_index,
    with_indexes,
)
from playgauge.operators.joins import lookup_join_all
from playgauge.operators.rating_matrix import pair_totals
from playgauge.operators.splits import Holdout, split_by_hash
from playgauge.session import run_concurrently
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish, read_current, list_versions
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

COVERAGE_STATUSES = ("scored", "new_user", "new_product", "new_both", "missing_id")


def _load_ratings_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Split reviews with valid log hours into train and dev sets, keeping rows with null ids."""
    reviews = read_table(spark, data_dir, "reviews").where(has_log_hours())
    ratings = reviews.select(
        "review_no", USER.key, PRODUCT.key, log_hours().alias("log_hours")
    )
    return split_by_hash(ratings, "review_no")


def user_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save a contiguous integer index of training users, ordered by descending rating count.

    Matrix libraries require integer ids. Ties are broken by username.
    """
    index = build_index(_load_ratings_holdout(spark, data_dir).train, USER)
    return publish(index, f"{resolve_output_folder(spark, out_dir)}/user_index")


def product_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save a contiguous product index from training ratings that have both ids, most rated first."""
    index = build_index(
        _load_ratings_holdout(spark, data_dir).train.where(has_both_ids()), PRODUCT
    )
    return publish(index, f"{resolve_output_folder(spark, out_dir)}/product_index")


def indexed_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode ratings as user index, product index and log hours, dropping rows with ids unseen in training.

    Null usernames are filtered out first, so those reviews do not count towards the product index.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    holdout = _load_ratings_holdout(spark, data_dir).where(col(USER.key).isNotNull())
    indexes = run_concurrently(
        spark,
        lambda axis: publish(
            build_index(holdout.train, axis), f"{out_dir}/{axis.name}_index"
        ),
        AXES,
    )
    indexed = with_indexes(holdout.rows, *indexes)
    return indexed.select(
        "review_no", holdout.side, USER.number, PRODUCT.number, "log_hours"
    )


def extend_id_indexes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new ids from the feed to the saved indexes, so that existing models stay valid.

    If ``out_dir`` contains no indexes yet, they are first built from the reviews.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    reviews, feed = (
        read_table(spark, data_dir, name).where(has_hours())
        for name in ("reviews", "review_feed")
    )

    def update_index(axis: Axis) -> DataFrame:
        index_path = f"{out_dir}/{axis.name}_ids"
        if not list_versions(spark, index_path):
            publish(build_index(reviews, axis), index_path)
        existing = read_current(
            spark,
            index_path,
            f"{axis.key} string, n_ratings bigint, {axis.number} bigint",
        )
        extended = publish(
            extend_index(
                existing, feed.select("delivery_no", axis.key).distinct(), axis
            ),
            index_path,
        )
        return extended.select(lit(axis.name), axis.key, axis.number, "is_new")

    users, products = run_concurrently(spark, update_index, AXES)
    return users.union(products).toDF("axis", "id", "id_index", "is_new")


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dev reviews by cold-start status: scorable by a factor model, or with an unseen or missing id.

    A factor model is evaluated only on the 'scored' reviews, so this shows how much of the dev set its error
    metrics cover.
    """
    holdout = _load_ratings_holdout(spark, data_dir)

    def get_known_ids(axis: Axis) -> tuple[str, DataFrame]:
        ids = holdout.train.where(has_both_ids()).select(axis.key).distinct()
        return axis.key, materialize(ids.withColumn(f"known_{axis.name}", lit(True)))

    dev = lookup_join_all(
        holdout.dev, dict(run_concurrently(spark, get_known_ids, AXES)), "left"
    )
    status = (
        when(~has_both_ids(), "missing_id")
        .when(col("known_user") & col("known_product"), "scored")
        .when(col("known_product"), "new_user")
        .when(col("known_user"), "new_product")
        .otherwise("new_both")
    )
    stats = {
        name: (n, mean)
        for name, n, mean in dev.groupBy(status)
        .agg(count("*"), avg("log_hours"))
        .collect()
    }
    n_dev = sum(n for n, _ in stats.values())
    rows = []
    for name in COVERAGE_STATUSES:
        n, mean = stats.get(name, (0, None))
        rows.append((name, n, n / n_dev if n_dev else None, mean))
    return local_frame(
        spark,
        rows,
        "status string, n_reviews bigint, share double, mean_log_hours double",
    )


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sparsity and skew by bucketing users and products into power-of-two bands of rating count.

    Factors for ids in the lowest bands are estimated from very few ratings. ``n_pairs`` is less than ``n_ratings``
    when users rate the same product more than once.
    """
    pairs = pair_totals(read_ratings(spark, data_dir)).withColumnsRenamed(
        {axis.key: axis.name for axis in AXES}
    )
    by_id = unpivot_columns(
        pairs, ["n", "total"], [axis.name for axis in AXES], "axis"
    ).groupBy("axis", "value")
    by_id = by_id.agg(
        F.sum("n").alias("n"),
        count("*").alias("n_pairs"),
        F.sum("total").alias("total"),
    )
    return by_id.groupBy("axis", power_of_two_band("n").alias("band")).agg(
        count("*").alias("n_ids"),
        F.sum("n").alias("n_ratings"),
        F.sum("n_pairs").alias("n_pairs"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def rating_bias_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline of the global mean plus user and product biases, and return its errors per iteration.

    A factor model must beat this baseline to justify its cost. ``round_no`` 0 uses only the global mean. Unlike a
    factor model, the baseline can score every dev rating.
    """
    holdout = split_by_hash(read_ratings(spark, data_dir), "review_no")
    model = fit_offsets(holdout.train)
    model.save(f"{resolve_output_folder(spark, out_dir)}/offsets")

    prediction = col("prediction")
    actual = col("log_hours")
    in_train = col("in_train")
    metrics = model.predict_by_sweep(
        holdout.rows.withColumn("in_train", holdout.in_train)
    ).groupBy("round_no")
    metrics = metrics.agg(
        mean_squared_error(prediction, when(in_train, actual)).alias("train_mse"),
        mean_squared_error(prediction, when(~in_train, actual)).alias("dev_mse"),
        *over_under_counts(prediction, when(~in_train, actual)),
    )
    rounds = local_frame(
        spark, [(round_no,) for round_no in range(model.n_sweeps + 1)], "round_no int"
    )
    return rounds.join(metrics, "round_no", "left").fillna(0, ["n_over", "n_under"])


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-reviewed products for each product, ranked by number of shared users.

    These provide a model-free check on the factor model's nearest neighbours. ``overlap`` is the Jaccard similarity
    of the two products' user sets.
    """
    return top_co_reviewed(read_table(spark, data_dir, "reviews"), k=10)
