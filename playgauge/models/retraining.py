"""Warm-start retraining and incremental updates for an existing factor model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64, zeroifnull

from playgauge.models.alternating import (
    FactorSettings,
    solve_factors_from_pairs,
    factors_or_default,
    normal_equations,
    solve_factors,
)
from playgauge.models.factors import FactorModel
from playgauge.models.sweeps import factor_table, sweeper
from playgauge.operators.indexing import PRODUCT, USER, Axis
from playgauge.operators.joins import lookup_join
from playgauge.operators.rating_matrix import pair_totals
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish, read_current, list_versions
from playgauge.sources.scratch import materialize, scratch_scope

# During a refresh, an id's saved factors have the same weight as this many new ratings.
SAVED_FACTORS_WEIGHT = 5.0


def warm_start(
    ratings: DataFrame,
    start: DataFrame,
    root: str,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Retrain from the product factors ``start`` and return each sweep's ``loss`` and ``mse`` by ``round_no``.

    Each sweep solves for users, then products. The product factors are checkpointed under ``<root>/sweeps`` and
    are enough to resume an interrupted run. The final model is published to ``<root>/model``. Raises
    ValueError if ``root`` contains a run with different ratings, initial factors or settings.
    """
    spark = ratings.sparkSession
    sweeps_root = f"{root}/sweeps"
    model_root = f"{root}/model"
    _record_or_verify_checksums(f"{root}/inputs", ratings, start, settings)
    sweeps = [
        spark.read.parquet(version.path)
        for version in list_versions(spark, sweeps_root)
    ]
    with sweeper(ratings, [settings]) as solver:
        if solver.n_pairs:
            addresses = materialize(solver.address(PRODUCT))

            def get_input_factors(sweep: int) -> DataFrame:
                previous_factors = (sweeps[sweep - 1] if sweep else start).select(
                    col(PRODUCT.key).alias("id"), "factors"
                )
                joined = lookup_join(addresses, previous_factors, "id", "left")
                return joined.withColumn(
                    "factors", factors_or_default("factors", settings)
                )

            for sweep in range(len(sweeps), settings.n_sweeps):
                with scratch_scope(spark):
                    sweeps.append(
                        publish(
                            factor_table(
                                solver.sweep(get_input_factors(sweep)), PRODUCT
                            ),
                            sweeps_root,
                        )
                    )
            users = materialize(
                factor_table(
                    solver.solve_users(get_input_factors(len(sweeps) - 1)), USER
                )
            )
            FactorModel.from_solved(users, sweeps[-1], settings.n_factors).save(
                model_root
            )
    return _compute_sweep_losses(spark, sweeps)


def _record_or_verify_checksums(
    root: str, ratings: DataFrame, start: DataFrame, settings: FactorSettings
) -> None:
    """Record input checksums for a new run, or verify that they match when resuming."""

    def compute_checksum(df: DataFrame, *columns: str) -> str:
        return str(
            tuple(
                df.agg(
                    count("*"), F.sum(xxhash64(*columns).cast("decimal(38, 0)"))
                ).first()
            )
        )

    spark = ratings.sparkSession
    schema = "ratings string, start string, settings string"
    ratings_checksum = compute_checksum(ratings, USER.key, PRODUCT.key, "log_hours")
    checksums = (
        ratings_checksum,
        compute_checksum(start, PRODUCT.key, "factors"),
        str(settings),
    )
    if not list_versions(spark, root):
        publish(local_frame(spark, [checksums], schema), root)
        return
    recorded = read_current(spark, root, schema).first().asDict()
    if changed := [
        name for name, value in zip(recorded, checksums) if recorded[name] != value
    ]:
        raise ValueError(
            f"{root} belongs to a run with other {' and '.join(changed)}. Use a new output folder."
        )


def _compute_sweep_losses(
    spark: SparkSession, sweeps: Sequence[DataFrame]
) -> DataFrame:
    """Compute loss and MSE per sweep. Products are solved last, so their stored loss terms sum to the total."""
    loss = (col("squared_error") + col("own_penalty") + col("partner_penalty")).alias(
        "loss"
    )
    loss_terms = local_frame(
        spark, [], "round_no int, loss double, squared_error double, n_ratings bigint"
    )
    for round_no, products in enumerate(sweeps, start=1):
        loss_terms = loss_terms.union(
            products.select(lit(round_no), loss, "squared_error", "n_ratings")
        )
    mse = F.sum("squared_error") / F.sum("n_ratings")
    return loss_terms.groupBy("round_no").agg(
        F.sum("loss").alias("loss"), mse.alias("mse")
    )


def fold_in_users(
    ratings: DataFrame, model: FactorModel, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Compute ``n_ratings``, ``factors`` and ``loss`` for new users from their ratings of known products."""
    pairs = materialize(
        pair_totals(
            lookup_join(ratings, model.users.select(USER.key), USER.key, "anti")
        )
    )
    solved = solve_factors_from_pairs(
        lookup_join(pairs, model.products.select(PRODUCT.key, "factors"), PRODUCT.key),
        USER,
        settings,
    )
    loss = col("squared_error") + col("own_penalty")
    return solved.select(
        USER.key, "n_ratings", col("factors").cast("array<float>"), loss.alias("loss")
    )


def refresh_factors(
    ratings: DataFrame, model: FactorModel, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Run one sweep over ``ratings`` and return updated rows for only the users and products in that batch.

    Both tables of ``model`` must have ``n_ratings``, the cumulative rating count, and ``weight``, the confidence
    in the factors. The weight regularizes each id toward its current factors, so one review has little effect on
    an established product but a large effect on a new one. Cost scales with the batch, not the full history.
    """
    pairs = materialize(pair_totals(ratings))

    def get_current_state(axis: Axis) -> DataFrame:
        affected = (
            pairs.select(axis.key).distinct().join(model.table(axis), axis.key, "left")
        )
        return affected.select(
            axis.key,
            factors_or_default("factors", settings).alias("anchor"),
            zeroifnull("weight").alias("anchor_weight"),
            zeroifnull("n_ratings").alias("n_earlier"),
        )

    def update_factors(
        axis: Axis, state: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        equations = normal_equations(
            lookup_join(pairs, fixed_factors, fixed_factors.columns[0]), axis, settings
        )
        solved = solve_factors(equations.join(state, axis.key), axis, settings).join(
            state, axis.key
        )
        return materialize(
            solved.select(
                axis.key,
                col("factors").cast("array<float>"),
                (col("n_earlier") + col("n_ratings")).alias("n_ratings"),
                (col("anchor_weight") + col("n_ratings")).alias("weight"),
            )
        )

    old_users = materialize(get_current_state(USER))
    old_products = materialize(get_current_state(PRODUCT))
    users = update_factors(
        USER,
        old_users,
        old_products.select(PRODUCT.key, col("anchor").alias("factors")),
    )
    return FactorModel(
        users,
        update_factors(PRODUCT, old_products, users.select(USER.key, "factors")),
        settings.n_factors,
    )
