"""Matrix factorisation model that predicts log hours as the dot product of non-negative user and product factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, var_pop, when

from playgauge.functions.buckets import SEED, uniform_draw
from playgauge.functions.metrics import mean_squared_error, regression_metrics
from playgauge.functions.vectors import dot
from playgauge.models.alternating import FactorSettings
from playgauge.models.sweeps import PAIRS_PER_BLOCK, factor_table, sweeper
from playgauge.operators.indexing import AXES, PRODUCT, USER, Axis, assign_indexes
from playgauge.operators.joins import lookup_join_all
from playgauge.operators.splits import Holdout
from playgauge.session import run_concurrently
from playgauge.sources.local import nested_literal
from playgauge.sources.outputs import current_version, publish_tables
from playgauge.sources.scratch import (
    freeing_shuffles,
    materialize,
    release_tables,
    scratch_scope,
)
from playgauge.sources.tables import read_table


@dataclass(frozen=True)
class FactorModel:
    """User and product ``factors`` tables, keyed by ``username`` and ``product_id`` respectively."""

    users: DataFrame
    products: DataFrame
    n_factors: int = FactorSettings().n_factors

    @classmethod
    def from_stacked(cls, stacked_df: DataFrame) -> FactorModel:
        """Rebuild a model from the output of ``stacked``."""
        axis_dfs = [
            stacked_df.where(col("axis") == axis.name).withColumnRenamed("id", axis.key)
            for axis in AXES
        ]
        return cls(*[df.drop("axis") for df in axis_dfs])

    @classmethod
    def from_solved(
        cls, users: DataFrame, products: DataFrame, n_factors: int
    ) -> FactorModel:
        """Build a model from solved user and product factors, casting them to single precision."""
        factors = col("factors").cast("array<float>")
        return cls(
            users.select(USER.key, "n_ratings", factors),
            products.select(PRODUCT.key, "n_ratings", factors),
            n_factors,
        )

    def table(self, axis: Axis) -> DataFrame:
        """Return the factor table for ``axis``."""
        return self.users if axis == USER else self.products

    def stacked(self) -> DataFrame:
        """Union the user and product tables into one, keyed by ``axis`` and ``id``."""
        users, products = (
            self.table(axis)
            .select(lit(axis.name).alias("axis"), "*")
            .withColumnRenamed(axis.key, "id")
            for axis in AXES
        )
        return users.unionByName(products)

    def predict(self, pairs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Add the predicted log hours to ``pairs`` as ``prediction``, which is null if either id is unknown.

        ``extra_cols`` lists additional columns to include from the factor tables.
        """
        lookup_tables = {}
        for axis in AXES:
            selected_cols = [
                name for name in self.table(axis).columns if name in extra_cols
            ]
            lookup_tables[axis.key] = self.table(axis).select(
                axis.key, col("factors").alias(f"_{axis.name}"), *selected_cols
            )
        prediction = dot("_user", "_product", self.n_factors)
        return (
            lookup_join_all(pairs, lookup_tables, "left")
            .withColumn("prediction", prediction)
            .drop("_user", "_product")
        )

    def save(self, root: str) -> FactorModel:
        """Publish a fitted model's factor and index tables as one version, and return the reloaded model."""

        def build_index(axis: Axis) -> tuple[str, DataFrame]:
            return f"{axis.name}_index", assign_indexes(
                self.table(axis).select(axis.key, "n_ratings"), axis
            )

        tables = {f"{axis.name}_factors": self.table(axis) for axis in AXES}
        published = publish_tables(
            tables | dict(run_concurrently(self.users.sparkSession, build_index, AXES)),
            root,
        )
        return FactorModel(
            published["user_factors"], published["product_factors"], self.n_factors
        )


class FactorScores(NamedTuple):
    """Evaluation metrics for a factor model. Dev metrics cover the ``n_scored`` ratings with a known user and product.

    ``mean_mse`` is the baseline MSE from always predicting the training mean on those same ratings.
    """

    n_train: int
    n_dev: int
    n_scored: int
    mse: float | None
    n_over: int
    n_under: int
    mean_mse: float | None
    train_mse: float | None


SCORES_SCHEMA = (
    "n_train bigint, n_dev bigint, n_scored bigint, mse double, "
    "n_over bigint, n_under bigint, mean_mse double, train_mse double"
)


def fit_factors(
    ratings: DataFrame, settings: FactorSettings = FactorSettings()
) -> FactorModel:
    """Fit a model to ``ratings``. Users are initialised from a username hash; each sweep solves products, then users."""
    return fit_factor_grid(ratings, [settings])[0]


def fit_factor_grid(
    ratings: DataFrame,
    grid: Sequence[FactorSettings],
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> list[FactorModel]:
    """Fit one model per ``grid`` entry, sharing each pass over the ratings. All entries need the same ``n_sweeps``."""
    (n_sweeps,) = {settings.n_sweeps for settings in grid}
    ranks = [settings.n_factors for settings in grid]
    random_values = array(*[uniform_draw("id", SEED + i) for i in range(max(ranks))])
    initial_factors = F.slice(
        random_values, 1, nested_literal(ranks, "array<int>")[col("model")]
    )
    with sweeper(ratings, grid, pairs_per_block) as solver:
        products = solver.address(USER).withColumn("factors", initial_factors)
        # With no ratings, a single sweep is enough to produce the two empty tables.
        steps = [solver.solve_products] + [solver.sweep] * (
            n_sweeps - 1 if solver.n_pairs else 0
        )
        # Materialize the product factors after each sweep, so only one sweep's shuffle files are on disk at a time.
        with freeing_shuffles(ratings.sparkSession):
            for step in steps:
                with scratch_scope(ratings.sparkSession) as retain:
                    previous, products = products, retain(materialize(step(products)))
                release_tables(previous)
            users = materialize(solver.solve_users(products))
    return [
        FactorModel.from_solved(
            factor_table(users, USER, model_no),
            factor_table(products, PRODUCT, model_no),
            rank,
        )
        for model_no, rank in enumerate(ranks)
    ]


def load_factor_model(spark: SparkSession, root: str) -> FactorModel:
    """Load the current version of a saved model."""
    version_dir = current_version(spark, root)
    users, products = (
        spark.read.parquet(f"{version_dir}/{axis.name}_factors") for axis in AXES
    )
    first_product = products.first()
    return FactorModel(
        users,
        products,
        len(first_product.factors) if first_product else FactorSettings().n_factors,
    )


def saved_factor_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load a model from the ``saved_user_factors`` and ``saved_product_factors`` tables."""
    return FactorModel(
        *[read_table(spark, data_dir, f"saved_{axis.name}_factors") for axis in AXES]
    )


def evaluate_factors(model: FactorModel, holdout: Holdout) -> FactorScores:
    """Compute the model's metrics on the train and dev splits in a single pass."""
    in_train = col("in_train")
    label = col("log_hours")
    prediction = col("prediction")
    scored_df = model.predict(holdout.rows.withColumn("in_train", holdout.in_train))
    train_label = when(in_train, label)
    dev_label = when(~in_train & prediction.isNotNull(), label)
    metrics_df = scored_df.agg(
        count_if(in_train),
        count_if(~in_train),
        count(dev_label),
        *regression_metrics(prediction, dev_label),
        var_pop(dev_label) + F.pow(avg(dev_label) - avg(train_label), 2),
        mean_squared_error(prediction, train_label),
    )
    return FactorScores(*metrics_df.first())
