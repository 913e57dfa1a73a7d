"""Baseline rating model: the global mean plus a user offset and a product offset (bias terms)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    lit,
    sequence,
    zeroifnull,
)

from playgauge.operators.indexing import PRODUCT, USER
from playgauge.operators.joins import lookup_join_all
from playgauge.operators.rating_matrix import rating_matrix
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish_tables
from playgauge.sources.scratch import materialize

N_SWEEPS = 10
# Regularization: each offset is averaged as if the id had this many extra ratings with zero residual.
SHRINKAGE = 5


@dataclass(frozen=True)
class OffsetModel:
    """The training mean and an ``offsets`` array per user and product: an initial 0, then one value per sweep."""

    mean: float | None
    users: DataFrame
    products: DataFrame
    n_sweeps: int

    def predict_by_sweep(self, pairs: DataFrame) -> DataFrame:
        """Return a ``prediction`` per input row and ``round_no``, starting at 0. Unknown ids get a zero offset."""
        offset_tables = {
            USER.key: self.users.withColumnRenamed("offsets", "_user"),
            PRODUCT.key: self.products.withColumnRenamed("offsets", "_product"),
        }
        round_no = explode(sequence(lit(0), lit(self.n_sweeps)))
        pairs_by_sweep = lookup_join_all(pairs, offset_tables, "left").withColumn(
            "round_no", round_no
        )
        user_offset, product_offset = (
            zeroifnull(get(column, "round_no")) for column in ("_user", "_product")
        )
        return pairs_by_sweep.withColumn(
            "prediction", lit(self.mean) + user_offset + product_offset
        ).drop("_user", "_product")

    def save(self, root: str) -> None:
        """Publish the mean and the final offsets as one version."""
        final_offset = get("offsets", self.n_sweeps).alias("offset")
        tables = {
            "mean": local_frame(self.users.sparkSession, [(self.mean,)], "mean double"),
            "user_offsets": self.users.select(USER.key, final_offset),
            "product_offsets": self.products.select(PRODUCT.key, final_offset),
        }
        publish_tables(tables, root)


def fit_offsets(ratings: DataFrame, n_sweeps: int = N_SWEEPS) -> OffsetModel:
    """Fit the model by setting product offsets, then user offsets, to their regularized mean residual in each sweep.

    User offsets can be derived from product offsets, so each sweep materializes only the much smaller product table.
    The full user offset history is computed in a single pass at the end.
    """
    with rating_matrix(ratings) as matrix:

        def solve_offset(fixed_offset: Column) -> Column:
            residual_sum = F.sum(
                col("total") - col("n") * (lit(matrix.mean) + fixed_offset)
            )
            return residual_sum / (F.sum("n") + SHRINKAGE)

        offset = solve_offset(col("offset")).alias("offset")
        pairs, sweep_offsets = matrix.pairs.withColumn("offset", lit(0.0)), []
        for _ in range(n_sweeps):
            sweep_offsets.append(materialize(pairs.groupBy(PRODUCT.key).agg(offset)))
            pairs = matrix.with_users(
                matrix.with_products(sweep_offsets[-1]).groupBy(USER.key).agg(offset)
            )

        products = materialize(_product_offset_history(sweep_offsets))
        user_history = array(
            lit(0.0), *[solve_offset(col("offsets")[i + 1]) for i in range(n_sweeps)]
        )
        users = materialize(
            matrix.with_products(products)
            .groupBy(USER.key)
            .agg(user_history.alias("offsets"))
        )
    return OffsetModel(matrix.mean, users, products, n_sweeps)


def _product_offset_history(sweep_offsets: Sequence[DataFrame]) -> DataFrame:
    all_sweeps = reduce(
        DataFrame.union,
        [df.withColumn("sweep", lit(i)) for i, df in enumerate(sweep_offsets)],
    )
    offsets = [
        expr(f"max(offset) FILTER (WHERE sweep = {i})")
        for i in range(len(sweep_offsets))
    ]
    return all_sweeps.groupBy(PRODUCT.key).agg(
        array(lit(0.0), *offsets).alias("offsets")
    )
