"""Build and solve the normal equations of non-negative alternating least squares (ALS).

With one side's factors fixed, an id's loss depends on a few sums over its ratings. Spark computes these with
partial aggregation before the shuffle; NumPy then solves the small systems in batches. ``sweeps`` iterates this step.

The loss is the sum over ratings of ``(value - u.v)^2 + penalty * (|u|^2 + |v|^2)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, expr, lit

from playgauge.functions.vectors import symmetric_from_upper, to_lists, to_matrix
from playgauge.operators.indexing import Axis


class FactorSettings(NamedTuple):
    """ALS hyperparameters: the rank, the L2 penalty per rating, and the number of iterations."""

    n_factors: int = 10
    penalty: float = 0.1
    n_sweeps: int = 10


# Initial value of every factor for a product that is missing from the saved model.
UNKNOWN_FACTOR = 0.5

SOLVED_COLUMNS = "n_ratings bigint, factors array<double>, squared_error double, own_penalty double, partner_penalty double"

# Exchanging all infeasible variables at once can cycle; after this many iterations, exchange one at a time.
_FULL_EXCHANGES = 12


def factors_or_default(factors: str, settings: FactorSettings) -> Column:
    """Cast the ``factors`` column to double precision, replacing nulls with the default initial vector."""
    default = array_repeat(lit(UNKNOWN_FACTOR), settings.n_factors)
    return coalesce(col(factors).cast("array<double>"), default)


def normal_equations(
    pairs: DataFrame, axis: Axis, settings: FactorSettings
) -> DataFrame:
    """Aggregate each id's sufficient statistics. ``pairs`` holds per-pair totals and the fixed side's ``factors``.

    Over an id's ratings, ``gram`` sums the pairwise products of the fixed factors (the Gram matrix's upper
    triangle), and ``pull`` sums each factor times the rating (the right-hand side).
    """
    factor_indices = range(settings.n_factors)
    gram_sql = ", ".join(
        f"sum(n * f{i} * f{j})" for i, j in zip(*np.triu_indices(settings.n_factors))
    )
    rhs_sql = ", ".join(f"sum(total * f{i})" for i in factor_indices)
    terms = pairs.selectExpr(
        axis.key,
        "n",
        "total",
        "squares",
        *[f"double(factors[{i}]) AS f{i}" for i in factor_indices],
    )
    agg_exprs = [
        "sum(n) AS n_ratings",
        "sum(squares) AS squares",
        f"array({gram_sql}) AS gram",
        f"array({rhs_sql}) AS pull",
    ]
    return terms.groupBy(axis.key).agg(*map(expr, agg_exprs))


def solve_factors(
    equations: DataFrame, axis: Axis, settings: FactorSettings
) -> DataFrame:
    """Return each id's ``n_ratings``, optimal non-negative ``factors``, and resulting loss components.

    The components are ``squared_error``, ``own_penalty`` and ``partner_penalty``. If ``equations`` also has
    ``anchor`` and ``anchor_weight`` columns, ``anchor_weight * |factors - anchor|^2`` is added to the objective.
    """
    key, penalty = axis.key, settings.penalty

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [batch[name].to_numpy() for name in ("n_ratings", "squares")]
            stats += [to_matrix(batch[name]) for name in ("gram", "pull")]
            has_anchor = "anchor" in batch.schema.names
            anchor_args = (
                (to_matrix(batch["anchor"]), batch["anchor_weight"].to_numpy())
                if has_anchor
                else ()
            )
            yield solve_equations(*stats, penalty, *anchor_args).add_column(
                0, key, batch[key]
            )

    return equations.mapInArrow(solve_batches, f"{key} string, {SOLVED_COLUMNS}")


def solve_factors_from_pairs(
    pairs: DataFrame, axis: Axis, settings: FactorSettings
) -> DataFrame:
    """Run ``solve_factors`` for every id of ``axis`` in ``pairs``, holding the other side's factors fixed."""
    return solve_factors(normal_equations(pairs, axis, settings), axis, settings)


def solve_equations(
    n_ratings: np.ndarray,
    sum_squares: np.ndarray,
    upper_gram: np.ndarray,
    rhs: np.ndarray,
    penalty: float,
    anchor: np.ndarray | None = None,
    anchor_weight: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Compute ``SOLVED_COLUMNS`` for each id from the statistics described in ``normal_equations``."""
    gram = symmetric_from_upper(upper_gram)
    ridge = penalty * n_ratings
    diagonal, target = ridge, rhs
    if anchor is not None:
        diagonal = ridge + anchor_weight
        target = rhs + anchor_weight[:, None] * anchor
    factors = solve_non_negative(
        gram + diagonal[:, None, None] * np.eye(rhs.shape[1]), target
    )
    explained = (factors * (2 * rhs - np.einsum("nij,nj->ni", gram, factors))).sum(
        axis=1
    )
    return pa.record_batch(
        {
            "n_ratings": n_ratings,
            "factors": to_lists(factors),
            "squared_error": sum_squares - explained,
            "own_penalty": ridge * (factors**2).sum(axis=1),
            "partner_penalty": penalty * np.trace(gram, axis1=1, axis2=2),
        }
    )


def solve_non_negative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each positive definite matrix A and vector b, find the x >= 0 that minimises ``x.A.x / 2 - b.x``.

    Uses block principal pivoting (Judice and Pires, 1994): choose a set of free variables, solve for them, and
    exchange the infeasible ones, which are either negative or fixed at zero with a negative gradient.
    """
    n_vars = targets.shape[1]
    solutions = np.zeros_like(targets)
    free_mask = targets > 0
    tolerance = 1e-11 * np.abs(targets).max(axis=1, keepdims=True)
    unsolved = np.arange(len(targets))
    for iteration in range(_FULL_EXCHANGES + 2**n_vars):
        a = matrices[unsolved]
        b = targets[unsolved]
        is_free = free_mask[unsolved]
        reduced = np.where(is_free[:, :, None] & is_free[:, None, :], a, np.eye(n_vars))
        x = np.linalg.solve(reduced, np.where(is_free, b, 0.0)[:, :, None])[:, :, 0]
        solutions[unsolved] = x
        gradient = np.einsum("nij,nj->ni", a, x) - b
        infeasible = (
            np.where(is_free, x * np.einsum("nii->ni", a), gradient)
            < -tolerance[unsolved]
        )
        if iteration >= _FULL_EXCHANGES:
            infeasible &= np.cumsum(infeasible, axis=1) == 1
        free_mask[unsolved] ^= infeasible
        unsolved = unsolved[infeasible.any(axis=1)]
        if not len(unsolved):
            return np.maximum(solutions, 0.0)
    raise ArithmeticError(
        f"{len(unsolved)} systems of non-negative least squares did not settle."
    )
