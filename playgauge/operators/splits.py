"""Hold-out splits, folds, cohorts and labels.

A positional split needs only the key at which the dev set begins. Given that key, train and dev are
plain filters pushed down to the scan, with no sort or shuffle of the reviews.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from playgauge.functions.buckets import (
    SAMPLE_PERCENT,
    SEED,
    TRAIN_PERCENT,
    sample_bucket,
    split_bucket,
    uniform_draw,
)
from playgauge.functions.fields import LAST_OLD_YEAR, has_hours, high_hours_label
from playgauge.operators.quantiles import exact_quantile, values_at_ranks

N_FOLDS = 5
# Training hours above this quantile count as outliers.
OUTLIER_QUANTILE = 0.9


@dataclass(frozen=True)
class Holdout:
    """A dataset and the predicate that splits it into train and dev sets."""

    rows: DataFrame
    in_train: Column

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.where(self.in_train)

    @property
    def dev(self) -> DataFrame:
        """The rows held out for testing."""
        return self.rows.where(~self.in_train)

    @property
    def side(self) -> Column:
        """The ``side`` column identifying each row's split: 'train' or 'dev'."""
        return when(self.in_train, "train").otherwise("dev").alias("side")

    def where(self, condition: Column) -> Holdout:
        """Filter both sets by ``condition`` without changing the split boundary."""
        return replace(self, rows=self.rows.where(condition))


@dataclass(frozen=True)
class Experiment:
    """A named pair of predicates selecting a model's training and test rows."""

    name: str
    fit: Column
    test: Column


@dataclass(frozen=True)
class Folds:
    """Each row's 0-based fold index, and the number of rows in each fold."""

    number: Column
    sizes: list[int]


def split_by_position(
    rows: DataFrame, key: str, train_percent: int = TRAIN_PERCENT
) -> Holdout:
    """Assign the first ``train_percent`` of rows (rounded down) by unique ``key`` to train, and the rest to dev."""
    n, keys = values_at_ranks(rows, key, lambda n: [n * train_percent // 100])
    first_dev_key = keys.get(n * train_percent // 100)
    return Holdout(
        rows, lit(True) if first_dev_key is None else col(key) < first_dev_key
    )


def split_then_drop(
    rows: DataFrame, key: str, train_percent: int = TRAIN_PERCENT
) -> Holdout:
    """Split all rows by position, then drop those without hours. Used by the regression models."""
    return split_by_position(rows, key, train_percent).where(has_hours())


def drop_then_split(
    rows: DataFrame, key: str, train_percent: int = TRAIN_PERCENT
) -> Holdout:
    """Drop rows without hours, then split by position. Used by the classifier."""
    return split_by_position(rows.where(has_hours()), key, train_percent)


def split_by_hash(
    rows: DataFrame, key: str, train_percent: int = TRAIN_PERCENT
) -> Holdout:
    """Split by hash, so that a row's assignment depends only on its ``key``. Used by the rating models."""
    return Holdout(rows, split_bucket(key) < train_percent)


def sample_by_hash(
    rows: DataFrame, key: str, sample_percent: int = SAMPLE_PERCENT
) -> Holdout:
    """Sample and split by hash, so that assignments are stable across runs and as the table grows."""
    return split_by_hash(rows.where(sample_bucket(key) < sample_percent), key)


def assign_random_split(
    key: str, sample_percent: int = SAMPLE_PERCENT, seed: int = SEED
) -> Column:
    """Assign 'train' or 'dev' to the rows of a seeded random sample, and 'unused' to the rest."""
    fraction = sample_percent / 100
    draw = uniform_draw(key, seed)
    return (
        when(draw < fraction * TRAIN_PERCENT / 100, "train")
        .when(draw < fraction, "dev")
        .otherwise("unused")
    )


def sample_at_random(
    rows: DataFrame, key: str, sample_percent: int = SAMPLE_PERCENT, seed: int = SEED
) -> Holdout:
    """Sample without replacement and split into train and dev. A different ``seed`` gives a different sample."""
    split = assign_random_split(key, sample_percent, seed)
    return Holdout(rows.where(split != "unused"), split == "train")


def consecutive_folds(rows: DataFrame, key: str, n_folds: int = N_FOLDS) -> Folds:
    """Assign unshuffled folds in order of the unique ``key``. Any remainder is spread over the first folds."""

    def fold_start_ranks(n: int) -> list[int]:
        return [
            fold * (n // n_folds) + min(fold, n % n_folds) for fold in range(1, n_folds)
        ]

    n, boundaries = values_at_ranks(rows, key, fold_start_ranks)
    fold_index = sum(
        ((col(key) >= boundary).cast("int") for boundary in boundaries.values()), lit(0)
    )
    return Folds(
        fold_index, [n // n_folds + (fold < n % n_folds) for fold in range(n_folds)]
    )


def cohort_experiments(last_old_year: int = LAST_OLD_YEAR) -> list[Experiment]:
    """Return experiments that train on old reviews and test on new, and vice versa. Null years are excluded."""
    is_old = col("year") <= last_old_year
    is_new = col("year") > last_old_year
    return [
        Experiment("old_to_new", is_old, is_new),
        Experiment("new_to_old", is_new, is_old),
    ]


def label_by_median(holdout: Holdout) -> tuple[Holdout, float | None]:
    """Add ``label``, 1 for hours above the exact training median. Return the labelled holdout and the median."""
    threshold = exact_quantile(holdout.train, "hours", 0.5)
    return (
        replace(
            holdout, rows=holdout.rows.withColumn("label", high_hours_label(threshold))
        ),
        threshold,
    )


def outlier_threshold(train: DataFrame) -> float | None:
    """Return the hours threshold above which a training row is an outlier."""
    return exact_quantile(train, "hours", OUTLIER_QUANTILE)
