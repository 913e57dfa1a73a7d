"""Queries for the feature table, feature statistics and feature scaling."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from playgauge.functions.fields import FEATURES, LAST_OLD_YEAR, has_hours
from playgauge.models.scaling import (
    fit_min_max,
    fit_standard,
    profile_features,
    save_scalers,
    scaled_columns,
)
from playgauge.operators.features import unpivot_columns, read_features
from playgauge.operators.ordering import with_running_totals
from playgauge.operators.splits import drop_then_split, split_then_drop
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish
from playgauge.sources.scratch import materialize, resolve_output_folder


def review_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the features, year and targets of every review, partitioned by year and without the text.

    No values are imputed and no rows are dropped. The table is much smaller than the raw reviews, which makes
    repeated experiments cheaper.
    """
    return publish(
        read_features(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/features",
        partition_by=["year"],
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature training statistics for imputation and scaling; reveals all-null and constant features."""
    return profile_features(
        split_then_drop(read_features(spark, data_dir), "review_no").train
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features, hours and log hours, over rows with both values.

    Collinear features make a linear model's weights hard to interpret. The correlation is null where either
    variable is constant.
    """
    pairs = list(combinations((*FEATURES, "hours", "log_hours"), 2))
    pair_structs = ", ".join(
        f"struct({i} AS pair, {a} AS a, {b} AS b)" for i, (a, b) in enumerate(pairs)
    )
    stacked = (
        read_features(spark, data_dir)
        .selectExpr(f"inline(array({pair_structs}))")
        .dropna()
    )
    both_vary = (F.max("a") > F.min("a")) & (F.max("b") > F.min("b"))
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    stats = stacked.groupBy("pair").agg(
        count("*").alias("n_rows"), when(both_vary, correlation).alias("correlation")
    )
    pair_names = local_frame(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "pair int, variable_a string, variable_b string",
    )
    return pair_names.join(stats, "pair", "left").fillna(0, ["n_rows"]).drop("pair")


def minmax_scaled_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and min-max scale the classifier's features using the training range, which dev values may exceed."""
    holdout = drop_then_split(_materialize_features(spark, data_dir), "review_no")
    scalers = fit_min_max(holdout.train)
    save_scalers(
        spark, scalers, f"{resolve_output_folder(spark, out_dir)}/min_max_scaler"
    )
    return holdout.rows.select("review_no", holdout.side, *scaled_columns(scalers))


def standardized_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardize the elastic net's features to zero mean and unit variance on the training set."""
    holdout = split_then_drop(_materialize_features(spark, data_dir), "review_no")
    scalers = fit_standard(holdout.train)
    save_scalers(
        spark, scalers, f"{resolve_output_folder(spark, out_dir)}/standard_scaler"
    )
    return holdout.rows.select("review_no", holdout.side, *scaled_columns(scalers))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features so that a scaler's fit and transform passes do not both read the review text."""
    return materialize(
        read_features(spark, data_dir).select("review_no", *FEATURES, "hours")
    )


def cohort_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each feature and in hours between the old and new review cohorts.

    ``max_gap`` is the exact two-sample Kolmogorov-Smirnov distance. Rows are counted per distinct value
    first, so only the distinct values are sorted.
    """
    variables = (*FEATURES, "hours")
    features = read_features(spark, data_dir).where(
        has_hours() & col("year").isNotNull()
    )
    unpivoted = unpivot_columns(
        features,
        [(col("year") <= LAST_OLD_YEAR).alias("is_old")],
        variables,
        "variable",
    )
    counts = unpivoted.where(col("value").isNotNull()).groupBy("variable", "value")
    counts = counts.agg(
        count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    )
    running_totals = with_running_totals(counts, ["variable"], "value", ["old", "new"])
    cdf_gap = F.abs(
        try_divide("old_so_far", "old_total") - try_divide("new_so_far", "new_total")
    )
    stats = running_totals.groupBy("variable").agg(
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        try_divide(F.sum(col("value") * col("old")), F.sum("old")).alias("mean_old"),
        try_divide(F.sum(col("value") * col("new")), F.sum("new")).alias("mean_new"),
        F.max(cdf_gap).alias("max_gap"),
    )
    variable_names = local_frame(
        spark, [(name,) for name in variables], "variable string"
    )
    return variable_names.join(stats, "variable", "left").fillna(0, ["n_old", "n_new"])
