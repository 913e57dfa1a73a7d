"""Linear models of the hours played: coefficients, predictions, tuning and diagnostics."""

from __future__ import annotations

import math
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from playgauge.functions.fields import FEATURES, has_hours, has_log_hours
from playgauge.functions.metrics import direction
from playgauge.models.linear import load_models, predict, predict_saved, save_models
from playgauge.models.regression import (
    PENALTIES,
    Penalty,
    elastic_net,
    fit_elastic_net_per_group,
    evaluate_regressions,
    fit_variants,
    fit_least_squares,
    search_elastic_net,
    build_variant_models,
)
from playgauge.operators.features import feature_columns, read_features
from playgauge.operators.moments import collect_cells, collect_cells_by
from playgauge.operators.splits import (
    Experiment,
    Holdout,
    cohort_experiments,
    split_then_drop,
)
from playgauge.session import run_concurrently
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

PER_PRODUCT_PENALTY = Penalty(alpha=1.0, l1_ratio=0.5)
# Per-product errors below this tolerance are floating-point noise and are reported as 0.
NEGLIGIBLE_ERROR = 1e-6


def _load_holdout(spark: SparkSession, data_dir: str, *extra_cols: str) -> Holdout:
    return split_then_drop(read_features(spark, data_dir, *extra_cols), "review_no")


def least_squares_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an ordinary least squares model of hours, and return its coefficients and imputation values.

    Weights are in hours per unit of the unscaled feature. A constant or all-null feature has weight 0.
    """
    stats = collect_cells(
        _load_holdout(spark, data_dir).train.withColumn("response", F.col("hours"))
    )
    model = fit_least_squares(stats.pooled()).as_model("baseline")
    save_models(
        spark, [model], f"{resolve_output_folder(spark, out_dir)}/least_squares_model"
    )
    rows = [
        (*term, fill_value)
        for term, fill_value in zip(model.terms(), [None, *stats.feature_means()])
    ]
    return local_frame(spark, rows, "term string, weight double, fill_value double")


def _with_error_direction(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "direction", direction(F.col("prediction"), F.col("hours"))
    )


def _dev_predictions(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    holdout = _load_holdout(spark, data_dir)
    return _with_error_direction(
        predict(
            holdout.dev, build_variant_models(fit_variants(holdout.train, [variant]))
        )
    )


def baseline_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours for each dev review with the baseline linear regression."""
    return _dev_predictions(spark, data_dir, "baseline").select(
        "review_no", "hours", "prediction", "direction"
    )


def trimmed_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours for each dev review with a regression fitted without the top 10% of training rows by hours."""
    return _dev_predictions(spark, data_dir, "trimmed").select(
        "review_no", "hours", "prediction", "direction"
    )


def log_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours for each dev review with a regression on log hours.

    The log transform keeps the long tail from dominating the weights. ``prediction`` is converted back to hours
    without bias correction, so it tends to underestimate.
    """
    scored = _dev_predictions(spark, data_dir, "log")
    return scored.select(
        "review_no",
        "hours",
        F.col("score").alias("log_prediction"),
        "prediction",
        "direction",
    )


def reload_and_score_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the log-hours regression on all reviews, save it, and score each feed delivery with the reloaded model."""
    out_dir = resolve_output_folder(spark, out_dir)
    stats = collect_cells(
        read_features(spark, data_dir).withColumn("response", F.col("log_hours"))
    )
    save_models(
        spark,
        [fit_least_squares(stats.pooled()).as_model("log", "log_hours")],
        f"{out_dir}/log_model",
    )

    deliveries = (
        read_table(spark, data_dir, "review_feed")
        .select("delivery_no", *feature_columns())
        .distinct()
    )
    scored = predict_saved(deliveries, load_models(spark, f"{out_dir}/log_model"))
    predictions = scored.selectExpr(
        "delivery_no", "score AS log_prediction", "prediction AS predicted_hours"
    )
    return publish(predictions, f"{out_dir}/feed_predictions")


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate nine elastic net settings on five contiguous folds, returning per-fold MSE and flagging the best.

    ``mean_mse`` is a setting's average across folds. Ties are broken in favour of the weaker penalty.
    """
    search = search_elastic_net(_load_holdout(spark, data_dir).train, "review_no")
    rows = []
    for penalty, fold_errors in search.errors.items():
        mean_mse = fmean(
            [mse for mse in fold_errors if not math.isnan(mse)] or [math.nan]
        )
        for fold, (n_test, mse) in enumerate(zip(search.fold_sizes, fold_errors)):
            rows.append((*penalty, fold, n_test, mse, mean_mse, penalty == search.best))
    schema = "alpha double, l1_ratio double, fold int, n_test bigint, mse double, mean_mse double, is_best boolean"
    return local_frame(spark, rows, schema)


def elastic_net_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune, save and reload the elastic net, then predict hours for each dev review."""
    holdout = _load_holdout(spark, data_dir)
    model_path = f"{resolve_output_folder(spark, out_dir)}/elastic_net_model"
    save_models(
        spark,
        [search_elastic_net(holdout.train, "review_no").fit.as_model("elastic_net")],
        model_path,
    )
    scored = _with_error_direction(
        predict_saved(holdout.dev, load_models(spark, model_path))
    )
    return scored.select("review_no", "hours", "prediction", "direction")


def elastic_net_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardised elastic net coefficients for each of the nine penalty settings.

    The order in which weights reach exactly 0 as the penalty grows indicates feature importance.
    """
    moments = collect_cells(
        _load_holdout(spark, data_dir).train.withColumn("response", F.col("hours"))
    ).pooled()
    rows = [
        (*penalty, *term)
        for penalty in PENALTIES
        for term in elastic_net(moments, penalty).as_model("elastic_net").terms()
    ]
    return local_frame(
        spark, rows, "alpha double, l1_ratio double, term string, weight double"
    )


def regression_cohort_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three least-squares variants by training on one year cohort and testing on the other.

    Errors well above those on the standard holdout indicate concept drift. ``mse`` is computed on the hours scale
    for every variant.
    """
    reviews = materialize(
        read_features(spark, data_dir).where(has_hours()).drop("review_no")
    )

    def evaluate(experiment: Experiment) -> list[tuple]:
        fits = fit_variants(reviews.where(experiment.fit))
        n_fit = {variant: int(fit.train.count) for variant, fit in fits.items()}
        if not n_fit["baseline"]:
            return []
        return [
            (
                experiment.name,
                row.model_name,
                n_fit[row.model_name],
                row.n_test,
                row.mse,
                row.n_under,
                row.n_over,
            )
            for row in evaluate_regressions(
                reviews.where(experiment.test), build_variant_models(fits)
            ).collect()
        ]

    results = [
        row
        for result in run_concurrently(spark, evaluate, cohort_experiments())
        for row in result
    ]
    schema = "experiment string, variant string, n_fit bigint, n_test bigint, mse double, n_under bigint, n_over bigint"
    return local_frame(spark, results, schema)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the log-hours regression with all features, with each one left out in turn, and with none.

    The increase in error when a feature is ``dropped`` measures its importance. Errors are on the log-hours scale.
    """
    holdout = _load_holdout(spark, data_dir).where(has_log_hours())
    stats = collect_cells_by(
        holdout.rows.withColumns(
            {"side": holdout.side, "response": F.col("log_hours")}
        ),
        "side",
    )
    train, dev = stats["train"], stats["dev"]
    subsets = {
        "none": FEATURES,
        **{name: [col for col in FEATURES if col != name] for name in FEATURES},
        "all": [],
    }
    rows = []
    for dropped, features in subsets.items():
        fit = fit_least_squares(train.pooled(), features)
        rows.append(
            (
                dropped,
                float(fit.squared_error(train)),
                float(fit.squared_error(dev)),
                int(dev.pooled().count),
            )
        )
    return local_frame(
        spark, rows, "dropped string, train_mse double, dev_mse double, n_dev bigint"
    )


def per_product_elastic_net(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit one elastic net per product, save them as one table, and compare each with its product's mean on dev.

    A ``dev_mse`` below ``mean_dev_mse`` means that the features add predictive value beyond the product id.
    """
    holdout = _load_holdout(spark, data_dir, "product_id").where(
        F.col("product_id").isNotNull()
    )
    models = fit_elastic_net_per_group(holdout, "product_id", PER_PRODUCT_PENALTY)
    models = publish(models, f"{resolve_output_folder(spark, out_dir)}/product_models")
    mse_cols = [
        when(F.col(name) < NEGLIGIBLE_ERROR, 0.0).otherwise(F.col(name)).alias(name)
        for name in ("train_mse", "dev_mse", "mean_dev_mse")
    ]
    return models.select("product_id", "n_train", "n_dev", *mse_cols)
