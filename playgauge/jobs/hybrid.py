"""Predict log hours with the factor model, falling back to the feature regression for unseen users or products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from playgauge.functions.fields import has_both_ids, has_log_hours
from playgauge.functions.metrics import regression_metrics
from playgauge.models.factors import FactorModel, fit_factors, load_factor_model
from playgauge.models.linear import load_models, predict_saved, save_models
from playgauge.models.regression import fit_variants, build_variant_models
from playgauge.operators.features import build_feature_table
from playgauge.operators.splits import split_by_hash
from playgauge.session import run_concurrently
from playgauge.sources.outputs import publish, publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table


def predict_hybrid(
    features: DataFrame, regression_model: DataFrame, factor_model: FactorModel
) -> DataFrame:
    """Add ``source``, ``regression_prediction`` and ``prediction`` (in log hours) to a feature table with both ids."""
    score = col("score").alias("regression_prediction")
    regression_predictions = predict_saved(features, regression_model).select(
        *features.columns, score
    )
    return factor_model.predict(regression_predictions).select(
        *features.columns,
        when(col("prediction").isNull(), "regression")
        .otherwise("factors")
        .alias("source"),
        "regression_prediction",
        coalesce("prediction", "regression_prediction").alias("prediction"),
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Compute error metrics for 'factors' and 'regression' on rows both can score, and for 'combined' on all rows."""
    scored_by_both = col("source") == "factors"
    actual = col("log_hours")
    predictions_by_model = {
        "factors": when(scored_by_both, col("prediction")),
        "regression": when(scored_by_both, col("regression_prediction")),
        "combined": col("prediction"),
    }
    metric_structs = [
        struct(
            lit(name).alias("model"),
            count(predicted).alias("n_test"),
            *regression_metrics(predicted, actual),
        )
        for name, predicted in predictions_by_model.items()
    ]
    return predictions.agg(array(*metric_structs).alias("lines")).select(
        inline("lines")
    )


def hybrid_hours_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save both models, then predict log hours for every dev review with the regression as a fallback.

    The factor model cannot score cold-start users or products, so its error alone is not representative.
    Predictions come from the saved models, and ``report`` compares the two on the same rows.
    """
    out_dir, reviews = resolve_output_folder(spark, out_dir), read_table(
        spark, data_dir, "reviews"
    ).where(has_log_hours())
    holdout = split_by_hash(
        materialize(
            build_feature_table(reviews, "review_no", "username", "product_id")
        ),
        "review_no",
    )
    training_tasks = [
        lambda: save_models(
            spark,
            build_variant_models(fit_variants(holdout.train, ["log"])),
            f"{out_dir}/regression",
        ),
        lambda: fit_factors(holdout.train.where(has_both_ids())).save(
            f"{out_dir}/factors"
        ),
    ]
    run_concurrently(spark, lambda task: task(), training_tasks)

    models = load_models(spark, f"{out_dir}/regression"), load_factor_model(
        spark, f"{out_dir}/factors"
    )
    columns = [
        "review_no",
        "log_hours",
        "source",
        "regression_prediction",
        "prediction",
    ]
    predictions = publish(
        predict_hybrid(holdout.dev, *models).select(columns), f"{out_dir}/predictions"
    )
    publish_report(compare_models(predictions), f"{out_dir}/report")
    return predictions
