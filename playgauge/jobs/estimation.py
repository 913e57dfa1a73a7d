"""Train four regression models that predict hours played from five review features."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.ingestion import ingest_for_training
from playgauge.models.linear import save_models
from playgauge.models.regression import (
    VARIANTS,
    LinearFit,
    Penalty,
    evaluate_regressions,
    fit_variants,
    search_elastic_net,
    build_variant_models,
)
from playgauge.operators.features import read_features
from playgauge.operators.splits import split_then_drop
from playgauge.session import run_concurrently, timed
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

REPORT_SCHEMA = (
    "experiment string, alpha double, l1_ratio double, n_fit bigint, n_dev bigint, mse double, "
    "n_under bigint, n_over bigint, is_lowest_mse boolean, train_seconds double"
)


class _TrainingResult(NamedTuple):
    name: str
    fit: LinearFit
    penalty: Penalty | None
    seconds: float


def train_estimators(
    features: DataFrame, out_dir: str, key: str = "line_no"
) -> DataFrame:
    """Fit and compare four regressions, publishing the elastic net to ``model`` and the metrics to ``report``."""
    spark = features.sparkSession
    holdout = split_then_drop(features, key)
    fit_tasks = [
        lambda: fit_variants(holdout.train),
        lambda: search_elastic_net(holdout.train, key),
    ]
    (fits, ols_seconds), (search, search_seconds) = run_concurrently(
        spark, timed, fit_tasks
    )
    # The three least-squares models are fitted in a single pass, so they report the same training time.
    results = [
        _TrainingResult(name, fits[name], None, ols_seconds) for name in VARIANTS
    ]
    results.append(
        _TrainingResult("elastic_net", search.fit, search.best, search_seconds)
    )
    models = build_variant_models({result.name: result.fit for result in results})
    save_models(
        spark,
        [model for model in models if model.model_name == "elastic_net"],
        f"{out_dir}/model",
    )

    scores = evaluate_regressions(holdout.dev, models).collect()
    metrics_by_model = {
        row.model_name: (row.n_test, row.mse, row.n_under, row.n_over) for row in scores
    }
    _, best_model_name = min(
        ((row.mse, row.model_name) for row in scores if row.mse is not None),
        default=(None, None),
    )
    report_rows = [
        (
            name,
            *(penalty or (None, None)),
            int(fit.train.count),
            *metrics_by_model.get(name, (0, None, 0, 0)),
            name == best_model_name if best_model_name else None,
            train_seconds,
        )
        for name, fit, penalty, train_seconds in results
    ]
    return publish_report(
        local_frame(spark, report_rows, REPORT_SCHEMA), f"{out_dir}/report"
    )


def run_estimation(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Decode a lines table and train the regressions on it. If ``strict``, fail on any malformed line."""
    return train_estimators(
        ingest_for_training(lines, f"{out_dir}/decoded", strict).records, out_dir
    )


def estimation_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train four regressions of hours from the raw dump, save the elastic net and return holdout metrics.

    Hours are long-tailed, so ordinary least squares is compared with three alternatives: outlier removal, a log
    transform and regularization. All are evaluated in hours on the same dev set. ``alpha`` and ``l1_ratio`` are
    the selected elastic net hyperparameters.
    """
    report = run_estimation(
        read_table(spark, data_dir, "review_lines"),
        resolve_output_folder(spark, out_dir),
    )
    return report.select(
        "experiment", "alpha", "l1_ratio", "n_dev", "mse", "n_under", "n_over"
    )


def estimation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the four regressions on the decoded review table, flag the lowest MSE and save the elastic net."""
    features = materialize(read_features(spark, data_dir).drop("year"))
    return train_estimators(
        features, resolve_output_folder(spark, out_dir), "review_no"
    ).drop("train_seconds")
