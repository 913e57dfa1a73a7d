"""Classify whether a review has above-median hours, and evaluate generalization across year cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.functions.fields import LAST_OLD_YEAR
from playgauge.jobs.ingestion import ingest_for_training
from playgauge.models.linear import save_models
from playgauge.models.logistic import (
    Classifier,
    ClassifierScores,
    evaluate_classifiers,
    fit_classifier,
    majority_guess,
)
from playgauge.operators.features import read_features
from playgauge.operators.splits import (
    Experiment,
    cohort_experiments,
    drop_then_split,
    label_by_median,
)
from playgauge.session import run_concurrently, timed
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import publish_report
from playgauge.sources.scratch import materialize, resolve_output_folder
from playgauge.sources.tables import read_table

REPORT_SCHEMA = (
    "experiment string, n_fit bigint, n_test bigint, accuracy double, n_over bigint, n_under bigint, "
    "threshold double, train_seconds double"
)


def train_classifiers(
    features: DataFrame,
    out_dir: str,
    key: str = "line_no",
    last_old_year: int = LAST_OLD_YEAR,
) -> DataFrame:
    """Run the four experiments, publishing the main classifier to ``model`` and the metrics to ``report``.

    The main split's training median is also the label threshold for the cohorts. The three logistic models
    are fitted concurrently.
    """
    spark = features.sparkSession
    holdout, threshold = label_by_median(drop_then_split(features, key))
    experiments = [
        Experiment("logistic", holdout.in_train, ~holdout.in_train),
        *cohort_experiments(last_old_year),
    ]

    def train(experiment: Experiment) -> tuple[Classifier, float]:
        return timed(
            lambda: fit_classifier(
                holdout.rows.where(experiment.fit), experiment.name, threshold
            )
        )

    label_counts, baseline_seconds = timed(
        holdout.train.selectExpr("count(*)", "count_if(label = 1)").first
    )
    classifiers, durations = zip(*run_concurrently(spark, train, experiments))
    save_models(spark, classifiers[0].as_saved(), f"{out_dir}/model")

    def build_report_row(
        name: str, n_fit: int, metrics: ClassifierScores, train_seconds: float
    ) -> tuple:
        return (
            name,
            n_fit,
            metrics.n_test,
            metrics.accuracy,
            metrics.n_over,
            metrics.n_under,
            threshold,
            train_seconds,
        )

    scores = evaluate_classifiers(holdout.rows, experiments, classifiers)
    dev = scores[0]
    baseline_metrics = (
        majority_guess(*label_counts, dev.n_test, dev.n_high)[1]
        if dev.n_test
        else ClassifierScores()
    )
    report_rows = [
        build_report_row(
            "majority", label_counts[0], baseline_metrics, baseline_seconds
        )
    ]
    for classifier, metrics, train_seconds in zip(classifiers, scores, durations):
        report_rows.append(
            build_report_row(
                classifier.model.model_name, classifier.n_fit, metrics, train_seconds
            )
        )
    return publish_report(
        local_frame(spark, report_rows, REPORT_SCHEMA), f"{out_dir}/report"
    )


def run_classification(
    lines: DataFrame,
    out_dir: str,
    strict: bool = False,
    last_old_year: int = LAST_OLD_YEAR,
) -> DataFrame:
    """Decode a lines table and train the classifiers on it. If ``strict``, fail on any malformed line."""
    records = ingest_for_training(lines, f"{out_dir}/decoded", strict).records
    return train_classifiers(records, out_dir, last_old_year=last_old_year)


def classification_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the high-hours classifier from the raw dump, with a baseline and two cohort experiments.

    ``n_over`` counts false positives and ``n_under`` false negatives. The cohort experiments show whether a model
    trained on one period generalizes to another. Metrics are null if an experiment has an empty test set or only
    one class in its training set.
    """
    report = run_classification(
        read_table(spark, data_dir, "review_lines"),
        resolve_output_folder(spark, out_dir),
    )
    return report.drop("threshold", "train_seconds")


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the classifier from the decoded review table, with its baseline and both cohort experiments."""
    features = materialize(read_features(spark, data_dir).drop("log_hours"))
    return train_classifiers(
        features, resolve_output_folder(spark, out_dir), "review_no"
    ).drop("train_seconds")
