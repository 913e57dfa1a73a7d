"""The high-hours classifier: its baseline, coefficients, predictions and stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, count_if

from playgauge.models.linear import predict, save_models
from playgauge.models.logistic import (
    evaluate_classifiers,
    fit_classifier,
    fit_classifiers,
    majority_guess,
)
from playgauge.operators.features import read_features
from playgauge.operators.splits import (
    N_FOLDS,
    Experiment,
    Holdout,
    cohort_experiments,
    consecutive_folds,
    drop_then_split,
    label_by_median,
)
from playgauge.sources.local import local_frame
from playgauge.sources.scratch import materialize, resolve_output_folder


def _load_labelled_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[Holdout, float | None]:
    """Return the labelled holdout and threshold. Features are materialized so training does not reread the text."""
    features = materialize(read_features(spark, data_dir).drop("log_hours"))
    return label_by_median(drop_then_split(features, "review_no"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class baseline on the main split and across the year cohorts.

    A classifier must beat this accuracy to show that it has learned anything.
    """
    holdout, _ = label_by_median(
        drop_then_split(read_features(spark, data_dir), "review_no")
    )
    experiments = [
        Experiment("main", holdout.in_train, ~holdout.in_train),
        *cohort_experiments(),
    ]
    is_high = col("label") == 1
    counts = [
        array(
            *map(
                count_if,
                [
                    experiment.fit,
                    experiment.fit & is_high,
                    experiment.test,
                    experiment.test & is_high,
                ],
            )
        )
        for experiment in experiments
    ]
    rows = []
    for experiment, (n_fit, n_fit_high, n_test, n_test_high) in zip(
        experiments, holdout.rows.agg(*counts).first()
    ):
        label, metrics = majority_guess(n_fit, n_fit_high, n_test, n_test_high)
        rows.append(
            (
                experiment.name,
                n_fit,
                n_test,
                label,
                metrics.n_over,
                metrics.n_under,
                metrics.accuracy,
            )
        )
    return local_frame(
        spark,
        rows,
        "experiment string, n_fit bigint, n_test bigint, predicted_label int, "
        "n_over bigint, n_under bigint, accuracy double",
    )


def logistic_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the classifier. Return its scaled-feature coefficients, or no rows if train lacks either class."""
    holdout, threshold = _load_labelled_holdout(spark, data_dir)
    classifier = fit_classifier(holdout.train, "logistic", threshold)
    save_models(
        spark,
        classifier.as_saved(),
        f"{resolve_output_folder(spark, out_dir)}/logistic_model",
    )
    return local_frame(
        spark,
        classifier.model.terms() if classifier.fitted else [],
        "term string, weight double",
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dev review's label, probability of high hours and predicted label."""
    holdout, threshold = _load_labelled_holdout(spark, data_dir)
    classifier = fit_classifier(holdout.train, "logistic", threshold)
    scored = predict(holdout.dev, classifier.as_saved())
    return scored.selectExpr(
        "review_no",
        "label",
        "prediction AS probability",
        "int(prediction > 0.5) AS prediction",
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the classifier on five consecutive training folds, returning log loss and accuracy per fold.

    Differences between folds suggest distribution drift over the row order of the source data.
    """
    holdout, threshold = _load_labelled_holdout(spark, data_dir)
    train = holdout.train.withColumn(
        "fold", consecutive_folds(holdout.train, "review_no").number
    )
    experiments = [
        Experiment(f"fold_{i}", col("fold") != i, col("fold") == i)
        for i in range(N_FOLDS)
    ]
    results = evaluate_classifiers(
        train, experiments, fit_classifiers(train, experiments, threshold)
    )
    rows = [
        (fold, metrics.n_test, metrics.n_high, metrics.log_loss, metrics.accuracy)
        for fold, metrics in enumerate(results)
    ]
    return local_frame(
        spark,
        rows,
        "fold int, n_test bigint, n_high bigint, log_loss double, accuracy double",
    )


def logistic_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a classifier trained on all earlier years.

    This simulates retraining the model at the start of every year. A year is omitted if the preceding
    years contain only one class.
    """
    holdout, threshold = _load_labelled_holdout(spark, data_dir)
    year = col("year")
    # A valid date has a four-digit year, which bounds the size of the collected list.
    years = sorted(holdout.rows.agg(collect_set(year)).first()[0])[1:]
    experiments = [
        Experiment(f"before_{test_year}", year < test_year, year == test_year)
        for test_year in years
    ]
    classifiers = fit_classifiers(holdout.rows, experiments, threshold)
    rows = [
        (
            test_year,
            classifier.n_fit,
            metrics.n_test,
            metrics.log_loss,
            metrics.accuracy,
            metrics.n_over,
            metrics.n_under,
        )
        for test_year, classifier, metrics in zip(
            years,
            classifiers,
            evaluate_classifiers(holdout.rows, experiments, classifiers),
        )
        if classifier.fitted
    ]
    return local_frame(
        spark,
        rows,
        "test_year int, n_fit bigint, n_test bigint, log_loss double, accuracy double, n_over bigint, n_under bigint",
    )
