"""Decode the dump once, run all three training jobs and combine their metrics in one report."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playgauge.functions.buckets import SAMPLE_PERCENT
from playgauge.jobs import classification, estimation, recommendation
from playgauge.jobs.ingestion import DecodedDump, ingest_for_training
from playgauge.operators.splits import sample_by_hash
from playgauge.session import run_concurrently
from playgauge.sources.outputs import (
    publish_report,
    read_current,
    read_report,
    list_versions,
)
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    "job",
    "experiment",
    "n_fit",
    "n_test",
    "mse",
    "accuracy",
    "n_over",
    "n_under",
    "train_seconds",
]


def run_all(
    spark: SparkSession,
    read_dump: Callable[[], DataFrame],
    out_dir: str,
    strict: bool = False,
    sample_percent: int = SAMPLE_PERCENT,
) -> DataFrame:
    """Decode the dump, train the models and publish reports under ``out_dir``, skipping completed steps.

    ``read_dump`` returns the lines table and is only called if no decoded output exists. Each job publishes its
    report last, so the report serves as its completion marker. Use a new ``out_dir`` for a new dump.
    """
    decoded_dir = f"{out_dir}/decoded"
    if list_versions(spark, decoded_dir):
        dump = DecodedDump(read_current(spark, decoded_dir))
    else:
        dump = ingest_for_training(read_dump(), decoded_dir, strict)
    if strict:
        dump.require_clean()

    def sample_and_train_recommender(records: DataFrame, job_dir: str) -> DataFrame:
        # The recommender only uses records whose hours are stored as numbers in the dump.
        sample = sample_by_hash(
            records.where(~col("hours_is_text")), "line_no", sample_percent
        )
        return recommendation.train_recommender(sample, job_dir)

    jobs = {
        "estimation": estimation.train_estimators,
        "classification": classification.train_classifiers,
        "recommendation": sample_and_train_recommender,
    }
    pending_jobs = [
        name for name in jobs if not list_versions(spark, f"{out_dir}/{name}/report")
    ]
    log.info("Jobs left to run: %s", pending_jobs)
    run_concurrently(
        spark, lambda name: jobs[name](dump.records, f"{out_dir}/{name}"), pending_jobs
    )
    return publish_report(_combined_report(spark, out_dir), f"{out_dir}/report")


def _combined_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union the job reports, with one row per job and experiment.

    ``mse`` is computed on hours for estimation and on log hours for recommendation.
    """

    def read_job_report(job: str, schema: str, **column_renames: str) -> DataFrame:
        report = read_report(spark, f"{out_dir}/{job}/report", schema)
        return report.withColumn("job", lit(job)).withColumnsRenamed(column_renames)

    factor_report = read_job_report(
        "recommendation",
        recommendation.REPORT_SCHEMA,
        n_train="n_fit",
        n_scored="n_test",
    )
    return (
        read_job_report("estimation", estimation.REPORT_SCHEMA, n_dev="n_test")
        .unionByName(
            read_job_report("classification", classification.REPORT_SCHEMA),
            allowMissingColumns=True,
        )
        .unionByName(
            factor_report.withColumn("experiment", lit("factors")),
            allowMissingColumns=True,
        )
        .select(REPORT_COLUMNS)
    )


def run_all_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save all three models from the raw dump and return their combined holdout metrics.

    The dump is decoded once for all jobs. After an interruption, rerun with the same ``out_dir`` to resume.
    """
    report = run_all(
        spark,
        lambda: read_table(spark, data_dir, "review_lines"),
        resolve_output_folder(spark, out_dir),
    )
    return report.drop("train_seconds")
