"""Score a raw dump with saved regression and classification models, without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs.ingestion import ingest_for_training
from playgauge.models.linear import predict_saved, predicted_label
from playgauge.sources.outputs import publish
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import read_table


def run_scoring(
    lines: DataFrame, out_dir: str, models: DataFrame, strict: bool = False
) -> DataFrame:
    """Decode ``lines``, score every record with every model, and publish the result as ``predictions``."""
    records = ingest_for_training(lines, f"{out_dir}/decoded", strict).records
    scored = predict_saved(records, models).select(
        "line_no", "model_name", "hours", "prediction", predicted_label()
    )
    return publish(scored, f"{out_dir}/predictions")


def score_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each record in the raw dump with every saved model, and return predictions alongside actual hours."""
    lines, models = (
        read_table(spark, data_dir, name) for name in ("review_lines", "saved_models")
    )
    return run_scoring(lines, resolve_output_folder(spark, out_dir), models)
