"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine review fields and their Spark SQL types.
REVIEW_FIELDS = {
    "username": "string",
    "hours": "double",
    "products": "int",
    "product_id": "string",
    "page_order": "int",
    "date": "string",
    "text": "string",
    "early_access": "boolean",
    "page": "int",
}
REVIEW_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in REVIEW_FIELDS.items()
)

SCHEMAS = {
    "reviews": f"review_no bigint, {REVIEW_COLUMNS}",
    "review_lines": "line_no bigint, file_name string, line string",
    "review_json": "line_no bigint, line string",
    "review_feed": f"delivery_no bigint, crawled_at timestamp, received_at timestamp, {REVIEW_COLUMNS}",
    "score_requests": "request_no bigint, requested_at timestamp, username string, product_id string",
    "saved_user_factors": "username string, factors array<float>",
    "saved_product_factors": "product_id string, factors array<float>",
    "saved_models": (
        "model_name string, target string, threshold double, intercept double, "
        "fills array<double>, centers array<double>, spreads array<double>, weights array<double>"
    ),
}

FILES_PER_BATCH = 2_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream, in order of arrival."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The large maxFileAge keeps old files from being skipped. The braces make the path a glob pattern,
    # which is the only way the file source accepts a single file as well as a folder.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
