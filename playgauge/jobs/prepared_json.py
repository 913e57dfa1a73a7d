"""Validate and load a dump that has already been converted to JSON Lines.

``lines`` has the columns ``line_no`` and ``line``, and comes from the ``review_json`` table or from ``read_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, inline, when

from playgauge.functions.fields import has_log_hours, log_hours
from playgauge.sources import json_lines
from playgauge.sources.outputs import publish, publish_report
from playgauge.sources.scratch import resolve_output_folder
from playgauge.sources.tables import REVIEW_FIELDS, read_table


def check_schema(lines: DataFrame) -> DataFrame:
    """For each schema field, count the JSON values that match its type, are missing, or would be lost in a typed read.

    The prepared JSON declares ``early_access`` as an integer, so true and false count as mismatches.
    """
    type_checks = {
        "string": json_lines.is_string,
        "double": json_lines.is_number,
        "int": json_lines.is_int,
        "boolean": json_lines.is_int,
    }
    field_statuses = {
        field: when(~json_lines.is_valid_record(), "unreadable")
        .when(json_lines.is_missing(field), "missing")
        .when(type_checks[data_type](field), "matching")
        .otherwise("mismatched")
        for field, data_type in REVIEW_FIELDS.items()
    }

    def summarize_field(field: str) -> Column:
        return expr(f"""struct(
            '{field}' AS field,
            count_if({field} = 'matching') AS n_matching,
            count_if({field} = 'missing') AS n_missing,
            count_if({field} = 'mismatched') AS n_mismatched,
            min(if({field} = 'mismatched', line_no, NULL)) AS first_mismatch_line_no,
            count_if({field} = 'unreadable') AS n_unreadable)""")

    checked = json_lines.parse_json(lines).withColumns(field_statuses)
    return checked.agg(
        array(*map(summarize_field, REVIEW_FIELDS)).alias("fields")
    ).select(inline("fields"))


def json_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in the prepared JSON that do not match the declared schema and would be lost in a typed read."""
    return check_schema(read_table(spark, data_dir, "review_json"))


def json_ratings(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse JSON ``lines`` into typed reviews, add ``log_hours``, and return the rows where it is defined.

    All lines, including unreadable ones, are published in one pass to ``json_ratings``, partitioned by ``status``.
    ``json_ratings_report`` holds the line count for each status.
    """
    unreadable_line = when(~json_lines.is_valid_record(), col("line")).alias("line")
    typed = json_lines.parse_json(lines).select(
        "line_no", *json_lines.typed_columns(), unreadable_line
    )
    status = (
        when(col("line").isNotNull(), "unreadable")
        .when(has_log_hours(), "rated")
        .otherwise("unrated")
    )
    table = typed.withColumns({"log_hours": log_hours(), "status": status})
    table = publish(table, f"{out_dir}/json_ratings", partition_by=["status"])
    counts = [
        count_if(col("status") == name).alias(f"n_{name}")
        for name in ("rated", "unrated", "unreadable")
    ]
    publish_report(table.agg(*counts), f"{out_dir}/json_ratings_report")
    return table.where(col("status") == "rated").drop("line", "status")


def load_json_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the prepared JSON as typed reviews with valid hours, using log hours as the rating."""
    return json_ratings(
        read_table(spark, data_dir, "review_json"),
        resolve_output_folder(spark, out_dir),
    )
