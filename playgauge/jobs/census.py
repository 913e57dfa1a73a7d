"""Profile the fields in a raw dump before relying on a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    min_by,
    nvl,
)

from playgauge.sources.dump import decode
from playgauge.sources.literals import TYPE_NAMES, replace_lone_surrogates
from playgauge.sources.local import nested_literal
from playgauge.sources.scratch import materialize
from playgauge.sources.tables import read_table


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return the record count and first line number per top-level field and value type, including 'absent'.

    To avoid cross joining records with fields, the absent count is the total minus the field's other counts.
    A field missing from the first record is first absent on that line, so only the first record's fields
    need to be checked against the other records.
    """

    def infer_record_schema(record: dict) -> tuple[list[str], list[str]]:
        field_types = {
            replace_lone_surrogates(field): TYPE_NAMES[type(record[field])]
            for field in sorted(record)
        }
        return list(field_types), list(field_types.values())

    records = decode(
        lines, infer_record_schema, "fields array<string>, kinds array<string>"
    ).where(col("status") == "ok")
    schemas = records.groupBy("fields", "kinds").agg(
        count("*").alias("n_records"), F.min("line_no").alias("first_line_no")
    )
    schemas = materialize(schemas)
    agg_exprs = [
        F.sum("n_records").alias("n_records"),
        F.min("first_line_no").alias("first_line_no"),
    ]
    n_records, first_line_no, first_fields = schemas.agg(
        *agg_exprs, min_by("fields", "first_line_no")
    ).first()

    entries = explode(map_from_arrays("fields", "kinds")).alias("field", "kind")
    present = (
        schemas.select(entries, "n_records", "first_line_no")
        .groupBy("field", "kind")
        .agg(*agg_exprs)
    )
    missing = explode(
        array_except(nested_literal(first_fields or [], "array<string>"), "fields")
    )
    first_absent = (
        schemas.withColumn("field", missing)
        .groupBy("field")
        .agg(F.min("first_line_no").alias("first_gap"))
    )
    absent_counts = present.groupBy("field").agg(
        (lit(n_records) - F.sum("n_records")).alias("n_records")
    )
    absent = absent_counts.where("n_records > 0").join(first_absent, "field", "left")
    return present.union(
        absent.select(
            "field", lit("absent"), "n_records", nvl("first_gap", lit(first_line_no))
        )
    )


def dump_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw dump's observed schema: each field, its value types and how often it is missing."""
    return profile_fields(read_table(spark, data_dir, "review_lines"))
