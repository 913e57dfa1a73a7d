"""Convert small driver-side values, such as coefficients and report rows, to DataFrames and literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = str | StructType


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema, rows = to_arrow_schema(spark_schema), list(rows)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(columns, schema=arrow_schema), spark_schema
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal. It is constant-folded, so generated code is reused when only the value changes."""
    return from_json(lit(json.dumps(value)), data_type)
