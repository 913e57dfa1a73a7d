"""Test helpers for reading tables without Spark and comparing results."""

from __future__ import annotations

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from playgauge.sources.tables import SCHEMAS

# Simulate large tables: disable auto-broadcast and partition coalescing, and give each task multiple Arrow batches.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def table(data_dir, table_name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal as multisets, comparing floats within a relative and absolute ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, statement):
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_rows(rows) -> list[tuple]:
    rows = collect_rows(rows) if hasattr(rows, "toArrow") else rows
    rows = [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
    ]
    inexact_indices = {
        i
        for row in rows
        for i, value in enumerate(row)
        if isinstance(value, (float, list))
    }

    def sort_key(row):
        exact_values = [
            (value is None, value)
            for i, value in enumerate(row)
            if i not in inexact_indices
        ]
        return exact_values, [
            f"{value:.5g}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(a, b, tolerance) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
