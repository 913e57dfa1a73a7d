"""Atomic, versioned outputs.

Each write goes to a new version folder under the output root and is committed with a marker file::

    model/v000001-5f0c21aa/_FINISHED
    model/v000002-9be4410d/             <- uncommitted write; ignored by readers
    model/v000002-07d1c3f2/_FINISHED    <- current version

The latest committed version supersedes older ones without any deletes or renames, so a failed job leaves
the last good output intact, even on object stores. Each root supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playgauge.session import run_concurrently
from playgauge.sources.filesystem import create_empty_file, glob_paths
from playgauge.sources.local import Schema, local_frame
from playgauge.sources.scratch import write_table

COMMIT_MARKER = "_FINISHED"


class Version(NamedTuple):
    """A committed output version. ``label``, which may be empty, is used to detect replayed batches."""

    number: int
    label: str
    path: str


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """List the committed versions under ``root``, oldest first."""
    versions = []
    for marker_path in glob_paths(spark, f"{root}/v[0-9]*-*/{COMMIT_MARKER}"):
        folder_name = marker_path.split("/")[-2]
        number, _, *label = folder_name[1:].split("-", 2)
        versions.append(Version(int(number), "".join(label), f"{root}/{folder_name}"))
    return sorted(versions)


def current_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest committed version."""
    versions = list_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"No finished output in {root}")
    return versions[-1].path


@contextmanager
def new_version(spark: SparkSession, root: str, label: str = "") -> Iterator[str]:
    """Yield the path for a new version and commit it if the context exits without an error."""
    number = (
        max((version.number for version in list_versions(spark, root)), default=0) + 1
    )
    path = f"{root}/v{number:06d}-{uuid.uuid4().hex[:8]}" + (
        f"-{label}" if label else ""
    )
    yield path
    create_empty_file(spark, f"{path}/{COMMIT_MARKER}")


def publish(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` as the next version of ``root`` and return the written table."""
    spark = df.sparkSession
    with new_version(spark, root) as path:
        df.write.save(path, format=file_format, partitionBy=list(partition_by))
    return spark.read.load(path, format=file_format, schema=df.schema).select(
        df.columns
    )


def publish_if_absent(df: DataFrame, root: str, label: str) -> None:
    """Write ``df`` as the next version of ``root`` unless ``label`` is already committed, making replays idempotent."""
    if all(version.label != label for version in list_versions(df.sparkSession, root)):
        with new_version(df.sparkSession, root, label) as path:
            df.write.parquet(path)


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write named tables, such as model components, as one version of ``root`` and return the written tables."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, root) as folder:
        written_tables = run_concurrently(
            spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
        )
    return dict(zip(tables, written_tables))


def publish_report(report: DataFrame, root: str) -> DataFrame:
    """Publish a small metrics report as a single JSON Lines file that is both human- and machine-readable."""
    return publish(report.coalesce(1), root, file_format="json")


def read_current(
    spark: SparkSession, root: str, schema: Schema | None = None
) -> DataFrame:
    """Read the current version of a published table."""
    return spark.read.load(
        current_version(spark, root), format="parquet", schema=schema
    )


def read_current_or_empty(spark: SparkSession, root: str, schema: Schema) -> DataFrame:
    """Read the current version, or return an empty DataFrame if nothing has been published yet."""
    return read_versions(spark, list_versions(spark, root)[-1:], schema)


def read_report(
    spark: SparkSession, root: str, schema: Schema | None = None
) -> DataFrame:
    """Read the current version of a published report."""
    return spark.read.json(current_version(spark, root), schema=schema)


def read_appended(spark: SparkSession, root: str, schema: Schema) -> DataFrame:
    """Read all versions of an append-only table, where each version holds one batch."""
    return read_versions(spark, list_versions(spark, root), schema)


def read_versions(
    spark: SparkSession, versions: Sequence[Version], schema: Schema
) -> DataFrame:
    """Read zero or more unpartitioned versions into a single DataFrame."""
    paths = [version.path for version in versions]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else local_frame(spark, [], schema)
    )
