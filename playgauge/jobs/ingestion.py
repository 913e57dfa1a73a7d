"""Decode the raw dump into typed tables, quarantining lines that are not valid records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from playgauge.functions.fields import valid_year
from playgauge.operators.features import build_feature_table
from playgauge.operators.joins import lookup_join
from playgauge.sources.dump import Files, InputError, decode, decode_reviews, read_files
from playgauge.sources.literals import typed_fields
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import new_version, publish
from playgauge.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_tables,
    scratch_scope,
)
from playgauge.sources.tables import REVIEW_COLUMNS, REVIEW_FIELDS, read_table

log = logging.getLogger(__name__)

# Batch sizes for a strict load: FIRST_WAVE_LINES at first, then WAVE_GROWTH times the lines validated so far.
FIRST_WAVE_LINES = 1_000
WAVE_GROWTH = 16


class BadLineError(InputError):
    """Raised when a strict load finds an invalid line. ``position`` is set only for lines read from files."""

    def __init__(
        self, line_no: int, file_name: str, reason: str, position: int | None = None
    ):
        location = f"line {position} of" if position else "in"
        super().__init__(
            f"Line {line_no} of the dump, {location} {file_name}, is no record: {reason}"
        )
        self.line_no = line_no
        self.file_name = file_name
        self.position = position


@dataclass(frozen=True)
class DecodedDump:
    """Decoded lines partitioned by ``status``, so one write produces both the valid records and the quarantine."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """The decoded reviews."""
        return self.lines.where(col("status") == "ok").drop("status", "reason", "line")

    @property
    def quarantine(self) -> DataFrame:
        """The invalid lines, each with its source file and rejection reason."""
        return self.lines.where(col("status") != "ok").select(
            "line_no", "file_name", "status", "reason", "line"
        )

    def require_clean(self) -> None:
        """Raise BadLineError for the first quarantined line, if there is one."""
        error_columns = [
            name
            for name in ("line_no", "file_name", "reason", "position")
            if name in self.lines.columns
        ]
        first_bad_line = (
            self.lines.where(col("status") != "ok")
            .select(error_columns)
            .orderBy("line_no")
            .first()
        )
        if first_bad_line:
            raise BadLineError(*first_bad_line)


def ingest(lines: DataFrame, root: str) -> DecodedDump:
    """Publish the typed reviews and quarantined lines, partitioned by status and year."""
    reviews = decode_reviews(lines).withColumn("year", valid_year())
    return DecodedDump(publish(reviews, root, partition_by=["status", "year"]))


def ingest_for_training(
    lines: DataFrame, root: str, strict: bool = False
) -> DecodedDump:
    """Publish the ids and features of each record for the training jobs.

    The text is reduced to its word count, so later passes read only a fraction of the dump's bytes.
    With ``strict``, the job fails on the first bad line, before the rest of the dump is decoded.
    """
    if strict:
        return _publish_strict(lines.sparkSession, [lines], _decode_for_training, root)
    dump = DecodedDump(
        publish(_decode_for_training(lines), root, partition_by=["status"])
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Decoded the dump into %s; %d lines are in its quarantine",
            root,
            dump.quarantine.count(),
        )
    return dump


def _decode_for_training(lines: DataFrame) -> DataFrame:
    decoded = decode(
        lines,
        lambda record: (*typed_fields(record), isinstance(record.get("hours"), str)),
        f"{REVIEW_COLUMNS}, hours_is_text boolean",
    )
    passthrough_columns = [
        *lines.columns,
        "status",
        "reason",
        "username",
        "product_id",
        "hours_is_text",
    ]
    return build_feature_table(decoded, *passthrough_columns)


def load_dump_strict(spark: SparkSession, files: Files, root: str) -> DataFrame:
    """Publish and return one record per line, or raise BadLineError for the first invalid line.

    A failed load publishes nothing, so the previous version stays current. Files are also read in growing batches.
    """

    def read_file_batches() -> Iterator[DataFrame]:
        file_names, n_opened, n_lines = list(files), 0, 0
        while n_opened < max(len(file_names), 1):
            start, n_opened = n_opened, max(n_opened * WAVE_GROWTH, 1)
            batch_files = {name: files[name] for name in file_names[start:n_opened]}
            lines = read_files(spark, batch_files, n_lines + 1, mark_damage=True)
            n_lines += lines.count()
            yield lines

    with scratch_scope(spark):
        return _publish_strict(spark, read_file_batches(), decode_reviews, root).records


def _publish_strict(
    spark: SparkSession,
    parts: Iterable[DataFrame],
    decoder: Callable[[DataFrame], DataFrame],
    root: str,
) -> DecodedDump:
    """Decode and publish ``parts`` in growing batches, so a failure's cost is proportional to the lines before it."""
    n_validated = 0
    with new_version(spark, root) as folder:
        for lines in parts:
            reader = spark.read.schema(decoder(lines).schema)
            start, last, n_lines = (
                lines.agg(F.min("line_no"), F.max("line_no"), count("*"))
                .fillna(0)
                .first()
            )
            stride = (last - start) // max(n_lines, 1) + 1
            while start <= last:
                end = min(
                    start
                    + max(FIRST_WAVE_LINES, n_validated * WAVE_GROWTH) * stride
                    - 1,
                    last,
                )
                decoder(lines.where(col("line_no").between(start, end))).write.parquet(
                    folder, "append", "status"
                )
                DecodedDump(reader.parquet(folder)).require_clean()
                start, n_validated = end + 1, n_validated + (end - start) // stride + 1
    return DecodedDump(reader.parquet(folder))


def load_valid_files(spark: SparkSession, files: Files, root: str) -> DataFrame:
    """Publish the records of files with no bad lines, and return a report on every file, including empty ones.

    A single bad line rejects the whole file. The report gives the position of that line, or of a truncation.
    """
    # A file is only known to be valid after its last line, so stage its records, without the raw text.
    with scratch_scope(spark) as keep:
        lines = read_files(spark, files, mark_damage=True).withColumn(
            "present", col("line").isNotNull()
        )
        decoded = keep(materialize(decode_reviews(lines).drop("line", "reason")))
    first_bad = F.min(when(col("status") != "ok", col("position"))).alias(
        "first_bad_position"
    )
    file_stats = materialize(
        decoded.groupBy("file_name").agg(
            count_if("present").alias("n_lines"), first_bad
        )
    )
    is_loaded = col("first_bad_position").isNull().alias("loaded")
    accepted = lookup_join(
        decoded, file_stats.where(is_loaded).select("file_name"), "file_name", "semi"
    )
    counts = (
        publish(accepted.drop("status", "present"), root)
        .groupBy("file_name")
        .agg(count("*").alias("n_loaded"))
    )
    release_tables(decoded)
    report = local_frame(spark, zip(files), "file_name string").join(
        file_stats, "file_name", "left"
    )
    report = report.join(counts, "file_name", "left").fillna(0, ["n_lines", "n_loaded"])
    return report.select(
        "file_name", "n_lines", is_loaded, "first_bad_position", "n_loaded"
    )


def ingest_dump(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the raw dump into a typed table partitioned by year, plus a quarantine, and read back one row per line.

    Decoding is the expensive step, so downstream jobs should start from this table. ``status`` is 'ok', 'blank' or
    'rejected'; only 'ok' lines have field values. Reviews without a valid date are kept with a null year.
    """
    dump = ingest(
        read_table(spark, data_dir, "review_lines"),
        f"{resolve_output_folder(spark, out_dir)}/reviews",
    )
    return dump.lines.select("line_no", "status", *REVIEW_FIELDS, "year")
