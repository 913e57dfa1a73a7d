"""Incremental, resumable conversion of the raw dump to JSON Lines.

Files are converted in batches ("waves"). Each batch is committed as one output version containing its JSON
records, its rejected lines and a manifest of its files (``ledger``). The output is the union of the committed
batches. A new run converts only files that are not in any manifest. Partial output from an interrupted batch
has no commit marker and is never read.

Each output line is ``{"line_no": ..., "file_name": ..., "record": {...}}``, so metadata keys cannot collide
with the record's own keys.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    from_json,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playgauge.operators.joins import lookup_join
from playgauge.sources.dump import decode, list_files, read_files
from playgauge.sources.filesystem import glob_paths
from playgauge.sources.json_lines import RECORD_FIELDS, typed_columns
from playgauge.sources.literals import to_json
from playgauge.sources.local import local_frame
from playgauge.sources.outputs import new_version, list_versions
from playgauge.sources.scratch import materialize, resolve_output_folder, scratch_scope
from playgauge.sources.tables import read_table

log = logging.getLogger(__name__)

# Batch sizes for a lines table and for text files. They roughly bound the work lost to an interruption.
LINES_PER_WAVE = 10_000_000_000
FILES_PER_WAVE = 20_000


class ConvertedDump:
    """Reader for the committed batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.waves = list_versions(spark, root)

    @property
    def finished_files(self) -> DataFrame:
        """``file_name`` and ``n_lines`` of every fully converted file."""
        return self._read("ledger", "parquet", "file_name string, n_lines bigint")

    @property
    def records(self) -> DataFrame:
        """``line_no``, ``file_name`` and the JSON string (``json_line``) of each converted record."""
        metadata, record = (
            regexp_extract("value", r'(?s)\A(.*?),"record":(.*)\}\z', group)
            for group in (1, 2)
        )
        raw_lines = self._read("lines/kind=records", "text", "value string")
        metadata = from_json(
            concat(metadata, lit("}")), "line_no bigint, file_name string"
        )
        return raw_lines.select(
            metadata.alias("origin"), record.alias("json_line")
        ).select("origin.*", "json_line")

    @property
    def reviews(self) -> DataFrame:
        """``line_no`` and the nine declared fields of each record. Values of the wrong type are null."""
        parsed = self._read(
            "lines/kind=records",
            "json",
            f"line_no bigint, record struct<{RECORD_FIELDS}>",
        )
        return parsed.select("line_no", *typed_columns(integers_as_text=False))

    @property
    def rejected(self) -> DataFrame:
        """``line_no``, ``file_name``, ``reason`` and ``line`` of each rejected line."""
        return self._read(
            "lines/kind=rejected",
            "json",
            "line_no bigint, file_name string, reason string, line string",
        )

    def summary(self) -> DataFrame:
        """Summarize the written output per file: record count, rejected count and the records' line number range."""
        output_lines = self.records.select("file_name", "line_no").unionByName(
            self.rejected.select("file_name"), allowMissingColumns=True
        )
        return output_lines.groupBy("file_name").agg(
            count("line_no").alias("n_records"),
            count_if(col("line_no").isNull()).alias("n_rejected"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )

    def _read(self, folder: str, file_format: str, schema: str) -> DataFrame:
        paths = [
            path
            for batch in self.waves
            for path in glob_paths(self._spark, f"{batch.path}/{folder}")
        ]
        if not paths:
            return local_frame(self._spark, [], schema)
        # Without an explicit encoding, the JSON reader rejects the whole line if a key has a lone UTF-16 surrogate.
        return self._spark.read.load(
            paths, format=file_format, schema=schema, encoding="UTF-8"
        )


def convert(
    lines: DataFrame, root: str, lines_per_wave: int = LINES_PER_WAVE
) -> ConvertedDump:
    """Convert the files in a lines table that are not yet under ``root``. Committed output is left untouched."""
    spark = lines.sparkSession
    pending = materialize(
        _count_lines_per_file(lines).join(
            ConvertedDump(spark, root).finished_files, "file_name", "anti"
        )
    )
    n_files, n_lines = pending.agg(count("*"), zeroifnull(F.sum("n_lines"))).first()
    n_batches = min(n_files, math.ceil(n_lines / lines_per_wave))
    log.info("Converting %d lines of %d files in %d waves", n_lines, n_files, n_batches)
    for batch_id in range(n_batches):
        manifest = pending.where(pmod(xxhash64("file_name"), n_batches) == batch_id)
        if n_batches > 1 and manifest.isEmpty():
            continue
        _publish_batch(
            lookup_join(lines, manifest.select("file_name"), "file_name", "semi"),
            manifest,
            root,
        )
    return ConvertedDump(spark, root)


def convert_files(
    spark: SparkSession, path: str, root: str, files_per_wave: int = FILES_PER_WAVE
) -> ConvertedDump:
    """Convert gzip or plain text files as ``convert`` does, without reopening already converted files.

    Files are batched in name order and line numbering continues from the previous batch, so line numbers
    match those of an uninterrupted run. Files added later get higher line numbers.
    """
    files = list_files(spark, path)
    names = materialize(local_frame(spark, zip(files), "file_name string"))
    while True:
        converted = ConvertedDump(spark, root)
        batch = (
            names.join(converted.finished_files, "file_name", "anti")
            .orderBy("file_name")
            .take(files_per_wave)
        )
        if not batch:
            return converted
        line_offset = converted.finished_files.agg(
            zeroifnull(F.sum("n_lines"))
        ).first()[0]
        log.info(
            "Converting %d files from %s on, after %d lines",
            len(batch),
            batch[0].file_name,
            line_offset,
        )
        with scratch_scope(spark):
            lines = read_files(
                spark,
                {name: files[name] for (name,) in batch},
                first_line_no=line_offset + 1,
            )
            manifest = (
                local_frame(spark, batch, names.schema)
                .join(_count_lines_per_file(lines), "file_name", "left")
                .fillna(0)
            )
            _publish_batch(lines, manifest, root)


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(count("*").alias("n_lines"))


def _publish_batch(lines: DataFrame, manifest: DataFrame, root: str) -> None:
    with new_version(lines.sparkSession, root) as version_dir:
        write_json_lines(lines, version_dir)
        manifest.write.parquet(f"{version_dir}/ledger")


def write_json_lines(lines: DataFrame, folder: str) -> None:
    """Write a batch's records and rejected lines to separate ``kind`` partitions, decoding each line once."""
    decoded = decode(lines, lambda record: [to_json(record)], "json_line string")
    is_valid = col("status") == "ok"
    metadata = F.to_json(struct("line_no", "file_name"))
    record_json = concat(
        left(metadata, length(metadata) - 1), lit(',"record":'), "json_line", lit("}")
    )
    rejected_json = F.to_json(struct("line_no", "file_name", "reason", "line"))
    output = decoded.select(
        when(is_valid, record_json).otherwise(rejected_json).alias("value"),
        when(is_valid, "records").otherwise("rejected").alias("kind"),
    )
    output.write.partitionBy("kind").text(f"{folder}/lines")


def convert_dump_to_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the raw dump to JSON Lines, skipping malformed lines, and return one row per written record.

    No fields are cast or dropped, so JSON-only consumers see every field. ``n_keys``, ``username`` and
    ``text_length`` are read back from the written JSON to show that it round-trips correctly.
    """
    converted = convert(
        read_table(spark, data_dir, "review_lines"),
        f"{resolve_output_folder(spark, out_dir)}/json",
    )
    parsed = converted.records.withColumn(
        "record", from_json("json_line", "map<string, variant>")
    )
    typed = parsed.select(
        "line_no", "json_line", "record", *typed_columns(integers_as_text=False)
    )
    return typed.selectExpr(
        "line_no",
        "json_line",
        "size(record) AS n_keys",
        "username",
        "length(text) AS text_length",
    )
