"""Stage text file lines in a table, optionally tolerating corrupt gzip files so the others still load."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Collection, Iterator
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

from playgauge.sources.local import local_frame
from playgauge.sources.scratch import materialize

# Size limit for parallel, in-memory gzip validation. Larger corrupt files are detected only when a read fails.
_MAX_TESTED_BYTES = 256 << 20
_FAILED_FILE = re.compile(
    r"FAILED_READ_FILE\S* Encountered error while reading file (\S+)\.\s"
)
_SCHEMA = "piece struct<path string, start bigint>, id bigint, line string"


def copy_lines(
    spark: SparkSession, paths: Collection[str], mark_damage: bool = False
) -> DataFrame:
    """Materialize each ``line`` with its input split (``piece``) and an ``id`` that is sequential within the split.

    Unlike gzip files, the resulting table is splittable. With ``mark_damage``, a corrupt or truncated file
    yields the lines read before the failure, followed by a sentinel split with one null line.
    """
    corrupt_paths = set()
    while True:
        valid_paths = set(paths) - corrupt_paths
        lines = local_frame(
            spark, [((path, 2**63 - 1), 0, None) for path in corrupt_paths], _SCHEMA
        )
        for scan_paths, ignore_corrupt in ((valid_paths, False), (corrupt_paths, True)):
            lines = (
                _scan_lines(spark, scan_paths, ignore_corrupt).union(lines)
                if scan_paths
                else lines
            )
        try:
            return materialize(lines)
        except (Py4JJavaError, PySparkException) as error:
            failed_paths = valid_paths & {
                unquote(path).replace(":///", ":/", 1)
                for path in _FAILED_FILE.findall(str(error))
            }
            if not (mark_damage and failed_paths):
                raise
            corrupt_paths |= (
                failed_paths
                if corrupt_paths
                else failed_paths | _find_corrupt_gzip_files(spark, paths)
            )


def _scan_lines(
    spark: SparkSession, paths: Collection[str], ignore_corrupt: bool
) -> DataFrame:
    text_df = _load_files(
        spark, paths, "text", lineSep="\n", ignoreCorruptFiles=ignore_corrupt
    )
    split = struct(
        _input_file_path().alias("path"),
        col("_metadata.file_block_start").alias("start"),
    )
    return text_df.select(
        split.alias("piece"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("line"),
    )


def _find_corrupt_gzip_files(spark: SparkSession, paths: Collection[str]) -> set[str]:
    def is_corrupt(content: pa.Scalar) -> bool:
        try:
            gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())).seek(0, io.SEEK_END)
        except (OSError, EOFError, zlib.error):
            return True
        return False

    def filter_corrupt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["path"]).filter(
                [is_corrupt(content) for content in batch["content"]]
            )

    files = _load_files(spark, paths, "binaryFile", pathGlobFilter="*.gz").where(
        col("length") <= _MAX_TESTED_BYTES
    )
    corrupt_files = files.select(
        _input_file_path().alias("path"), "content"
    ).mapInArrow(filter_corrupt, "path string")
    return {path for (path,) in corrupt_files.collect()}


def _load_files(
    spark: SparkSession, paths: Collection[str], file_format: str, **options
) -> DataFrame:
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)
    ]
    return spark.read.load(
        escaped_paths, format=file_format, recursiveFileLookup=True, **options
    )


def _input_file_path() -> Column:
    """Return each row's source file path, normalized to match Hadoop file listings."""
    decoded_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return regexp_replace(decoded_path, r"^(\w+):///", "$1:/")
