"""Read and decode the raw dump: gzip text files with one review per line.

A *lines* table has the columns ``line_no`` (unique and ordered across the dump), ``file_name`` and ``line``.
"""

from __future__ import annotations

import re
import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playgauge.operators.joins import estimated_bytes, lookup_join
from playgauge.operators.ordering import with_offset
from playgauge.sources.filesystem import list_files_recursive, glob_paths
from playgauge.sources.literals import parse_record, typed_fields
from playgauge.sources.local import local_frame
from playgauge.sources.tables import REVIEW_COLUMNS
from playgauge.sources.text_files import copy_lines

# Decoding is far more expensive than reading, so small inputs target one task per this many stored bytes.
_BYTES_PER_DECODE_TASK = 256 * 1024
_SMALL_INPUT_BYTES_PER_CORE = 32 * 1024 * 1024

# Maps each logical file name to the paths of its chunks.
Files = Mapping[str, Sequence[str]]

_CHUNK_FOLDER_PATTERN = re.compile(
    r"file_name=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/[^/]+"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]|\._COPYING_$")


class InputError(ValueError):
    """Raised when the input cannot be loaded."""


def list_files(spark: SparkSession, path: str) -> Files:
    """Recursively list a file, folder or glob pattern, with the results keyed and sorted by relative name.

    A file too large for one task to decompress may be supplied as chunks, ordered by name, in a ``file_name=<name>``
    folder. Raises InputError if there are no files, or if there are hidden or unfinished files that Spark would
    silently skip. Empty markers, ``_SUCCESS`` files and checksums are exempt from that check.
    """
    entries = list(list_files_recursive(spark, path))
    glob_prefix = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    base_path = glob_paths(spark, glob_prefix)[0].rstrip("/") if entries else ""
    files, hidden_files = defaultdict(list), []
    for file_path, size in entries:
        name = file_path[len(base_path) + 1 :] or file_path.rpartition("/")[2]
        if not _HIDDEN_PATH_PATTERN.search(name):
            chunk_match = _CHUNK_FOLDER_PATTERN.fullmatch(name)
            files[unquote(chunk_match[1]) if chunk_match else name].append(file_path)
        elif size and not name.endswith((".crc", "_SUCCESS")):
            hidden_files.append(name)
    if hidden_files:
        raise InputError(
            f"{path} holds hidden or unfinished files, which cannot be read: {', '.join(sorted(hidden_files))}"
        )
    if not files:
        raise InputError(f"There is no file in {path}")
    return dict(sorted(files.items()))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` into a lines table. See ``read_files``."""
    return read_files(spark, list_files(spark, path))


def read_files(
    spark: SparkSession, files: Files, first_line_no: int = 1, mark_damage: bool = False
) -> DataFrame:
    """Read gzip or plain text files into a lines table, adding each line's 1-based ``position`` in its file.

    Lines are numbered across files in name order. A corrupt or truncated file fails the job with an error naming
    the file. With ``mark_damage``, a null line marks the point of failure instead.
    """
    lines = copy_lines(
        spark, [path for splits in files.values() for path in splits], mark_damage
    )
    file_rows = [(path, name) for name, paths in files.items() for path in paths]
    file_names_df = local_frame(spark, file_rows, "path string, file_name string")
    splits = lines.groupBy("piece").agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    named_splits = splits.join(file_names_df, col("piece.path") == col("path"), "left")
    unlisted_file_error = raise_error(
        concat(lit("Read a file that was not listed: "), "piece.path")
    )
    splits = named_splits.withColumn(
        "file_name", coalesce("file_name", unlisted_file_error)
    )
    splits = with_offset(splits, ["file_name", "piece"], "size", "piece_start")
    file_start = F.min("piece_start").over(Window.partitionBy("file_name"))
    splits = splits.select(
        "piece", "file_name", "first_id", "piece_start", file_start.alias("file_start")
    )
    line_offset = col("id") - col("first_id") + col("piece_start")
    return lookup_join(_repartition_if_small(lines, "id"), splits, "piece").select(
        (line_offset + first_line_no).alias("line_no"),
        "file_name",
        (line_offset - col("file_start") + 1).alias("position"),
        "line",
    )


def decode(
    lines: DataFrame, extract: Callable[[dict], Sequence], columns: str
) -> DataFrame:
    """Parse a batch or streaming lines table and add the ``columns`` that ``extract`` returns for each record.

    ``status`` is 'ok', 'blank' or 'rejected'. ``line`` and ``reason`` are null when the status is 'ok'.
    """
    passthrough_schema = lines.drop("line").schema
    decoded_schema = StructType.fromDDL(
        f"status string, reason string, line string, {columns}"
    )
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(decoded_schema)
    null_values = (None,) * (len(decoded_schema) - 3)

    def decode_line(line: str) -> tuple:
        try:
            return ("ok", None, None, *extract(parse_record(line)))
        except ValueError as error:
            return (
                "rejected" if line.strip() else "blank",
                str(error),
                line,
                *null_values,
            )

    def decode_bytes(line: bytes | None) -> tuple:
        if line is None:
            return ("rejected", "the file is damaged", "", *null_values)
        try:
            return decode_line(line.decode())
        except UnicodeDecodeError:
            return (
                "rejected",
                "not UTF-8",
                line.decode(errors="backslashreplace"),
                *null_values,
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with warnings.catch_warnings():
                # The parser warns on every invalid escape sequence, such as a backslash in an emoticon.
                warnings.simplefilter("ignore")
                rows = [
                    decode_bytes(line)
                    for line in batch["line"].to_numpy(zero_copy_only=False)
                ]
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(zip(*rows), arrow_schema)
            ]
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + arrays,
                names=passthrough_cols + arrow_schema.names,
            )

    raw_df = _repartition_if_small(lines, "line_no").withColumn(
        "line", col("line").cast("binary")
    )
    return raw_df.mapInArrow(
        decode_batches, StructType(passthrough_schema.fields + decoded_schema.fields)
    )


def decode_reviews(lines: DataFrame) -> DataFrame:
    """Decode each line into the nine typed review fields."""
    return decode(lines, typed_fields, REVIEW_COLUMNS)


def _repartition_if_small(lines: DataFrame, unique_key: str) -> DataFrame:
    """Repartition small inputs, whose few row groups would leave most cores idle. Large inputs are not shuffled."""
    if lines.isStreaming:
        return lines
    size_bytes = estimated_bytes(lines)
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    if (
        not _BYTES_PER_DECODE_TASK
        < size_bytes
        < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return lines
    return lines.repartition(
        min(num_cores, 1 + size_bytes // _BYTES_PER_DECODE_TASK), unique_key
    )
