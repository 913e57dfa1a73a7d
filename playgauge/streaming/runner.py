"""Shared streaming helpers for deduplicating deliveries and processing all available input.

Each job checkpoints to ``<out_dir>/<job>_checkpoint``. Restarting it with the same ``out_dir`` processes the
files that have arrived since the last run. Late deliveries must never be dropped, so no job sets a
watermark. State is stored in RocksDB, where it is not limited by executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playgauge.session import cached
from playgauge.sources.scratch import scratch_scope

# State store defaults. Settings already on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on the integer column ``key`` over the lifetime of the stream.

    Streaming deduplication shuffles every row, sending all duplicates of a delivery to the same task.
    Deduplicating each Arrow batch first prevents a burst of retries from skewing that shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def append_to_table(
    stream: DataFrame,
    path: str,
    checkpoint_dir: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append all available rows to a Parquet table exactly once, and return that table."""
    writer = stream.writeStream.format("parquet").option("path", path)
    _process_available_data(
        stream.sparkSession,
        writer.partitionBy(partition_by) if partition_by else writer,
        checkpoint_dir,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def for_each_batch(
    stream: DataFrame,
    output_mode: str,
    sink: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
) -> None:
    """Call ``sink`` with each available micro-batch and its label. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so state is updated exactly once, even if the sink rereads or skips it.
        with cached(batch_df), scratch_scope(batch_df.sparkSession):
            batch_df.count()
            sink(batch_df, f"batch{batch_id}")

    _process_available_data(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
    )


def _process_available_data(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    with _apply_default_settings(spark, STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
