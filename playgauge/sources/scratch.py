"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playgauge.sources.filesystem import remove_at_exit, remove_temp_folder

# Paths written by ``materialize`` in this thread's innermost ``scratch_scope``.
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of config values to restore, one for each active ``freeing_shuffles`` context in any thread.
_previous_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. It must be configured except in local mode, which defaults to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="playgauge-")
        remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{get_checkpoint_folder(spark)}/playgauge-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if provided, otherwise a new scratch path."""
    return out_dir or new_scratch_path(spark)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage by writing it to shared scratch storage.

    The table survives executor loss and is deleted when the application exits. Storing it as Parquet enables
    column pruning and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(frame.sparkSession)
    try:
        table = write_table(frame, path)
    finally:
        remove_at_exit(frame.sparkSession, path)
        _scoped_tables.get([]).append(path)
    _table_paths[table] = path
    return table


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within the context. Contexts may overlap across threads."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())


def release_tables(*tables: DataFrame) -> None:
    """Delete the given materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_paths:
            remove_temp_folder(table.sparkSession, _table_paths.pop(table))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized within the context when it exits.

    This keeps scratch storage from growing across iterations, such as streaming micro-batches. Yields a
    function that retains a table, such as the result, by moving it to the enclosing scope.
    """
    paths, outer_paths = [], _scoped_tables.get([])

    def move_to_outer_scope(table: DataFrame) -> DataFrame:
        paths.remove(_table_paths[table])
        outer_paths.append(_table_paths[table])
        return table

    token = _scoped_tables.set(paths)
    try:
        yield move_to_outer_scope
    finally:
        _scoped_tables.reset(token)
        for path in paths:
            remove_temp_folder(spark, path)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet and return the written table. ``path`` must not already exist."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
