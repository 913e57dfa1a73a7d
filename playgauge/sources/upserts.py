"""A versioned table whose upsert cost scales with batch size rather than table size.

Batches are compacted into an older version only once their combined size reaches that version's size. Each row is
rewritten about once per doubling of the newer data, so a few small batches do not trigger a large table rewrite.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from playgauge.operators.joins import estimated_bytes
from playgauge.sources.local import Schema
from playgauge.sources.outputs import (
    Version,
    new_version,
    publish_if_absent,
    read_versions,
    list_versions,
)

SNAPSHOT = "snapshot"
# Label prefix for partial compactions: "since<N>" supersedes all versions from N onward.
SINCE = "since"
# Compact the newer versions when a reader would have to merge more than this many.
MAX_LIVE_VERSIONS = 16


def keep_greatest(keys: list[str], order_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the row with the greatest ``order_col`` for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        max_row = max_by(struct(*rows.drop(*keys).columns), order_col).alias("winner")
        return rows.groupBy(*keys).agg(max_row).select(*keys, "winner.*")

    return merge


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table made up of the latest snapshot under ``root`` and the batches published after it.

    ``merge`` reduces rows to one per key. It must be insensitive to row order and duplicates, so that late or
    replayed batches are safe. Partially written batches are not visible. Rows are sorted by ``sort_by`` on
    write, so filters on that column can skip Parquet pages that cannot match.
    """

    spark: SparkSession
    root: str
    schema: Schema
    merge: Callable[[DataFrame], DataFrame]
    sort_by: str | None = None

    def upsert(self, batch_df: DataFrame, label: str) -> None:
        """Write ``batch_df``, which must have one row per key, unless a batch with this label already exists."""
        publish_if_absent(self._in_order(batch_df), self.root, label)
        live_versions = self._live()
        if len(live_versions) > MAX_LIVE_VERSIONS:
            sizes = [
                estimated_bytes(read_versions(self.spark, [version], self.schema))
                for version in live_versions
            ]
            candidate_starts = (
                i for i in range(len(live_versions)) if sizes[i] <= sum(sizes[i + 1 :])
            )
            self._fold(live_versions, next(candidate_starts, len(live_versions) - 2))

    def compact(self) -> None:
        """Compact the live versions into a snapshot if there is more than one."""
        if len(live_versions := self._live()) > 1:
            self._fold(live_versions, 0)

    def read(
        self, keys_df: DataFrame | None = None, key_filter: Column | None = None
    ) -> DataFrame:
        """Return the merged table, optionally limited to keys that are in ``keys_df`` and satisfy ``key_filter``."""
        live_versions = self._live()
        rows = read_versions(self.spark, live_versions, self.schema)
        if key_filter is not None:
            rows = rows.where(key_filter)
        if keys_df is not None:
            rows = rows.join(keys_df, keys_df.columns, "semi").select(rows.columns)
        return self.merge(rows).select(rows.columns) if len(live_versions) > 1 else rows

    def _fold(self, live_versions: list[Version], first: int) -> None:
        rows = read_versions(self.spark, live_versions[first:], self.schema)
        with new_version(
            self.spark,
            self.root,
            (
                f"{SINCE}{_first_included_version(live_versions[first])}"
                if first
                else SNAPSHOT
            ),
        ) as path:
            self._in_order(self.merge(rows).select(rows.columns)).write.parquet(path)

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(self.sort_by) if self.sort_by else rows

    def _live(self) -> list[Version]:
        live_versions = []
        for version in list_versions(self.spark, self.root):
            live_versions = [
                *(
                    older
                    for older in live_versions
                    if older.number < _first_included_version(version)
                ),
                version,
            ]
        return live_versions


def _first_included_version(version: Version) -> int:
    """Return the number of the oldest version whose rows are included in ``version``."""
    if version.label == SNAPSHOT:
        return 0
    return (
        int(version.label.removeprefix(SINCE))
        if version.label.startswith(SINCE)
        else version.number
    )
