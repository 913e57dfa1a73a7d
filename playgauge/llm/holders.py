"""Select candidate source documents for frequent seeds without materialising a row per document and seed.

A document has one posting for all its seeds whose first occurrence falls in the same site (a bucket of 64 positions),
encoded as a bitmask. Postings are joined in packed form and unpacked inside tasks, which emit only candidate runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, ceil, col, expr, lit, pmod, struct, when

from playgauge.llm.arrays import (
    binary_array,
    flatten_bytes,
    run_bounds,
    rebatch_by_size,
    xxhash64,
)
from playgauge.llm.corpus import join_large_table, store
from playgauge.llm.screening import SEED
from playgauge.llm.seeds import MatchSettings, SharedSeeds

POSITIONS_PER_SITE = 64
# The postings of a frequent site are salted into groups of about this many occurrences.
SHARE_ROWS = 1 << 13
SLICE_BYTES = 1 << 17

_SITE_KEY = ["first", "site"]
# Each set bit of ``seeds`` is a run starting ``shift`` words after the seed's first occurrence, with ``width`` more words.
_RUN_DTYPE = np.dtype([("seeds", "<u8"), ("shift", "<i4"), ("width", "<i4")])


def build_seed_postings(shared_seeds: SharedSeeds) -> tuple[np.ndarray, dict]:
    """Return each posting's document and its fields: ``first``, ``site``, the ``seeds`` bitmask and packed ``runs``."""
    doc, first, first_place, low, high = _merge_seed_runs(shared_seeds)
    site, bit = np.divmod(first_place, POSITIONS_PER_SITE)
    shift = low - (first_place + 1) // 2
    width = high - low
    run_starts = _group_bounds(doc, first, site, shift, width)[:-1]
    run_masks = np.bitwise_or.reduceat(1 << bit.astype(np.uint64), run_starts)

    order = np.lexsort((site[run_starts], first[run_starts], doc[run_starts]))
    run_starts = run_starts[order]
    run_masks = run_masks[order]
    bounds = _group_bounds(doc[run_starts], first[run_starts], site[run_starts])
    runs = binary_array(
        np.rec.fromarrays(
            [run_masks, shift[run_starts], width[run_starts]], _RUN_DTYPE
        ),
        bounds,
    )
    posting_idx = run_starts[bounds[:-1]]
    masks = np.bitwise_or.reduceat(run_masks, bounds[:-1]).view(np.int64)
    return doc[posting_idx], {
        "first": first[posting_idx],
        "site": site[posting_idx],
        "seeds": masks,
        "runs": runs,
    }


def filter_postings(postings: DataFrame, target_seeds: DataFrame) -> DataFrame:
    """Filter and mask ``postings`` to ``target_seeds``, setting ``n_rows`` to the site's highest target seed count."""
    site = expr(f"first_place DIV {POSITIONS_PER_SITE}")
    bit = expr(f"shiftleft(1L, int(first_place % {POSITIONS_PER_SITE}))")
    by_site = target_seeds.groupBy("first", site.alias("site"))
    site_masks = store(
        by_site.agg(bit_or(bit).alias("wanted"), F.max("n_rows").alias("n_rows"))
    )
    joined = join_large_table(postings.drop("n_rows"), site_masks, _SITE_KEY)
    return (
        joined.withColumn("seeds", expr("seeds & wanted"))
        .where("seeds != 0")
        .drop("wanted")
    )


def find_earliest_runs(
    postings: DataFrame,
    target_seeds: DataFrame,
    n_tried: int,
    n_groups: int,
    matching: MatchSettings,
) -> DataFrame | None:
    """Return the earliest run in each of ``n_groups`` hash buckets for every target seed with over ``n_tried`` runs.

    A run is a ``doc`` that contains the seed at every tail position from ``low`` to ``high``. Seeds with at most
    ``n_groups`` runs keep all of them. Returns None if no seed has more than ``n_tried`` runs.
    """
    salted_key = F.xxhash64(
        *_SITE_KEY, pmod(F.xxhash64("doc"), ceil(col("n_rows") / SHARE_ROWS))
    )
    partitioned = (
        postings.withColumn("share", salted_key)
        .repartition("share")
        .sortWithinPartitions("share")
    )
    unpack = partial(_prune_runs, n_groups=n_groups, head=matching.seed_shape[0])
    runs = store(
        partitioned.mapInArrow(
            unpack, "first long, first_place long, doc long, low long, high long"
        )
    )

    # Pruned runs are not subtracted, but a pruned seed has more than n_groups runs regardless of their lengths.
    adjustments = runs.where("high > low").select(*SEED, expr("low - high AS n_rows"))
    counts = (
        target_seeds.select(*SEED, "n_rows")
        .distinct()
        .union(adjustments)
        .groupBy(SEED)
        .agg(F.sum("n_rows").alias("n_runs"))
    )
    counts = store(counts.where(col("n_runs") > n_tried))
    if counts.isEmpty():
        return None
    run_hash = F.xxhash64("doc", "low")
    bucket = when(col("n_runs") > n_groups, pmod(run_hash, lit(n_groups))).otherwise(
        run_hash
    )
    by_bucket = join_large_table(runs, counts, SEED).groupBy(*SEED, bucket)
    return by_bucket.agg(F.min(struct("doc", "low", "high")).alias("holder")).select(
        *SEED, "holder.*"
    )


def _merge_seed_runs(shared_seeds: SharedSeeds) -> tuple[np.ndarray, ...]:
    """Merge a seed's occurrences at consecutive words into runs of document, seed, first word and last word."""
    doc, position, _, first, first_place = shared_seeds
    low, (has_prev, has_next) = (position + 1) // 2, np.zeros((2, len(doc)), bool)
    # Two adjacent words have four seeds, so a lag of up to 3 is enough.
    for lag in (1, 2, 3):
        idx = np.flatnonzero(first_place[lag:] == first_place[:-lag])
        idx = idx[
            (first[idx + lag] == first[idx])
            & (doc[idx + lag] == doc[idx])
            & (low[idx + lag] <= low[idx] + 1)
        ]
        has_next[idx] = has_prev[idx + lag] = True
    run_starts, run_ends = (
        idx[np.lexsort((first_place[idx], first[idx]))]
        for idx in (
            np.flatnonzero(has_next & ~has_prev),
            np.flatnonzero(has_prev & ~has_next),
        )
    )
    high = low.copy()
    high[run_starts] = low[run_ends]
    return tuple(column[~has_prev] for column in (doc, first, first_place, low, high))


def _prune_runs(
    batches: Iterator[pa.RecordBatch], n_groups: int, head: int
) -> Iterator[pa.RecordBatch]:
    """Unpack postings into runs. If a seed has over ``n_groups`` in a batch, keep the earliest per hash bucket."""
    for batch in rebatch_by_size(batches, "runs", SLICE_BYTES):
        data, bounds = flatten_bytes(batch["runs"])
        runs, row_idx = data.view(_RUN_DTYPE), np.repeat(
            np.arange(len(batch)), np.diff(bounds) // _RUN_DTYPE.itemsize
        )
        run_masks = runs["seeds"] & batch["seeds"].to_numpy().view(np.uint64)[row_idx]
        bits = np.unpackbits(run_masks.astype("<u8").view(np.uint8), bitorder="little")
        run_idx, bit = np.divmod(np.flatnonzero(bits), POSITIONS_PER_SITE)
        first, site, doc = (
            batch[name].to_numpy()[row_idx[run_idx]] for name in (*_SITE_KEY, "doc")
        )
        first_place = site * POSITIONS_PER_SITE + bit
        low = (first_place + 1) // 2 + head + runs["shift"][run_idx]

        bucket = xxhash64(doc, low) % n_groups
        order = np.lexsort((low, doc, bucket, first_place, first))
        runs_per_seed = np.diff(_group_bounds(first[order], first_place[order]))
        keep_mask = np.repeat(runs_per_seed <= n_groups, runs_per_seed)
        keep_mask[
            _group_bounds(first[order], first_place[order], bucket[order])[:-1]
        ] = True
        columns = first, first_place, doc, low, low + runs["width"][run_idx]
        yield pa.record_batch(
            [column[order[keep_mask]] for column in columns],
            [*SEED, "doc", "low", "high"],
        )


def _group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return ``run_bounds`` for the composite key formed by ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[run_bounds(column)] = True
    return np.flatnonzero(is_boundary)
