"""Exact substring deduplication: use suffix arrays to remove every byte of a long substring that occurred earlier.

A suffix array of the whole corpus would not fit in memory, so the corpus is sharded with identical windows
co-located. A window's key is its minimizer, the smallest hash among its short n-grams. Adjacent windows usually
share a key and are shuffled together as one segment; segments with a unique key are dropped before their bytes
are shuffled. Hashes are used only for partitioning: windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from playgauge.llm.arrays import (
    MIX_1,
    binary_array,
    uint64_prefixes,
    flatten_bytes,
    ngram_hashes,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    rebatch_by_group,
)
from playgauge.llm.corpus import (
    KEY,
    join_results,
    let,
    merge_spans,
    or_empty,
    store,
    select_texts,
    join_texts,
    unpack_row,
    filter_duplicate_keys,
)
from playgauge.llm.suffix_array import lcp_array, suffix_array
from playgauge.sources.scratch import scratch_scope

MIN_BYTES = 100
MAX_GROUP = 8_192

CHUNK_BYTES = 1 << 16
SHARD_BYTES = 1 << 18
MAX_SEGMENT_WINDOWS = 256


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_group: int = MAX_GROUP
) -> DataFrame:
    """Return ``docs`` with the duplicate byte ``spans``, ``n_removed``, and the remaining bytes as ``kept``.

    A byte is removed if it is in a substring of ``min_bytes`` that also starts earlier, either in an earlier
    document or in the same one, overlaps included. Substrings never cross documents and are matched against the
    original input. Spans are maximal and may split a multi-byte character, so ``kept`` is binary.

    Keys with more than ``max_group`` segments are salted. The first occurrence of each window in a salt bucket is
    then rekeyed by all its bytes and compared again, until no key exceeds the limit. This does not change the result.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. See ``corpus`` for the
    handling of null ids, duplicate rows and other columns.
    """
    if min_bytes < 1 or max_group < 2:
        raise ValueError("min_bytes must be at least 1 and max_group at least 2.")
    with scratch_scope(docs.sparkSession) as keep:
        segments, round_results = _find_candidate_segments(docs, min_bytes), []
        while True:
            round_results.append(store(_find_repeats(segments, min_bytes, max_group)))
            unresolved = round_results[-1].where("bytes IS NOT NULL")
            if unresolved.isEmpty():
                break
            segments = filter_duplicate_keys(
                unresolved.withColumn("key", xxhash64("bytes"))
            )
        duplicate_spans = merge_spans(
            reduce(DataFrame.union, round_results).where("bytes IS NULL").drop("bytes"),
            KEY,
        )
        spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans_by_doc = keep(store(duplicate_spans.groupBy(*KEY).agg(spans)))

    spans = coalesce("spans", array())
    return unpack_row(
        join_results(docs, spans_by_doc),
        spans=spans,
        n_removed=aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        kept=let(
            or_empty("row.text").cast("binary"),
            lambda data: _bytes_outside_spans(data, spans),
        ),
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans``. The lossless cast is needed because ``array_join`` takes only strings."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _find_candidate_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return segments that may contain a duplicate: ``key``, ``n_rows``, the document key, ``start`` and ``bytes``."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flatten_bytes(batch["text"])
            for offset in range(0, len(data) - width + 1, CHUNK_BYTES):
                rows, *columns = _split_segments(
                    data[offset : offset + CHUNK_BYTES + width - 1],
                    bounds - offset,
                    width,
                )
                yield pa.record_batch(
                    [*batch.select(KEY).take(rows), *columns],
                    [*KEY, "key", "start", "length"],
                )

    segments = select_texts(docs).mapInArrow(
        find_segments, "id long, tag long, key long, start int, length int"
    )
    candidates = filter_duplicate_keys(segments)
    by_doc = candidates.groupBy(*KEY).agg(
        collect_set(struct("key", "n_rows", "start", "length")).alias("places")
    )

    def add_segment_bytes(data: Column) -> Column:
        return transform(
            "places",
            lambda seg: seg.withField(
                "bytes", substring(data, seg["start"] + 1, seg["length"])
            ),
        )

    return join_texts(docs, store(by_doc)).select(
        *KEY, inline(let(col("text").cast("binary"), add_segment_bytes))
    )


def _split_segments(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row, key, start and length of each run of same-key windows in a chunk of concatenated texts."""
    ngram_size = min(32, -(-width // 3))
    prefix_size = min(ngram_size, 8)
    n_grams = width - ngram_size + 1
    hashes = ngram_hashes(
        (uint64_prefixes(data)[: len(data) - prefix_size + 1] >> 64 - 8 * prefix_size)
        * MIX_1,
        ngram_size,
        prefix_size,
    )
    keys = sliding_reduce(np.minimum, hashes, n_grams)

    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    doc_bounds = bounds[
        np.searchsorted(bounds, 0) : np.searchsorted(bounds, len(data), "right")
    ]
    is_boundary[
        np.concatenate([doc_bounds, doc_bounds - width + 1]).clip(0, len(keys))
    ] = True
    splits = np.flatnonzero(is_boundary)

    # A window can repeat within its own run only if its minimizer does. Split such runs further, so that
    # the key counts as a duplicate and the segment length is bounded.
    minimizers = np.flatnonzero(
        sliding_reduce(np.maximum, np.pad(keys, n_grams - 1), n_grams) == hashes
    )
    repeated = minimizers[:-1][hashes[minimizers[:-1]] == hashes[minimizers[1:]]]
    for run in np.unique(np.searchsorted(splits[:-1], repeated, "right") - 1):
        is_boundary[splits[run] + 1 : splits[run + 1] : MAX_SEGMENT_WINDOWS] = True

    splits = np.flatnonzero(is_boundary)
    starts = splits[:-1]
    lengths = np.diff(splits) + width - 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_doc = starts + lengths <= bounds[rows + 1]
    rows, starts = rows[in_doc], starts[in_doc]
    return (
        rows,
        keys[starts].view(np.int64),
        (starts - bounds[rows]).astype(np.int32),
        lengths[in_doc].astype(np.int32),
    )


def _find_repeats(segments: DataFrame, width: int, max_group: int) -> DataFrame:
    """Return spans that duplicate an earlier window in their shard, plus unresolved windows with their ``bytes``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, "group", "bytes", SHARD_BYTES):
            yield from _find_shard_repeats(shard, width)

    n_salts = ceil(col("n_rows") / max_group)
    group = xxhash64("key", pmod(xxhash64(*KEY, "start"), n_salts))
    bucketed = segments.select(
        group.alias("group"), (n_salts > 1).alias("salted"), *KEY, "start", "bytes"
    )
    shards = bucketed.repartition("group").sortWithinPartitions("group")
    return shards.mapInArrow(
        process_partition, "id long, tag long, start int, end int, bytes binary"
    )


def _find_shard_repeats(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by([(column, "ascending") for column in (*KEY, "start")])
    segment_starts = shard["start"].to_numpy()

    def build_spans(
        rows: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        content: pa.Array | None = None,
    ):
        starts = (segment_starts[rows] + offsets).astype(np.int32)
        columns = [
            starts,
            (starts + lengths).astype(np.int32),
            content or pa.nulls(len(rows), pa.binary()),
        ]
        return pa.record_batch(
            [*shard.select(KEY).take(rows), *columns], [*KEY, "start", "end", "bytes"]
        )

    # Deduplicate identical segments: only the earliest goes into the suffix array; the rest are full duplicates.
    encoded = shard["bytes"].dictionary_encode()
    data, bounds = flatten_bytes(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    duplicate_rows = np.flatnonzero(is_duplicate)
    unique_rows = np.flatnonzero(~is_duplicate)
    yield build_spans(duplicate_rows, 0, np.diff(bounds)[codes[duplicate_rows]])

    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)] = True
    suffixes = suffix_array(data, width)
    suffixes = suffixes[is_window[suffixes]]
    first_occurrences = np.minimum.reduceat(
        suffixes, np.flatnonzero(lcp_array(data, suffixes, width) < width)
    )

    is_window[first_occurrences] = False
    repeats = np.flatnonzero(is_window)
    segment_ids = np.searchsorted(bounds, repeats, "right") - 1
    runs = run_bounds(repeats - np.arange(len(repeats)) + segment_ids)
    positions = repeats[runs[:-1]]
    segment_ids = segment_ids[runs[:-1]]
    yield build_spans(
        unique_rows[segment_ids],
        positions - bounds[segment_ids],
        np.diff(runs) + width - 1,
    )

    salted = shard["salted"].to_numpy(zero_copy_only=False)[unique_rows]
    if salted.any():
        segment_ids = np.searchsorted(bounds, first_occurrences, "right") - 1
        positions = first_occurrences[salted[segment_ids]]
        segment_ids = segment_ids[salted[segment_ids]]
        windows = binary_array(
            data[concat_ranges(positions, np.full(len(positions), width))],
            width * np.arange(len(positions) + 1),
        )
        yield build_spans(
            unique_rows[segment_ids], positions - bounds[segment_ids], width, windows
        )
