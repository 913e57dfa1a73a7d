"""Match documents that contain frequent seeds without materialising every document pair.

Most documents that share a boilerplate phrase have little in common around it. Seeds whose first occurrences are
close together are grouped into a site, which is partitioned into tiles. Each document sends its excerpt around
those seeds to the site's tiles once, and only matches that extend to a passage are emitted. Such a match removes
the seed, so it needs no further lookups; a seed that is only near a passage produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from playgauge.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
    run_bounds,
    rebatch_by_size,
    rebatch_by_group,
)
from playgauge.llm.corpus import join_large_table, store
from playgauge.llm.extension import Excerpts
from playgauge.llm.seeds import WORD_BYTES, MatchSettings
from playgauge.sources.scratch import release_tables

# A seed is identified by its earliest occurrence.
SEED = ["first", "first_place"]
SITE_WORDS = 64
# Approximate maximum number of query rows per tile. The same limit applies to source rows.
TILE_ROWS = 1_500
# Excerpts up to this total size are not worth splitting into multiple passes.
MIN_WAVE_BYTES = 1 << 27
SLICE_BYTES = 1 << 20
# Keep sketch batches small enough to pack a row index and a bigram into 32 bits.
_SKETCH_SLICE_BYTES = 1 << 17
_MATCHES_IN_MEMORY = 1 << 20
_SEED_PAIRS_IN_MEMORY = 1 << 18
_FILTER_SLOTS = 1 << 19
_MATCH = "doc long, source long, seeds array<long>, boxes array<array<long>>"


def prefilter_words(words: DataFrame, rows: DataFrame, owner: str) -> DataFrame:
    """Filter ``words`` to the ``owner`` documents in ``rows``. The fixed-size hash filter allows false positives."""
    doc_slot, owner_slot = (
        pmod(xxhash64(name), lit(_FILTER_SLOTS)) for name in ("doc", owner)
    )
    return words.join(
        broadcast(rows.select(owner_slot.alias("slot")).distinct()),
        doc_slot == col("slot"),
        "left_semi",
    )


def with_excerpt(
    rows: DataFrame,
    words: DataFrame,
    owner: str,
    side: str,
    starts: Column,
    margin: int,
) -> DataFrame:
    """Add the ``owner`` document's excerpt around the ``starts`` array as ``<side>words``, and its offset as ``<side>from``."""
    return _with_excerpt(rows, words, owner, side, starts, margin, WORD_BYTES)


def _with_excerpt(
    rows: DataFrame,
    words: DataFrame,
    owner: str,
    side: str,
    starts: Column,
    margin: int,
    word_bytes: int,
) -> DataFrame:
    start = greatest(array_min(starts) - margin, lit(0))
    end = array_max(starts) + margin
    excerpt = substring("whole", start * word_bytes + 1, (end - start) * word_bytes)
    joined = join_large_table(
        rows, words.select("doc", "words").toDF(owner, "whole"), owner
    )
    return joined.withColumns({f"{side}from": start, f"{side}words": excerpt}).drop(
        "whole"
    )


def seed_tails() -> tuple[Column, Column]:
    """Unpack a pair's ``seeds`` into their tail positions in the document and in the source."""
    doc_tails = transform("seeds", lambda seed: shiftright(seed, 32))
    return doc_tails, transform("seeds", lambda seed: seed % (1 << 32))


def filter_candidate_pairs(
    pairs: DataFrame, words: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Keep the (``doc``, ``source``) pairs whose sketches share enough bigrams around their ``seeds``.

    Most pairs share a seed by chance and are dropped here without shuffling their words. Equal bigrams have equal
    sketches, so a pair that shares a passage is never dropped.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "words", _SKETCH_SLICE_BYTES):
            n_shared = n_shared_in_sketches(batch["words"], batch["source_words"])
            yield batch.select(schema.names).filter(n_shared >= matching.min_bigrams)

    def run_pass(pass_id: int) -> DataFrame:
        in_pass, (tails, source_tails) = (
            pmod(xxhash64("doc"), lit(n_passes)) == pass_id,
            seed_tails(),
        )
        rows = _with_excerpt(
            pairs.where(in_pass),
            sketches.where(in_pass),
            "doc",
            "",
            tails,
            matching.margin,
            1,
        )
        rows = _with_excerpt(
            rows, sketches, "source", "source_", source_tails, matching.margin, 1
        )
        return store(
            rows.drop("from", "source_from").mapInArrow(filter_batches, schema)
        )

    sketches = words.selectExpr("doc", "sketch AS words")
    schema = pairs.schema
    n_passes = _n_passes(pairs.count() * 4 * matching.margin, words)
    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def find_candidate_matches(
    runs: DataFrame,
    words: DataFrame,
    matching: MatchSettings,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc``, an earlier ``source``, their shared ``seeds`` at a site, and bounding ``boxes`` of recurring seeds.

    Each row of ``runs`` records that a seed occurs in ``doc`` at every tail position from ``low`` to ``high``.
    ``seeks`` is true for query rows and false for source rows. A box is stored as its minimum and maximum corners.
    Like a seed, a corner packs the document's tail position in the high bits and the source's in the low bits.

    Rows are assigned to tiles once, regardless of the number of passes. Queries with no earlier source at their
    site are excluded, as are sources with no later query.
    """

    site = xxhash64("first", floor(col("first_place") / (2 * SITE_WORDS))).alias("site")
    grouped_runs = runs.groupBy(
        site, "doc", "seeks", floor(col("low") / matching.margin).alias("stretch")
    )
    site_seeds = store(
        grouped_runs.agg(
            sort_array(collect_list(struct("first_place", "low", "high"))).alias(
                "seeds"
            )
        )
    )

    axis_filters = {"across": col("seeks"), "down": ~col("seeks")}
    tails = concat("seeds.low", "seeds.high")
    n_bytes = (array_max(tails) - array_min(tails) + 2 * matching.margin) * WORD_BYTES
    n_across, n_down = (
        ceil(count_if(condition) / tile_rows) for condition in axis_filters.values()
    )
    query_bytes, source_bytes = (
        F.sum(when(condition, n_bytes)) for condition in axis_filters.values()
    )
    totals = (
        n_across.alias("across"),
        n_down.alias("down"),
        (query_bytes * n_down + source_bytes * n_across).alias("n_bytes"),
    )
    first_source = F.min(when(~col("seeks"), col("doc"))).alias("first_source")
    last_query = F.max(when(col("seeks"), col("doc"))).alias("last_seeker")
    site_stats = store(
        site_seeds.groupBy("site")
        .agg(*totals, first_source, last_query)
        .where("first_source < last_seeker")
    )
    n_passes = _n_passes(site_stats.agg(F.sum("n_bytes")).first()[0] or 0, words)

    def assign_tiles(rows: DataFrame, axis: str) -> DataFrame:
        bucket = array(pmod(xxhash64("doc", "stretch"), col(axis)))
        all_buckets = sequence(lit(0), col(axis) - 1)
        return rows.withColumn(
            axis, explode(when(axis_filters[axis], bucket).otherwise(all_buckets))
        )

    eligible = join_large_table(site_seeds, site_stats, "site").where(
        "IF(seeks, doc > first_source, doc < last_seeker)"
    )
    assigned = assign_tiles(
        eligible.select(*site_seeds.columns, *axis_filters), "across"
    )
    assigned = store(
        assigned.withColumn("wave", pmod(xxhash64("site", "across"), lit(n_passes)))
    )
    release_tables(site_seeds, site_stats)

    def run_pass(pass_id: int) -> DataFrame:
        rows = assigned.where(col("wave") == pass_id)
        rows = assign_tiles(
            with_excerpt(
                rows,
                prefilter_words(words, rows, "doc"),
                "doc",
                "",
                tails,
                matching.margin,
            ),
            "down",
        )
        tiles = rows.select(
            xxhash64("site", *axis_filters).alias("tile"),
            "seeks",
            "doc",
            "seeds",
            "from",
            "words",
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", "doc", desc("seeks")
        )
        return store(
            sorted_tiles.mapInArrow(partial(_screen_tiles, matching=matching), _MATCH)
        )

    matches = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    release_tables(assigned)
    return matches


def _n_passes(n_bytes: int, words: DataFrame) -> int:
    """Return the number of passes needed to split ``n_bytes`` of excerpts so that no pass is larger than ``words``."""
    if n_bytes <= MIN_WAVE_BYTES:
        return 1
    return math.ceil(
        n_bytes / max(words.agg(F.sum(length("words"))).first()[0], MIN_WAVE_BYTES)
    )


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], matching: MatchSettings
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_group(batches, "tile", "words", SLICE_BYTES):
        n_seeds = tiles["seeds"].value_lengths().to_numpy().astype(int)
        for query_rows, source_rows in _find_bigram_candidates(
            tiles, matching.min_bigrams
        ):
            seed_pair_offsets = lengths_to_offsets(
                n_seeds[query_rows] * n_seeds[source_rows]
            )[:-1]
            for start, end in pairwise(
                run_bounds(seed_pair_offsets // _SEED_PAIRS_IN_MEMORY)
            ):
                rows, pairs = np.unique(
                    np.append(query_rows[start:end], source_rows[start:end]),
                    return_inverse=True,
                )
                yield _passage_seeds(tiles.take(rows), *pairs.reshape(2, -1), matching)


def _passage_seeds(
    rows: pa.RecordBatch,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    matching: MatchSettings,
) -> pa.RecordBatch:
    """Return the shared seeds that extend to a passage for each (query, source) pair of ``rows``."""
    n_seeds = rows["seeds"].value_lengths().to_numpy()
    seed_ids, low, high = (
        field.to_numpy() for field in rows["seeds"].flatten().flatten()
    )
    row_ids = np.repeat(np.arange(len(rows)), n_seeds)
    query_seeds = concat_ranges(
        lengths_to_offsets(n_seeds)[query_rows], n_seeds[query_rows]
    )
    index_keys = (row_ids << 32) + seed_ids
    probe_keys = (np.repeat(source_rows, n_seeds[query_rows]) << 32) + seed_ids[
        query_seeds
    ]
    starts = index_keys.searchsorted(probe_keys)
    counts = index_keys.searchsorted(probe_keys, "right") - starts
    seeds = np.stack([np.repeat(query_seeds, counts), concat_ranges(starts, counts)])

    data, bounds = flatten_bytes(rows["words"])
    excerpts = Excerpts(data.view("<u4"), bounds // WORD_BYTES, matching)
    positions = low - rows["from"].to_numpy()[row_ids]
    seeds = seeds[
        :,
        excerpts.have_passage(
            row_ids[seeds], positions[seeds], (low < high)[seeds].any(0)
        ),
    ]
    corners = np.stack(
        [(tails[seeds[0]] << 32) + tails[seeds[1]] for tails in (low, high)], axis=1
    )
    pair_bounds = run_bounds(row_ids[seeds[0]] * len(rows) + row_ids[seeds[1]])
    has_box = corners[:, 0] < corners[:, 1]
    boxes = list_array(
        list_array(corners[has_box].ravel(), 2 * np.arange(has_box.sum() + 1)),
        lengths_to_offsets(has_box)[pair_bounds],
    )
    docs = rows["doc"].to_numpy()[row_ids[seeds[:, pair_bounds[:-1]]]]
    return pa.record_batch(
        [*docs, list_array(corners[:, 0], pair_bounds), boxes],
        ["doc", "source", "seeds", "boxes"],
    )


def n_shared_bigrams(words: pa.Array, source_words: pa.Array) -> np.ndarray:
    """Return the size of the multiset intersection of bigram hashes for each pair of excerpts."""
    row_bits = len(words).bit_length()
    query_keys = _bigram_keys(words, row_bits) >> 1 << 1
    source_keys = _bigram_keys(source_words, row_bits) | 1
    return _n_matched(query_keys, source_keys, 64 - row_bits, len(words))


def n_shared_in_sketches(sketches: pa.Array, source_sketches: pa.Array) -> np.ndarray:
    """Return an upper bound on ``n_shared_bigrams`` for each pair, using one byte per word."""

    def pack_bigram_keys(excerpts: pa.Array) -> np.ndarray:
        data, bounds = flatten_bytes(excerpts)
        rows = np.repeat(
            np.arange(len(excerpts), dtype=np.uint32) << 8, np.diff(bounds)
        )
        return (((rows[:-1] | data[:-1]) << 8 | data[1:]) << 1)[rows[:-1] == rows[1:]]

    return _n_matched(
        pack_bigram_keys(sketches),
        pack_bigram_keys(source_sketches) | 1,
        17,
        len(sketches),
    )


def _n_matched(
    query_keys: np.ndarray, source_keys: np.ndarray, row_shift: int, n_rows: int
) -> np.ndarray:
    """Count one-to-one key matches per row, where an even query key ``k`` matches the odd source key ``k + 1``."""
    keys = np.sort(np.concatenate([query_keys, source_keys]))
    splits = np.flatnonzero((keys[:-1] ^ keys[1:]) == 1) + 1
    counts = np.minimum(
        splits - keys.searchsorted(keys[splits - 1]),
        keys.searchsorted(keys[splits], "right") - splits,
    )
    return np.bincount((keys[splits] >> row_shift).astype(int), counts, n_rows)


def _bigram_keys(excerpts: pa.Array, row_bits: int) -> np.ndarray:
    """Return one key per bigram, with the row index in the high bits and the bigram hash in the rest."""
    data, bounds = flatten_bytes(excerpts)
    rows = np.repeat(
        np.arange(len(excerpts), dtype=np.uint64) << (64 - row_bits),
        np.diff(bounds) // WORD_BYTES,
    )
    hashes = (
        np.ndarray(len(rows) - 1, "<u8", data, strides=(WORD_BYTES,)) * GOLDEN_GAMMA
    )
    return (rows[:-1] | (hashes >> row_bits))[rows[:-1] == rows[1:]]


def _find_bigram_candidates(
    tiles: pa.RecordBatch, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, earlier source) row indices within each tile, including all pairs sharing ``min_shared`` bigrams.

    A query's most frequent bigrams, such as those in the seed, are assumed to match. Only the rest are looked up.
    Each tile is sorted by document, with a document's query rows first, so earlier sources have lower row indices.
    """
    n_rows = len(tiles)
    row_bits = len(tiles).bit_length()
    docs = tiles["doc"].to_numpy()
    keys = np.sort(_bigram_keys(tiles["words"], row_bits))
    row_mask = (1 << row_bits) - 1
    if min_shared < 1:
        # Give all rows the same dummy bigram so that every pair in a tile is a candidate.
        keys = np.arange(n_rows, dtype=np.uint64) << (64 - row_bits)
        min_shared = 1
    rows = keys >> (64 - row_bits)
    # The nth occurrence of a bigram only matches its nth occurrence in another row of the same tile.
    hashes = mix64(
        (keys << row_bits) + _positions_in_runs(keys).astype(np.uint64) * GOLDEN_GAMMA
    )
    tokens = (
        (hashes ^ tiles["tile"].to_numpy().view(np.uint64)[rows])
        >> row_bits
        << row_bits
    ) | rows
    is_query = tiles["seeks"].to_numpy(zero_copy_only=False)[rows]
    query_tokens = np.sort(tokens[is_query])
    source_tokens = np.sort(tokens[~is_query])
    starts = source_tokens.searchsorted(query_tokens >> row_bits << row_bits)
    has_match = np.append(source_tokens, ~np.uint64(0))[starts] < query_tokens
    query_tokens = query_tokens[has_match]
    starts = starts[has_match]
    counts = source_tokens.searchsorted(query_tokens) - starts
    token_rows = (query_tokens & row_mask).astype(int)

    n_assumed = 2 * min_shared // 3
    rare = np.argsort((token_rows << 32) - counts)
    rare = rare[_positions_in_runs(token_rows[rare]) >= n_assumed]
    query_bounds = run_bounds(token_rows[rare])
    for start, end in pairwise(
        query_bounds[
            run_bounds(
                lengths_to_offsets(counts[rare])[query_bounds[:-1]]
                // _MATCHES_IN_MEMORY
            )
        ]
    ):
        chunk = rare[start:end]
        matched_rows = (
            source_tokens[concat_ranges(starts[chunk], counts[chunk])] & row_mask
        ).astype(int)
        pairs, n_shared = np.unique(
            np.repeat(token_rows[chunk] * n_rows, counts[chunk]) + matched_rows,
            return_counts=True,
        )
        query_rows, source_rows = np.divmod(
            pairs[n_shared >= min_shared - n_assumed], n_rows
        )
        yield query_rows[docs[source_rows] < docs[query_rows]], source_rows[
            docs[source_rows] < docs[query_rows]
        ]


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_bounds(values))
    return concat_ranges(np.zeros_like(run_lengths), run_lengths)
