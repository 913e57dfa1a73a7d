"""Remove passages that are exact or near duplicates of text in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    flatten,
    forall,
    inline,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playgauge.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    list_array,
    mix64,
    run_bounds,
    rebatch_by_size,
    sliding_reduce,
)
from playgauge.llm.chaining import align_passages
from playgauge.llm.corpus import (
    KEY,
    join_results,
    join_large_table,
    merge_spans,
    store,
    select_texts,
    unpack_row,
)
from playgauge.llm.holders import (
    find_earliest_runs,
    build_seed_postings,
    filter_postings,
)
from playgauge.llm.screening import (
    SEED,
    find_candidate_matches,
    filter_candidate_pairs,
    n_shared_bigrams,
    seed_tails,
    with_excerpt,
    prefilter_words,
)
from playgauge.llm.seeds import (
    MatchSettings,
    SharedSeeds,
    map_shared_seeds,
    encode_documents,
)
from playgauge.llm.words import word_spans
from playgauge.session import shuffle_partitions
from playgauge.sources.scratch import release_tables, scratch_scope

SLICE_BYTES = 1 << 18
# Each pass multiplies the number of candidate source documents per remaining seed by this factor.
HOLDER_GROWTH = 16
# Align large sets of pairs in batches, so that only one batch's excerpts are on disk at a time.
WAVE_PAIRS, MAX_WAVES = 80_000, 4

_PAIR = ["doc", "source"]
_FOUND = [*_PAIR, "start", "end", "source_start", "source_end", "edits"]
_PASSAGE = ["start", "end", "source_id", "source_start", "source_end", "edits"]
_LEADS = """doc long, pairs array<struct<source long, seeds array<long>>>,
    stretches array<struct<start long, end long>>,
    ends array<struct<first long, first_place long, place long, length long, n_rows long, recurs boolean>>,
    holdings array<struct<first long, site long, seeds long, runs binary>>"""


def remove_repeated_passages(
    docs: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Remove repeated passages from ``text`` and add the ``passages`` and ``n_words_removed`` columns.

    A passage shares a seed with its source regardless of where its edits fall. Each seed is joined to its earliest
    occurrence, so a passage in n documents costs n matches rather than n². The matches between a document and a
    source are chained and aligned, with no minimum match count. Each passage records its word span, ``source_id``,
    source span and number of ``edits``. It starts and ends on words that match the source.

    The earliest occurrences of a passage's seeds may be in documents that contain only fragments of it. Shared
    seeds that span ``min_words`` are therefore matched against the other documents containing them, until they are
    removed or no candidates remain. A final exact-match pass handles every remaining run of ``min_words`` words
    whose seeds are all shared. Afterwards, no such input run remains, even partially, in more than one document.

    Repeats within a single document are kept. Null, empty and short texts are unchanged, and long texts are not
    truncated. See ``corpus`` for the handling of null ids, duplicate rows and other columns.
    """
    with scratch_scope(docs.sparkSession) as keep:
        words = encode_documents(select_texts(docs))
        candidates = map_shared_seeds(
            words,
            matching,
            partial(_collect_seed_candidates, matching=matching),
            _LEADS,
        )
        pairs = filter_candidate_pairs(
            candidates.select("doc", inline("pairs")), words, matching
        )
        aligned = _align_in_waves(
            pairs.withColumn("boxes", array().cast("array<array<long>>")),
            words,
            matching,
        )
        aligned = _align_with_other_sources(aligned, candidates, words, matching)

        ngram_seeds = store(
            _uncovered_ngram_seeds(candidates, aligned, words, matching.min_words)
        )
        shared_ngrams = store(_filter_cross_document_seeds(ngram_seeds))
        passages = aligned.unionByName(
            _exact_passages(
                _join_earliest_occurrence(shared_ngrams), matching.min_words
            )
        )
        with_source_ids = join_large_table(
            passages, words.selectExpr("doc AS source", "id AS source_id"), "source"
        )
        doc_passages = with_source_ids.groupBy("doc").agg(
            sort_array(collect_set(struct(*_PASSAGE))).alias("passages")
        )
        results = keep(
            store(
                join_large_table(doc_passages, words.select("doc", *KEY), "doc").drop(
                    "doc"
                )
            )
        )

    text = col("row.text")
    # Mark the UDF nondeterministic so the optimizer doesn't inline it into a later filter and evaluate it twice.
    remove_spans_udf = arrow_udf(
        _remove_word_spans, "text string, n_words long"
    ).asNondeterministic()
    cleaned = remove_spans_udf(
        when(col("passages").isNotNull(), text), "passages.start", "passages.end"
    )
    return unpack_row(
        join_results(docs, results).withColumn("cut", cleaned),
        text=coalesce("cut.text", text),
        n_words_removed=zeroifnull("cut.n_words"),
        passages=coalesce("passages", array()),
    )


def _collect_seed_candidates(shared: SharedSeeds, matching: MatchSettings) -> pa.Table:
    """Return one row per document with lists of its candidate pairs, shared spans, probe seeds and postings."""
    docs = np.unique(shared.doc)

    def group_by_document(entry_docs: np.ndarray, fields: dict) -> pa.Array:
        bounds = np.append(np.searchsorted(entry_docs, docs), len(entry_docs))
        return list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), bounds
        )

    builders = {
        "pairs": _earliest_pairs,
        "stretches": _shared_spans,
        "ends": _select_probe_seeds,
        "holdings": _source_postings,
    }
    return pa.table(
        {
            "doc": docs,
            **{
                name: group_by_document(*build(shared, matching))
                for name, build in builders.items()
            },
        }
    )


def _earliest_pairs(
    shared: SharedSeeds, matching: MatchSettings
) -> tuple[np.ndarray, dict]:
    """Return each document's sources, with the start offsets of the seed tails in both documents.

    A contiguous run of seeds is represented by its endpoints.
    """
    head, _ = matching.seed_shape
    doc, position, _, source, source_position = (
        column[shared.source < shared.doc] for column in shared
    )
    x = (position + 1) // 2 + head
    y = (source_position + 1) // 2 + head
    order = np.lexsort((y - x, source, doc))
    continues_run = (np.diff(np.stack([doc, source, y - x])[:, order]) == 0).all(0) & (
        np.diff(x[order]) <= 1
    )
    is_endpoint = np.ones(len(order), bool)
    is_endpoint[1:-1] = ~(continues_run[1:] & continues_run[:-1])
    endpoints = order[is_endpoint]
    bounds = np.union1d(run_bounds(doc[endpoints]), run_bounds(source[endpoints]))
    pair_starts = endpoints[bounds[:-1]]
    return doc[pair_starts], {
        "source": source[pair_starts],
        "seeds": list_array((x[endpoints] << 32) + y[endpoints], bounds),
    }


def _shared_spans(
    shared: SharedSeeds, matching: MatchSettings
) -> tuple[np.ndarray, dict]:
    """Find spans of at least ``min_words`` where every plain seed is shared. Exact repeats can only occur there."""
    is_plain = shared.place % 2 == 0
    doc = shared.doc[is_plain]
    starts = shared.place[is_plain] // 2
    bounds = np.union1d(run_bounds(doc), run_bounds(starts - np.arange(len(starts))))
    start = starts[bounds[:-1]]
    end = starts[bounds[1:] - 1] + sum(matching.seed_shape)
    is_long_enough = end - start >= matching.min_words
    return doc[bounds[:-1]][is_long_enough], {
        "start": start[is_long_enough],
        "end": end[is_long_enough],
    }


def _spanning_seed_mask(
    shared: SharedSeeds, matching: MatchSettings, n_words: int
) -> np.ndarray:
    """Return a mask of seeds that occur more than twice and can be the rarer of two seeds spanning ``n_words``.

    A source containing both seeds is found through the rarer one, which avoids an all-pairs comparison of
    documents that share only a short, common line.
    """
    (head, tail), mask = matching.seed_shape, shared.n_rows > 2
    doc, position, n_rows = (column[mask] for column in shared[:3])
    max_distance = int(2 * matching.min_words / matching.min_identity)
    starts = position // 2
    bounds = run_bounds(doc)
    # Concatenate the documents with enough padding that no seed's window overlaps another document.
    offsets = (
        lengths_to_offsets(starts[bounds[1:] - 1] + max_distance + 1) + max_distance
    )
    indices = starts + np.repeat(offsets[:-1], np.diff(bounds))
    counts = np.zeros(offsets[-1] + 1, np.uint32)
    np.maximum.at(counts, indices, n_rows.astype(np.uint32))

    min_distance = max(n_words - head - tail - 1, 0)
    max_counts = sliding_reduce(np.maximum, counts, max_distance - min_distance + 1)
    mask[np.flatnonzero(mask)] = (
        np.maximum(
            max_counts[indices - max_distance], max_counts[indices + min_distance]
        )
        >= n_rows
    )
    return mask


def _source_postings(
    shared: SharedSeeds, matching: MatchSettings
) -> tuple[np.ndarray, dict]:
    """Build the seed postings used to look up sources, allowing for a source span shorter than the passage."""
    should_index = _spanning_seed_mask(
        shared, matching, int(matching.min_words * matching.min_identity)
    )
    return build_seed_postings(
        SharedSeeds(*(column[should_index] for column in shared))
    )


def _select_probe_seeds(
    shared: SharedSeeds, matching: MatchSettings
) -> tuple[np.ndarray, dict]:
    """Select the passage-spanning seeds used to probe for other sources, keyed by their ``first`` occurrence.

    Entries are run-length encoded. Each represents either ``length`` equally frequent seeds that are consecutive
    both in this document and at their first occurrence or, if ``recurs`` is set, one seed repeated ``length``
    times in a row.
    """
    is_probe = _spanning_seed_mask(shared, matching, matching.min_words) & (
        shared.source < shared.doc
    )
    doc, position, n_rows, first_doc, first_position = (
        column[is_probe] for column in shared
    )
    run_lengths = np.diff(run_bounds(first_position))
    is_boundary = np.zeros(len(doc) + 1, bool)
    is_repeat = np.repeat(run_lengths > 1, run_lengths)
    run_key = np.where(is_repeat, first_position, first_position - position)
    for column in (
        doc,
        position - np.arange(len(doc)),
        first_doc,
        run_key,
        n_rows,
        is_repeat,
    ):
        is_boundary[run_bounds(column)] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    fields = dict(
        first=first_doc[starts],
        first_place=first_position[starts],
        place=position[starts],
        length=np.diff(bounds),
    )
    return doc[starts], {
        **fields,
        "n_rows": n_rows[starts],
        "recurs": is_repeat[starts],
    }


def _explode_probe_seeds(ends: DataFrame, keep_collapsed: Column) -> DataFrame:
    """Explode the runs from ``_select_probe_seeds`` into one row per seed, except where ``keep_collapsed`` is true."""
    seeds = ends.withColumn("whole", keep_collapsed).withColumn(
        "step", F.expr("explode(sequence(0, IF(whole, 0, length - 1)))")
    )
    seed_exprs = dict(
        place="place + step",
        first_place="first_place + IF(recurs, 0, step)",
        length="IF(whole, length, 1)",
    )
    return seeds.withColumns(
        {name: F.expr(expr) for name, expr in seed_exprs.items()}
    ).drop("whole", "step")


def _align_with_other_sources(
    aligned: DataFrame, candidates: DataFrame, words: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Extend ``aligned`` by matching uncovered seeds against the other earlier documents that contain them.

    Each pass splits a seed's documents into more groups and tries the earliest in each; the last pass tries them
    all. A seed repeated at consecutive words uses one source document for the whole run.
    """
    n_groups = 1
    max_seed_length = sum(matching.seed_shape) + 1
    start = shiftright("place", 1)
    end = shiftright(col("place") + col("length"), 1) + sum(matching.seed_shape)
    is_uncovered = ~coalesce(
        exists("removed", lambda span: (span[0] <= start) & (end <= span[1])),
        lit(False),
    )
    is_disjoint = coalesce(
        forall("removed", lambda span: (span[1] <= start) | (end <= span[0])), lit(True)
    )

    seeds, postings = (
        candidates.select("doc", inline(name)) for name in ("ends", "holdings")
    )
    newly_aligned = aligned
    while True:
        uncovered = _with_removed_spans(
            seeds.where(col("n_rows") > n_groups), newly_aligned, max_seed_length
        ).where(is_uncovered)
        seeds = store(
            _explode_probe_seeds(uncovered, col("recurs") & is_disjoint)
            .where(is_uncovered)
            .drop("removed")
        )
        if seeds.isEmpty():
            return aligned
        postings = store(filter_postings(postings, seeds))
        source_runs = find_earliest_runs(
            postings, seeds, n_groups, n_groups * HOLDER_GROWTH, matching
        )
        if source_runs is None:
            return aligned
        n_groups *= HOLDER_GROWTH
        probe_runs = _collapse_seed_runs(seeds, matching).withColumn("seeks", lit(True))
        runs = source_runs.withColumn("seeks", lit(False)).unionByName(probe_runs)
        pairs = store(
            _group_matches_by_pair(find_candidate_matches(runs, words, matching))
        )
        newly_aligned = _align_in_waves(
            pairs, words, matching, shuffle_partitions(words.sparkSession)
        )
        aligned = aligned.union(newly_aligned)
        release_tables(pairs)


def _collapse_seed_runs(seeds: DataFrame, matching: MatchSettings) -> DataFrame:
    """Collapse consecutive repeats of a seed into one row with its first (``low``) and last (``high``) tail offsets."""
    group_cols, (head, _) = ["doc", *SEED], matching.seed_shape
    low, high = (
        shiftright(col("place") + n_seeds, 1) + head for n_seeds in (1, col("length"))
    )
    spans = seeds.select(*group_cols, low.alias("start"), (high + 1).alias("end"))
    return merge_spans(spans, group_cols).selectExpr(
        *group_cols, "start AS low", "end - 1 AS high"
    )


def _group_matches_by_pair(matches: DataFrame) -> DataFrame:
    """Group matches by document pair, collecting match corners as ``seeds`` and multi-seed matches as ``boxes``."""
    pairs = matches.groupBy(*_PAIR).agg(
        *(flatten(collect_list(name)).alias(name) for name in ("seeds", "boxes"))
    )
    return pairs.withColumn("seeds", array_union("seeds", flatten("boxes")))


def _filter_cross_document_seeds(seeds: DataFrame) -> DataFrame:
    """Keep the seeds whose ``key`` occurs in more than one document."""
    keys = seeds.groupBy("key").agg((F.min("doc") < F.max("doc")).alias("is_shared"))
    return join_large_table(seeds, store(keys.where("is_shared").select("key")), "key")


def _join_earliest_occurrence(seeds: DataFrame) -> DataFrame:
    """Join each seed to its earliest occurrence as the source, keeping only matches with an earlier document."""
    source = struct(col("doc").alias("source"), col("start").alias("source_start"))
    earliest = store(
        seeds.groupBy("key").agg(F.min(source).alias("first")).select("key", "first.*")
    )
    return join_large_table(seeds, earliest, "key").where("source < doc")


def _align_in_waves(
    pairs: DataFrame,
    words: DataFrame,
    matching: MatchSettings,
    n_tasks: int | None = None,
) -> DataFrame:
    """Align ``pairs`` in batches and return their passages.

    Set ``n_tasks`` to repartition pairs that are small but slow to align.
    """
    n_batches = min(pairs.count() // WAVE_PAIRS + 1, MAX_WAVES)
    batches = (
        pairs.where(pmod(xxhash64("doc"), lit(n_batches)) == batch_id)
        for batch_id in range(n_batches)
    )
    return reduce(
        DataFrame.union,
        [store(_chain_and_align(batch, words, matching, n_tasks)) for batch in batches],
    )


def _chain_and_align(
    pairs: DataFrame, words: DataFrame, matching: MatchSettings, n_tasks: int | None
) -> DataFrame:
    (_, k), min_words, min_identity = (
        matching.seed_shape,
        matching.min_words,
        matching.min_identity,
    )

    def align_pair(pair: dict) -> Iterator[tuple[int, ...]]:
        text, source = (
            np.frombuffer(pair[side], "<u4") for side in ("words", "source_words")
        )
        x, y = pair["from"], pair["source_from"]
        seeds = (
            ((seed >> 32) - x, (seed & 0xFFFFFFFF) - y)
            for seed in _with_box_edge_seeds(pair["seeds"], pair["boxes"])
        )
        for start, end, *source_span, edits in align_passages(
            text, source, seeds, k, min_identity, min_words
        ):
            yield pair["doc"], pair["source"], x + start, x + end, y + source_span[
                0
            ], y + source_span[1], edits

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "words", SLICE_BYTES):
            candidates = batch.filter(
                n_shared_bigrams(batch["words"], batch["source_words"])
                >= matching.min_bigrams
            )
            if passages := [
                passage
                for pair in candidates.to_pylist()
                for passage in align_pair(pair)
            ]:
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*passages)], _FOUND
                )

    starts, source_starts = seed_tails()
    doc_words, source_words = (
        prefilter_words(words, pairs, key_col) for key_col in _PAIR
    )
    with_doc_excerpt = with_excerpt(
        pairs, doc_words, "doc", "", starts, matching.margin
    )
    with_both_excerpts = with_excerpt(
        with_doc_excerpt,
        source_words,
        "source",
        "source_",
        source_starts,
        matching.margin,
    )
    partitioned = (
        with_both_excerpts.repartition(n_tasks, *_PAIR)
        if n_tasks
        else with_both_excerpts
    )
    return partitioned.mapInArrow(
        align_partition, ", ".join(f"{name} long" for name in _FOUND)
    )


def _with_box_edge_seeds(seeds: list[int], boxes: list[list[int]]) -> list[int]:
    """Return the sorted union of ``seeds`` and the seeds on the edges of ``boxes``.

    Each diagonal of a box is represented by its endpoints.
    """
    all_seeds, step = set(seeds), 1 << 32
    for low, high in boxes:
        width = (high - low) % step
        all_seeds.update(range(low, high + 1, step), range(low + width, high + 1, step))
        all_seeds.update(range(low, low + width), range(high - width, high))
    return sorted(all_seeds)


def _with_removed_spans(
    rows: DataFrame, aligned: DataFrame, min_overlap: int = 0
) -> DataFrame:
    """Add a ``removed`` column with the spans removed from each row's document so far, or null if there are none.

    Spans that overlap by at least ``min_overlap`` words are merged.
    """
    spans = merge_spans(
        aligned.select("doc", "start", (col("end") - min_overlap).alias("end")), ["doc"]
    )
    removed = spans.groupBy("doc").agg(
        collect_list(array("start", col("end") + min_overlap)).alias("removed")
    )
    return join_large_table(rows, removed, "doc", "left")


def _uncovered_ngram_seeds(
    candidates: DataFrame, aligned: DataFrame, words: DataFrame, ngram_size: int
) -> DataFrame:
    """Return a seed for each word n-gram in a shared span that is not fully covered by aligned passages."""

    def hash_uncovered_ngrams(row: dict) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(row["words"], "<u4")
        keep_mask = np.ones(len(codes), bool)
        in_shared_span = np.zeros(max(len(codes) - ngram_size + 1, 0), bool)
        for start, end in row["removed"] or ():
            keep_mask[start:end] = False
        for span in row["stretches"]:
            in_shared_span[span["start"] : span["end"] - ngram_size + 1] = True
        starts = np.flatnonzero(
            in_shared_span & sliding_reduce(np.maximum, keep_mask, ngram_size)
        )
        return (
            ngram_hashes(mix64(codes.astype(np.uint64)), ngram_size)[starts].view(
                np.int64
            ),
            starts,
        )

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "words", SLICE_BYTES):
            hashes, starts = zip(*map(hash_uncovered_ngrams, batch.to_pylist()))
            seed_docs = np.repeat(
                batch["doc"].to_numpy(), [len(doc_starts) for doc_starts in starts]
            )
            yield pa.record_batch(
                [seed_docs, np.concatenate(hashes), np.concatenate(starts)],
                ["doc", "key", "start"],
            )

    shared_spans = candidates.select("doc", "stretches").where("size(stretches) > 0")
    candidate_words = prefilter_words(words.select("doc", "words"), shared_spans, "doc")
    words_with_spans = _with_removed_spans(
        join_large_table(candidate_words, shared_spans, "doc"), aligned
    )
    return words_with_spans.mapInArrow(generate_seeds, "doc long, key long, start long")


def _exact_passages(matches: DataFrame, ngram_size: int) -> DataFrame:
    shift = col("source_start") - col("start")
    spans = merge_spans(
        matches.withColumns({"shift": shift, "end": col("start") + ngram_size}),
        [*_PAIR, "shift"],
    )
    source_span_cols = {
        f"source_{name}": col(name) + col("shift") for name in ("start", "end")
    }
    return spans.withColumns({**source_span_cols, "edits": lit(0)}).select(*_FOUND)


def _remove_word_spans(
    originals: pa.Array, starts: pa.Array, ends: pa.Array
) -> pa.Array:
    """Remove the given word spans and their trailing punctuation from each text, preserving nulls."""
    results = [None] * len(originals)
    for row in np.flatnonzero(originals.is_valid()):
        text_bytes = originals[row].as_buffer().to_pybytes()
        word_starts = word_spans(originals.slice(row, 1))[0]
        keep_mask = np.ones(len(word_starts), bool)
        for start, end in zip(starts[row].as_py(), ends[row].as_py()):
            keep_mask[start:end] = False
        bounds = run_bounds(keep_mask)
        offsets = np.concatenate([[0], word_starts[1:], [len(text_bytes)]])[bounds]
        cleaned = b"".join(
            text_bytes[offsets[run] : offsets[run + 1]]
            for run in np.flatnonzero(keep_mask[bounds[:-1]])
        )
        results[row] = (cleaned.decode(), len(keep_mask) - int(keep_mask.sum()))
    return pa.array(results, pa.struct({"text": pa.string(), "n_words": pa.int64()}))
