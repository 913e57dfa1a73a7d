"""Generate seeds that are guaranteed to hit every repeated passage, and find those that occur more than once.

Two seeds of equal length start at every word: a contiguous seed, and a gapped seed that skips the word between its
head and tail. Both are hashed the same way, so a seed tolerates a substitution, insertion or deletion at that point.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from playgauge.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_1,
    binary_array,
    flatten_bytes,
    concat_ranges,
    run_bounds,
    rebatch_by_size,
    sort_hashes,
)
from playgauge.llm.corpus import KEY, store
from playgauge.llm.words import word_hashes
from playgauge.sources.scratch import release_tables

BLOCK_BYTES = 1 << 20
WORD_BYTES = 4
SHARD_WORDS = 1 << 18
# Maximum number of passes for the seed shuffle, which is split so that only one pass is on disk at a time.
MAX_PASSES = 6
# Maximum number of passes for joining the lookup results, which are fewer, back to their blocks' words.
MAX_RETURN_PASSES = 2

# A seed is identified by its document's row within the block and its ``place``: 2 * start, plus 1 if it is gapped.
_OCCURRENCE_FIELDS = [("row", "<u2"), ("place", "<i4"), ("n_rows", "<u4")]
_POSTING_DTYPE = np.dtype([("key", "<u8"), *_OCCURRENCE_FIELDS])
_LOOKUP_RESULT_DTYPE = np.dtype(
    [*_OCCURRENCE_FIELDS, ("source_place", "<i4"), ("source", "<i8")]
)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds that define a repeated passage.

    A passage has at least ``min_words`` words and differs from its source by at most ``1 - min_identity`` edits per word.
    """

    min_words: int = 50
    min_identity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_identity < 1 or not self.seed_shape:
            raise ValueError(
                "min_identity must lie between 0 and 1, and leave a seed of two words in min_words."
            )

    @property
    def margin(self) -> int:
        """Number of words to compare on each side of the shared seeds."""
        return 2 * self.min_words

    @property
    def min_bigrams(self) -> int:
        """Minimum number of bigrams a passage shares with its source, given that an edit changes at most two."""
        return math.ceil(self.min_words * (2 * self.min_identity - 1) - 1 - 1e-9)

    @cached_property
    def seed_shape(self) -> tuple[int, int] | None:
        """Head and tail lengths, in words, of the longest seed that every passage must share with its source.

        Edits split a passage into runs of matching words. If no seed is shared, every run is shorter than a seed,
        and a run as long as the tail can only follow one shorter than the head. A shape is valid if these limits
        leave too few matching words to form a passage.
        """
        max_edits = self.min_words * (1 - self.min_identity) + 1e-9
        for size in range(self.min_words, 1, -1):
            for head in range(1, size):
                mean_run = max(size - head - 1, (head + size - 2) / 2)
                if size - 1 + max_edits * mean_run < self.min_words - max_edits:
                    return head, size - head
        return None


class SharedSeeds(NamedTuple):
    """A block's repeated seeds in text order, each with its corpus frequency and first occurrence."""

    doc: np.ndarray
    place: np.ndarray
    n_rows: np.ndarray
    source: np.ndarray
    source_place: np.ndarray


def encode_documents(rows: DataFrame) -> DataFrame:
    """Hash each document's ``words`` and assign a ``doc`` id in corpus order. ``block`` is the first id in its block.

    ``sketch`` holds one byte of each word hash, which is enough to distinguish most unrelated texts.
    """

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", BLOCK_BYTES):
            hashes, bounds = word_hashes(batch["text"])
            with_block = batch.select([*KEY, "doc"]).append_column(
                "block", pa.repeat(batch["doc"][0], len(batch))
            )
            with_words = with_block.append_column(
                "words", binary_array(hashes.astype("<u4"), bounds)
            )
            yield with_words.append_column(
                "sketch", binary_array(hashes.astype(np.uint8), bounds)
            )

    sorted_docs = (
        rows.repartitionByRange(*KEY).dropDuplicates(KEY).sortWithinPartitions(*KEY)
    )
    indexed_docs = sorted_docs.withColumn("doc", monotonically_increasing_id())
    schema = "id long, tag long, doc long, block long, words binary, sketch binary"
    return store(indexed_docs.mapInArrow(encode_words, schema))


def map_shared_seeds(
    words: DataFrame,
    matching: MatchSettings,
    func: Callable[[SharedSeeds], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the repeated seeds in each block of ``words`` and return the materialised results.

    Each block deduplicates its seeds before they are sharded by hash, so frequent seeds do not cause skew.
    """
    shape, words = matching.seed_shape, words.select("doc", "block", "words")

    def process_block(block: pa.Table, payloads: pa.Table) -> pa.Table:
        if not len(payloads):
            return func(
                SharedSeeds(*[np.zeros(0, np.int64)] * len(SharedSeeds._fields))
            )
        seeds = _Seeds(block.sort_by("doc").combine_chunks().to_batches()[0], shape)
        matches = np.concatenate(
            [
                _deserialise_results(payload)
                for payload in payloads["parcel"].to_pylist()
            ]
        ).view(_LOOKUP_RESULT_DTYPE)
        slots, match_indices = seeds.equal_to(
            2 * seeds.bounds[matches["row"]] + matches["place"]
        )
        rows, positions = seeds.located(slots)
        match_columns = (
            matches[name].astype(int)[match_indices] for name in SharedSeeds._fields[2:]
        )
        return func(
            SharedSeeds(block["block"][0].as_py() + rows, positions, *match_columns)
        )

    (n_bytes,) = words.agg(F.sum(length("words"))).first()
    n_shards = (n_bytes or 0) // (WORD_BYTES * SHARD_WORDS) + 1
    n_passes = min(n_shards, MAX_PASSES)
    postings = (
        _build_postings(words, shape, pass_id, n_passes, math.ceil(n_shards / n_passes))
        for pass_id in range(n_passes)
    )
    lookups = [
        store(
            df.groupBy("shard").applyInArrow(
                _lookup_repeated_seeds, "block long, parcel binary"
            )
        )
        for df in postings
    ]
    inputs = (words, reduce(DataFrame.union, lookups))
    n_return_passes = min(n_passes, MAX_RETURN_PASSES)
    results = []
    for pass_id in range(n_return_passes):
        in_pass = pmod(xxhash64("block"), lit(n_return_passes)) == pass_id
        grouped_words, grouped_lookups = (
            df.where(in_pass).groupBy("block") for df in inputs
        )
        results.append(
            store(
                grouped_words.cogroup(grouped_lookups).applyInArrow(
                    process_block, schema
                )
            )
        )
    release_tables(*lookups)
    return reduce(DataFrame.union, results)


class _Seeds:
    """The seeds of one block. A slot is a seed's encoded position in the block's concatenated texts."""

    def __init__(self, block: pa.RecordBatch, shape: tuple[int, int]):
        (self.head, self.tail), (data, bounds) = shape, flatten_bytes(block["words"])
        self.bounds = bounds // WORD_BYTES
        self.rows = block["doc"].to_numpy() - block["block"].to_numpy()
        self.words = np.append(data.view("<u4"), np.zeros(sum(shape) + 1, "<u4"))
        doc_lengths = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(block), dtype=np.int32), doc_lengths)
        n_invalid = np.minimum(2 * doc_lengths, 2 * sum(shape) - 1)
        self.fits = np.ones(2 * self.bounds[-1], bool)
        self.fits[concat_ranges(2 * self.bounds[1:] - n_invalid, n_invalid)] = False

    def of_wave(self, pass_id: int, n_passes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the seed keys and slots for one pass. Partitioning by head avoids fully hashing the other seeds."""
        head_hashes = np.zeros(self.bounds[-1], np.uint32)
        for offset in range(self.head):
            head_hashes += self.words[offset:][: len(head_hashes)]
            head_hashes *= np.uint32(GOLDEN_GAMMA >> 32)
        starts = np.flatnonzero((head_hashes >> 16) * n_passes >> 16 == pass_id)
        slots = np.stack([2 * starts, 2 * starts + 1], axis=1).ravel()
        is_valid = self.fits[slots]
        return self._keys(starts)[is_valid], slots[is_valid]

    def equal_to(self, query_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted slots of all seeds matching one in ``query_slots``, and each match's index in that array."""
        keys = self._keys(slice(self.bounds[-1]))
        match_indices = np.full(len(self.fits), -1)
        query_keys = keys[query_slots]
        shift = 64 - (8 * len(keys)).bit_length()
        hash_filter = np.zeros(1 << (64 - shift), bool)
        (
            hash_filter[(query_keys >> shift).view(np.int64)],
            match_indices[query_slots],
        ) = True, np.arange(len(query_slots))
        candidates = np.flatnonzero(
            hash_filter[(keys >> shift).view(np.int64)]
            & self.fits
            & (match_indices < 0)
        )
        sorted_keys, order = sort_hashes(query_keys)
        nearest = order[sorted_keys.searchsorted(keys[candidates]) % len(order)]
        match_indices[candidates] = np.where(
            query_keys[nearest] == keys[candidates], nearest, -1
        )
        slots = np.flatnonzero(match_indices >= 0)
        return slots, match_indices[slots]

    def located(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each slot to its document's row and its encoded position (``place``) in that document."""
        doc_indices = self.owners[slots >> 1].astype(int)
        return self.rows[doc_indices], slots - 2 * self.bounds[doc_indices]

    def _keys(self, starts: np.ndarray | slice) -> np.ndarray:
        """Return the hash keys of the contiguous and gapped seeds at each start position."""

        def update_hashes(
            keys: np.ndarray, first_offset: int, n_words: int
        ) -> np.ndarray:
            for offset in range(first_offset, first_offset + n_words):
                keys = (keys + self.words[offset:][starts]) * MIX_1
                keys ^= keys >> 32
            return keys

        head_hashes = update_hashes(GOLDEN_GAMMA, 0, self.head)
        return np.stack(
            [update_hashes(head_hashes, self.head + gap, self.tail) for gap in (0, 1)],
            axis=1,
        ).ravel()


def _build_postings(
    words: DataFrame, shape: tuple[int, int], pass_id: int, n_passes: int, n_shards: int
) -> DataFrame:
    """Pack one pass's distinct seeds, with their first occurrences and counts, into one payload per block and shard."""

    def build_block_postings(block: pa.RecordBatch) -> pa.RecordBatch:
        seeds = _Seeds(block, shape)
        keys, slots = seeds.of_wave(pass_id, n_passes)
        keys, order = sort_hashes(keys)
        key_bounds = run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        first_slots = slots[order[key_bounds[:-1]]]
        postings = np.rec.fromarrays(
            [keys, *seeds.located(first_slots), np.diff(key_bounds)], _POSTING_DTYPE
        )
        shards = ((keys >> 32) * n_shards >> 32).view(np.int64)
        bounds = run_bounds(shards)
        columns = [
            shards[bounds[:-1]],
            pa.repeat(block["block"][0], len(bounds) - 1),
            binary_array(postings, bounds),
        ]
        return pa.record_batch(columns, ["shard", "block", "parcel"])

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = run_bounds(batch["block"].to_numpy())
            for start, size in zip(bounds, np.diff(bounds)):
                yield build_block_postings(batch.slice(start, size).sort_by("doc"))

    return words.mapInArrow(emit_postings, "shard long, block long, parcel binary")


def _lookup_repeated_seeds(shard: pa.Table) -> pa.Table:
    """Return one payload per block listing its repeated seeds, with their total counts and earliest occurrences."""
    shard = shard.sort_by("block")
    data, bounds = flatten_bytes(shard["parcel"].combine_chunks())
    postings = data.view(_POSTING_DTYPE)
    blocks = np.repeat(
        shard["block"].to_numpy(), np.diff(bounds) // _POSTING_DTYPE.itemsize
    )
    keys, order = sort_hashes(postings["key"].copy())
    same_key = np.pad(keys[1:] == keys[:-1], 1)
    repeated = order[same_key[1:] | same_key[:-1] | (postings["n_rows"] > 1)[order]]

    postings = postings.take(repeated)
    blocks = blocks[repeated]
    key_bounds = run_bounds(postings["key"])
    docs = blocks + postings["row"]

    def aggregate_over_key(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reducer.reduceat(values, key_bounds[:-1]), np.diff(key_bounds))

    source = aggregate_over_key(np.minimum, docs)
    source_place = aggregate_over_key(
        np.minimum, np.where(docs == source, postings["place"], np.iinfo(np.int32).max)
    )
    n_rows = aggregate_over_key(np.add, postings["n_rows"].astype(int)).clip(
        max=np.iinfo(np.uint32).max
    )
    results = np.rec.fromarrays(
        [postings["row"], postings["place"], n_rows, source_place, source],
        _LOOKUP_RESULT_DTYPE,
    )
    _, block_order = sort_hashes(repeated.view(np.uint64) << 32)
    bounds = run_bounds(blocks[block_order])
    rows = (
        np.asarray(results)
        .view(np.uint8)
        .reshape(-1, _LOOKUP_RESULT_DTYPE.itemsize)[block_order]
    )
    payloads = pa.array(
        [_serialise_results(rows[start:end]) for start, end in pairwise(bounds)],
        pa.binary(),
    )
    return pa.table([blocks[block_order[bounds[:-1]]], payloads], ["block", "parcel"])


def _serialise_results(rows: np.ndarray) -> bytes:
    """Serialise lookup results as a row count plus bytes compressed column-wise, since most columns vary little."""
    return len(rows).to_bytes(4) + pa.compress(rows.T.ravel(), "zstd", asbytes=True)


def _deserialise_results(payload: bytes) -> np.ndarray:
    columns = pa.decompress(
        payload[4:],
        int.from_bytes(payload[:4]) * _LOOKUP_RESULT_DTYPE.itemsize,
        "zstd",
        asbytes=True,
    )
    return (
        np.frombuffer(columns, np.uint8)
        .reshape(_LOOKUP_RESULT_DTYPE.itemsize, -1)
        .T.ravel()
    )
