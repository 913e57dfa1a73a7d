"""Pack documents into training sequences by concatenating all token ids and splitting at fixed intervals."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from playgauge.llm.arrays import binary_array, lengths_to_offsets, rebatch_by_size
from playgauge.llm.byte_pairs import TextEncoder
from playgauge.llm.corpus import let, or_empty, store
from playgauge.sources.local import local_frame

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
SLICE_BYTES = 2 << 20


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise documents and split them at sequence boundaries, returning one row per piece.

    The first pass tokenises and stores each document's offset within its partition. The per-partition token
    totals give each partition's offset in the global token stream, and the second pass splits the documents.
    Token data is never shuffled, and every sequence but the last is full. Documents are packed in input order;
    sort or shuffle the input to change it.

    Columns: ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``ids`` (little-endian
    uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only ``end_id``,
    and a long text spans multiple sequences. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    tokens = store(
        _tokenise(docs, Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    )
    partition_totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets = zip(
        [part for part, _ in partition_totals],
        lengths_to_offsets([total for _, total in partition_totals]),
    )
    with_offsets = tokens.join(
        broadcast(
            local_frame(docs.sparkSession, offsets, "part int, part_offset long")
        ),
        "part",
    )

    doc_start = col("part_offset") + col("place")
    doc_end = doc_start + col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        piece_start = greatest(doc_start, sequence_id * sequence_length)
        length = least(doc_end, (sequence_id + 1) * sequence_length) - piece_start
        return struct(
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            substring(
                ids, (piece_start - doc_start) * ID_BYTES + 1, length * ID_BYTES
            ).alias("ids"),
            col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (piece_start % sequence_length).alias("offset"),
        )

    sequence_ids = sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    pieces = let(
        col("ids"),
        lambda ids: transform(
            sequence_ids, lambda sequence_id: build_piece(ids, sequence_id)
        ),
    )
    return with_offsets.select("doc_id", inline(pieces))


def assemble(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble the pieces from ``pack`` into one row per sequence.

    Columns: ``sequence_id``, ``ids``, ``n_tokens``, ``n_padding`` and the piece ``boundaries``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    ids_hex = array_join(transform("pieces", lambda piece: F.hex(piece["ids"])), "")
    padding_hex = repeat(
        lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_padding.cast("int")
    )
    return sequences.select(
        "sequence_id",
        unhex(concat(ids_hex, padding_hex)).alias("ids"),
        "n_tokens",
        n_padding.alias("n_padding"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenise(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, batch_offset = None, 0
        for batch in rebatch_by_size(batches, "text", SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer_json)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": batch_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": binary_array(ids.astype("<u4", copy=False), bounds),
                }
            )
            batch_offset += bounds[-1]

    texts = docs.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenise_partition,
        "doc_id long, part int, place long, doc_tokens long, ids binary",
    )
