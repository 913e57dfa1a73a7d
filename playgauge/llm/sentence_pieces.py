"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, struct
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from playgauge.llm.arrays import lengths_to_offsets, list_array, rebatch_by_size
from playgauge.llm.corpus import or_empty, unpack_row
from playgauge.llm.piece_normaliser import Normaliser, without_normalisation

SLICE_SIZE = 1 << 19


def encode(
    docs: DataFrame,
    model_file: str | Path,
    add_eos: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise ``text``, adding token ``ids`` and each piece's UTF-8 byte offsets as ``starts`` and ``ends``.

    The text is normalised here to record the original offset of every normalised byte. The model then tokenises
    the normalised text, and piece boundaries are mapped back through that alignment. The ids match those of the
    sentencepiece library. When one character produces several pieces, the last gets its span and the others get
    empty spans, as does the EOS token. ``round_trip`` adds ``decoded`` without another pass over the ids.

    Rows are encoded independently: duplicates are kept, null or empty text yields no ids other than EOS, and long
    text is not truncated. Other columns pass through unless an output column has the same name.
    """
    model = Path(model_file).read_bytes()
    normaliser = Normaliser(model)
    processor = SentencePieceProcessor(model_proto=model)
    if add_eos and processor.eos_id() < 0:
        raise ValueError(f"{model_file} has no end id.")
    eos_ids = np.array([processor.eos_id()] if add_eos else [], np.int32)
    piece_lengths = np.array(
        [
            1 if processor.is_byte(i) else len(processor.id_to_piece(i).encode())
            for i in range(len(processor))
        ]
    )

    def encode_text(
        tokeniser: SentencePieceProcessor, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        normalised, alignment = normaliser.normalise(text)
        ids = tokeniser.encode_as_numpy(normalised)
        if tokeniser.unk_id() in ids:
            lengths = [
                len(piece.encode())
                for piece in tokeniser.encode_as_pieces(normalised.decode())
            ]
        else:
            lengths = piece_lengths[ids]
        offsets = alignment[lengths_to_offsets(lengths)]
        eos_offsets = np.full(len(eos_ids), len(text))
        return (
            np.append(ids, eos_ids),
            np.append(offsets[:-1], eos_offsets),
            np.append(offsets[1:], eos_offsets),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokeniser = SentencePieceProcessor(model_proto=without_normalisation(model))
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in rebatch_by_size(batches, "text", SLICE_SIZE):
            ids, starts, ends = zip(
                *(encode_text(tokeniser, text) for text in batch["text"].to_pylist())
            )
            bounds = lengths_to_offsets([len(row) for row in ids])
            columns = {"row": batch["row"]}
            for name, rows in (("ids", ids), ("starts", starts), ("ends", ends)):
                columns[name] = list_array(np.concatenate(rows, dtype=np.int32), bounds)
            if round_trip:
                columns["decoded"] = _decode_all(decoder, columns["ids"])
            yield pa.record_batch(columns)

    result_ddl = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if round_trip else ""
    )
    rows = docs.select(
        struct("*").alias("row"), or_empty("text").cast("binary").alias("text")
    )
    return _extend(rows, encode_batches, result_ddl)


def decode(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Control ids, null ids and null arrays decode to empty text."""
    model = Path(model_file).read_bytes()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in rebatch_by_size(batches, "ids", SLICE_SIZE):
            yield pa.record_batch(
                {"row": batch["row"], "decoded": _decode_all(decoder, batch["ids"])}
            )

    ids = array_compact(coalesce(col("ids").cast("array<int>"), array()))
    return _extend(
        encoded.select(struct("*").alias("row"), ids.alias("ids")),
        decode_batches,
        "decoded string",
    )


def _decode_all(decoder: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy()
    texts = [
        decoder.decode(ids[start:end]) if end > start else ""
        for start, end in pairwise(id_lists.offsets.to_numpy())
    ]
    return pa.array(texts, pa.string())


def _extend(rows: DataFrame, func, result_ddl: str) -> DataFrame:
    result_schema = StructType.fromDDL(result_ddl)
    extended = rows.mapInArrow(func, StructType([rows.schema["row"], *result_schema]))
    return unpack_row(extended, **{name: col(name) for name in result_schema.names})
