"""Tests for encoding, decoding and packing, using the tokenizer libraries as the reference."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer

from playgauge.llm import byte_pairs
from playgauge.llm.corpus import tokenizer_file
from playgauge.llm.packing import assemble, pack
from playgauge.llm.piece_normaliser import Normaliser
from playgauge.llm.queries import (
    PACKING_VOCABULARY,
    PIECE_MODEL,
    packed_pieces,
    sentence_piece_round_trip,
)
from playgauge.llm.sentence_pieces import decode, encode
from tests.llm.corpora import make_dataframe, edge_case_rows
from tests.support import assert_same_rows, collect_rows, table

FRAGMENTS = [
    *"   \n\t\0a1.é▁ﬁ①㈱½¨ \u3000\u200b\u0301😀中",
    "ｶﾞ",
    "각",
    "'s",
    "word",
    "<s>",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 12)) for seed in range(600)
]


def field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    header = [field_number << 3 | 2]
    while size > 127:
        header = [*header, size & 127 | 128]
        size = size >> 7
    return bytes([*header, size]) + payload


def build_tokenizer_model(
    rule_name: str | None, add_prefix: bool, collapse_spaces: bool
) -> bytes:
    """Return the public model with overridden normaliser settings and an optional precompiled character map."""
    spec = (
        SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
        if rule_name
        else b""
    )
    return tokenizer_file(PIECE_MODEL).read_bytes() + field(
        3, spec + bytes([24, add_prefix, 32, collapse_spaces, 40, 1])
    )


@pytest.mark.parametrize(
    "rules, prefix, squeeze",
    list(product([None, "nmt_nfkc", "nfkc_cf"], [0, 1], [0, 1])),
)
def test_normalised_text_and_offsets_match_sentencepiece(rules, prefix, squeeze):
    user_defined_piece = field(1, field(1, "ﬁ①".encode()) + bytes([24, 4]))
    model = build_tokenizer_model(rules, prefix, squeeze) + user_defined_piece
    normaliser = Normaliser(model)
    reference = SentencePieceProcessor(model_proto=model)
    for text in EDGE_CASE_TEXTS:
        normalised, offsets = normaliser.normalise(text.encode())
        expected, expected_offsets = reference.normalize(
            text.encode(), with_offsets=True
        )
        assert normalised == expected, text
        assert not normalised or offsets.tolist() == list(expected_offsets), text


@pytest.mark.parametrize("rules, squeeze", [(None, False), ("nmt_nfkc", True)])
def test_ids_spans_and_decoded_text_match_sentencepiece(
    spark, tmp_path, as_if_large, rules, squeeze
):
    (tmp_path / "model").write_bytes(build_tokenizer_model(rules, True, squeeze))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "model"))
    docs = edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS))
    rows = collect_rows(
        decode(
            encode(make_dataframe(spark, docs), tmp_path / "model"), tmp_path / "model"
        )
    )
    assert_same_rows(
        [(row["doc_id"], row["text"], row["row"]) for row in rows],
        [(*doc, "row") for doc in docs],
    )
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        expected = reference.encode_as_offset_mapping(text_bytes)
        assert row["ids"] == [*expected["ids"], reference.eos_id()]
        assert list(zip(row["starts"], row["ends"])) == [
            *expected["offsets"],
            (len(text_bytes), len(text_bytes)),
        ]
        assert row["decoded"] == reference.decode(row["ids"])


def test_round_trip_digests_on_sample_documents(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    expected = []
    for row in table(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_eos=True)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(sentence_piece_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name, by_word", [(PACKING_VOCABULARY, True), ("word_bpe_49k.json", False)]
)
def test_word_cache_preserves_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED_BYTES", 3000)
    encoder = byte_pairs.TextEncoder(tokenizer_file(name).read_text())
    assert encoder.by_word == by_word
    for texts in (
        EDGE_CASE_TEXTS[:400],
        EDGE_CASE_TEXTS[200:],
        [""],
        EDGE_CASE_TEXTS[:9],
        EDGE_CASE_TEXTS[:9],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_is_encoded_once_regardless_of_trailing_punctuation_and_newlines():
    encoder = byte_pairs.TextEncoder(tokenizer_file(PACKING_VOCABULARY).read_text())
    words = ["amber", "birch", "cedar", "dune"]
    punctuation = [*".,;!?"]
    encoder.encode(
        pa.array(
            [
                f" {first}{mark}\n{second}"
                for first, mark, second in product(words, punctuation, words)
            ]
        )
    )
    expected = [*words, *(f" {word}" for word in words), *punctuation, "\n"]
    assert sorted(encoder.words.cast(pa.string()).to_pylist()) == sorted(expected)


@pytest.mark.parametrize(
    "added",
    [[], ["or"], ["a1", ".é"], ["\n\n"], [AddedToken("word", single_word=True)]],
)
def test_word_splitting_preserves_ids_with_added_tokens(added):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_VOCABULARY)))
    tokenizer.add_tokens(added)
    # Synthetic fuzz inputs.
    fragments = [*FRAGMENTS, *"\n\r\x1c\x7f\x85×'<Ж", "'ll", "re"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 30))
        for seed in range(3000)
    ]
    texts += [f" a{chr(codepoint)}b\n{chr(codepoint)}" for codepoint in range(0x500)]
    ids, offsets = byte_pairs.TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_VOCABULARY)))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]


def test_packed_sequences_contain_each_document_exactly_once(spark, as_if_large):
    docs = edge_case_rows() + list(enumerate(EDGE_CASE_TEXTS[:50]))
    pieces_df = pack(
        make_dataframe(spark, docs),
        tokenizer_file(PACKING_VOCABULARY),
        end_id=1,
        sequence_length=96,
    )
    sequences = collect_rows(
        assemble(pieces_df, pad_id=7, sequence_length=96).orderBy("sequence_id")
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {96}
    unpacked = []
    for sequence in sequences:
        for piece in sequence["boundaries"]:
            if piece["start"] == 0:
                unpacked.append([piece["doc_id"], b""])
            assert (piece["doc_id"], 4 * piece["start"]) == (
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1] += sequence["ids"][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
    expected = [
        (doc[0], ids.tobytes())
        for doc, ids in zip(docs, encode_texts(text for _, text in docs))
    ]
    assert_same_rows(unpacked, expected)


@pytest.mark.parametrize(
    "n_tokens, expected", [(3, [1, 1, 1, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_tokens, expected
):
    pieces_df = pack(
        make_dataframe(spark, [(1, "")] * n_tokens),
        tokenizer_file(PACKING_VOCABULARY),
        1,
        sequence_length=6,
    )
    assert (
        np.frombuffer(
            assemble(pieces_df, 7, sequence_length=6).first().ids, "<u4"
        ).tolist()
        == expected
    )


def test_packed_pieces_on_sample_documents(spark, sample_dir):
    documents = table(sample_dir, "documents")
    ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in documents),
            encode_texts(row["text"] for row in documents),
        )
    )
    seq_offsets = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in (
        packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.offset, piece.start) == (
            seq_offsets[piece.sequence_id],
            doc_offsets[piece.doc_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        seq_offsets[piece.sequence_id] += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    } and set(list(seq_offsets.values())[:-1]) == {2048}
