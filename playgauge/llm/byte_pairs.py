"""Encode text as token ids with a ``tokenizers`` vocabulary, caching the ids of each distinct word within a task."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from playgauge.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
)

MAX_REMEMBERED_BYTES = 16 << 20
WORDS_PER_CALL = 1_000
WORDS_PER_STRING = 32

# Words of Latin and Cyrillic letters, which the pre-tokenizer never splits under any Unicode version.
PLAIN_WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u021f\u0400-\u0481]+$"
# The delimiter byte used to join plain words into one string, and its symbol in a byte-level vocabulary.
SEPARATOR, SEPARATOR_TOKEN = "\0", "\u0100"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
WHITE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges letters with the non-letters after them, nor across whitespace that precedes a visible
    character, so texts are split there and token ids are cached per word. Plain words need no further splitting
    and are passed to the underlying model in batches. Any other tokenizer type encodes each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {
            i: token.content.encode()
            for i, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.opens_word, self.parts = _build_split_rules(list(added.values()))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(added.get(i, token)) for token, i in vocabulary.items()
        ]
        self.by_word = _is_plain_byte_level_bpe(self.tokenizer)
        self.unsplit = (
            _build_presplit_tokenizer(self.tokenizer, vocabulary)
            if self.by_word
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            encoded = [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, pa.list_(pa.uint32()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.parts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        space_offsets = np.flatnonzero(
            ((data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))) & ~is_boundary[:-2]
        )
        is_boundary[space_offsets] = self.opens_word[data[space_offsets + 1]]
        # Trailing whitespace in one text must not start a word in the next.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        # Build the hash table from this batch's words, which are far fewer than the cached ones.
        batch_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new = np.flatnonzero(cache_indices < 0)
        plain = pc.match_substring_regex(
            words.take(new).cast(pa.string()), PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain = plain & (self.unsplit is not None)
        new_ids = [
            self._encode_words(
                words.take(indices[start : start + WORDS_PER_CALL]), are_plain
            )
            for indices, are_plain in ((new[plain], True), (new[~plain], False))
            for start in range(0, len(indices), WORDS_PER_CALL)
        ]
        new = np.append(new[plain], new[~plain])
        cache_indices[new] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, words.take(new)])
        self.word_ids = pa.concat_arrays([self.word_ids, *new_ids])
        return self.word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array, are_plain: bool) -> pa.Array:
        tokenizer, inputs = (
            self.tokenizer,
            words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist(),
        )
        if are_plain:
            starts = range(0, len(inputs), WORDS_PER_STRING)
            tokenizer, inputs = self.unsplit, [
                SEPARATOR.join(inputs[i : i + WORDS_PER_STRING]) for i in starts
            ]
        (encoded,) = tokenizer.encode_batch_fast(
            [inputs], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.uint32)
        if are_plain:
            ids = ids[ids != tokenizer.token_to_id(SEPARATOR_TOKEN)]
        return list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )

    def _forget(self) -> None:
        self.words, self.word_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _build_split_rules(added_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of bytes that start a whitespace-prefixed word, and of byte pairs that no token spans."""
    is_word_start = np.arange(256) > ord(" ")
    is_word_start[[*WHITE_SPACE_LEADS, *(token[0] for token in added_tokens)]] = False
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_split_pair = is_letter[:, None] & ~is_letter & (np.arange(256) < 128)
    is_split_pair[ord("\n")] = is_word_start
    for token in added_tokens:
        for pair in pairwise(token):
            is_split_pair[pair] = False
    return is_word_start, is_split_pair.ravel()


def _build_presplit_tokenizer(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> Tokenizer | None:
    """Build a tokenizer with the same model for delimited plain words, or return None if their ids could differ."""
    if (
        tokenizer.model.ignore_merges
        or sum(SEPARATOR_TOKEN in token for token in vocabulary) > 1
        or any(
            re.match(PLAIN_WORD, token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return None
    presplit_tokenizer = Tokenizer(tokenizer.model)
    presplit_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return presplit_tokenizer


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where every input byte belongs to exactly one token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or " " in token.content
            or "\n" in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
