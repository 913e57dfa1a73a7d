"""Vectorised word tokenisation over UTF-8 bytes.

A word is a maximal run of characters other than whitespace, control characters, and the symbols and punctuation of
ASCII, Latin-1 and the general and CJK punctuation blocks. Each kana or CJK ideograph is a separate word.
Word comparison is case-insensitive.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playgauge.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    uint64_prefixes,
    flatten_bytes,
    mix64,
    concat_ranges,
)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end in the concatenated bytes, and each text's offsets into the word arrays."""
    data, text_offsets = flatten_bytes(texts)
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    is_boundary = np.zeros(len(data) + 1, bool)

    latin1_symbol_starts = np.flatnonzero(data == 0xC2)
    in_word[latin1_symbol_starts[:, None] + np.arange(2)] = False
    three_byte_starts = np.flatnonzero((data & 0xF0) == 0xE0)
    codepoint_base = ((data[three_byte_starts].astype(int) & 0x0F) << 12) | (
        (data[three_byte_starts + 1].astype(int) & 0x3F) << 6
    )
    in_word[
        three_byte_starts[np.isin(codepoint_base, (0x2000, 0x2040, 0x3000)), None]
        + np.arange(3)
    ] = False
    is_boundary[
        three_byte_starts[(codepoint_base >= 0x3040) & (codepoint_base < 0xA000), None]
        + np.array([0, 3])
    ] = True

    is_boundary[text_offsets] = True
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    return (
        starts,
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
        np.searchsorted(starts, text_offsets),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and each text's offsets into the hash array."""
    lowercased = pc.utf8_lower(texts)
    starts, ends, offsets = word_spans(lowercased)
    chunks = uint64_prefixes(flatten_bytes(lowercased)[0])

    def read_chunks(positions: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return chunks[positions] >> (
            8 * np.maximum(positions + 8 - word_ends, 0)
        ).astype(np.uint64)

    hashes = read_chunks(starts, ends)
    long_word_idx = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_idx = concat_ranges(np.ones_like(long_word_idx), n_extra_chunks)
    extra_hashes = mix64(
        read_chunks(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
        + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    hashes[long_word_idx] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return mix64(hashes), offsets
