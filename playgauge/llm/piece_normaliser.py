"""SentencePiece text normalisation that tracks the source offset of each normalised byte."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

from playgauge.llm.arrays import concat_ranges

# Field numbers from the SentencePiece protobuf schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
USER_DEFINED_TYPE = 4

SPACE = ord(" ")
SPACE_MARK = "▁".encode()


def without_normalisation(model: bytes) -> bytes:
    """Return the model with an empty character map and its whitespace rules disabled.

    Appending the overrides is enough because later protobuf fields take precedence.
    """
    overrides = bytes(
        [
            CHARACTER_MAP << 3 | 2,
            0,
            DUMMY_PREFIX << 3,
            0,
            SQUEEZE_SPACES << 3,
            0,
            ESCAPE_SPACES << 3,
            0,
        ]
    )
    return model + bytes([NORMALISER << 3 | 2, len(overrides)]) + overrides


class Normaliser:
    """Applies the longest matching rule at each position of a text, then the model's whitespace rules."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        normaliser_spec = dict(
            _fields(b"".join(value for number, value in fields if number == NORMALISER))
        )
        trainer_spec = dict(
            _fields(b"".join(value for number, value in fields if number == TRAINER))
        )
        pieces = (dict(_fields(value)) for number, value in fields if number == PIECES)
        self.protected = [
            piece[PIECE_TEXT]
            for piece in pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED_TYPE
        ]
        self.squeezes = bool(normaliser_spec.get(SQUEEZE_SPACES, True))
        self.space = SPACE_MARK if normaliser_spec.get(ESCAPE_SPACES, True) else b" "
        dummy_space = self.space if normaliser_spec.get(DUMMY_PREFIX, True) else b""
        self.prefix, self.suffix = (
            (b"", dummy_space)
            if trainer_spec.get(SPACE_AS_SUFFIX)
            else (dummy_space, b"")
        )

        # Precompiled character map layout: trie size, double-array trie, then null-terminated replacement strings.
        char_map = normaliser_spec.get(CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        self.trie = np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64)
        self.replacements = np.frombuffer(char_map[trie_end:], np.uint8)
        self.replacement_ends = np.flatnonzero(self.replacements == 0)

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each output byte's source offset in ``text``, plus a final end offset."""
        data, offsets, n_leading = self._rewrite(text)
        if not text or (self.squeezes and n_leading == len(text)):
            return b"", np.array([len(text)])
        if self.squeezes:
            keep_mask = ~_redundant_spaces(data, offsets)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        result = self.prefix + data.tobytes().replace(b" ", self.space)
        offsets = np.repeat(offsets, np.where(data == SPACE, len(self.space), 1))
        offsets = np.concatenate(
            [
                np.full(len(self.prefix), n_leading if self.squeezes else 0),
                offsets,
                [len(text)],
            ]
        )
        end = len(result)
        while self.squeezes and result.endswith(self.space, 0, end):
            end -= len(self.space)
        return result[:end] + self.suffix, np.append(
            offsets[: end + 1], np.full(len(self.suffix), offsets[end])
        )

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the mapped bytes, their source offsets and the number of leading input bytes that map to spaces."""
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        lengths = np.diff(starts, append=len(data))
        if not len(self.trie) and not self.protected:
            return data, np.repeat(starts, lengths), len(text) - len(text.lstrip(b" "))

        match_lengths, repl_offsets = self._longest_rules(data, starts)
        for symbol in sorted(self.protected, key=len):
            matches = np.searchsorted(
                starts,
                [
                    match.start()
                    for match in re.finditer(b"(?=%s)" % re.escape(symbol), text)
                ],
            )
            match_lengths[matches], repl_offsets[matches] = len(symbol), -1
        skipped = np.zeros(len(starts), bool)
        for i in np.flatnonzero(match_lengths > lengths):
            if not skipped[i]:
                skipped[
                    i + 1 : np.searchsorted(starts, starts[i] + match_lengths[i])
                ] = True

        starts = starts[~skipped]
        lengths = np.maximum(lengths, match_lengths)[~skipped]
        repl_offsets = repl_offsets[~skipped]
        is_replaced = repl_offsets >= 0
        ends = self.replacement_ends[
            np.searchsorted(self.replacement_ends, repl_offsets[is_replaced])
        ]
        lengths[is_replaced] = ends - repl_offsets[is_replaced]
        buffer = np.concatenate([data, self.replacements])
        offsets = np.where(is_replaced, len(data) + repl_offsets, starts)
        non_space = starts[(lengths != 1) | (buffer[offsets] != SPACE)]
        return (
            buffer[concat_ranges(offsets, lengths)],
            np.repeat(starts, lengths),
            non_space[0] if len(non_space) else len(text),
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the trie from all ``starts`` at once; return each longest match's byte length and replacement offset."""
        match_lengths = np.zeros(len(starts), np.int64)
        repl_offsets = np.full(len(starts), -1)
        if not len(self.trie):
            return match_lengths, repl_offsets
        active = np.arange(len(starts))
        nodes = np.full(len(starts), _child_offset(self.trie[0]))
        depth = 0
        while len(active):
            positions = starts[active] + depth
            labels = data.take(positions, mode="clip")
            units = self.trie[nodes ^ labels]
            has_transition = ((units & 0x800000FF) == labels) & (positions < len(data))
            active = active[has_transition]
            units = units[has_transition]
            nodes = (nodes ^ labels)[has_transition] ^ _child_offset(units)
            depth = depth + 1
            has_leaf = (units & 0x100) != 0
            match_lengths[active[has_leaf]] = depth
            repl_offsets[active[has_leaf]] = self.trie[nodes[has_leaf]] & 0x7FFFFFFF
        return match_lengths, repl_offsets


def _child_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _redundant_spaces(data: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the leading spaces in each replacement that follows a space or starts the text."""
    last_non_space = np.maximum.accumulate(
        np.where(data != SPACE, np.arange(len(data)), -2)
    )
    return last_non_space < np.searchsorted(source_offsets, source_offsets) - 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a Protocol Buffers message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
