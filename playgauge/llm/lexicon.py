"""Match a weighted lexicon against text that may be obfuscated with homoglyphs or leetspeak."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

STEM = "*"

# Maps lower-case Cyrillic, Greek and phonetic letters to the Latin letters that they or their capitals resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
    **dict(zip("ıɑɡɩᴀᴄᴅᴇᴍᴏᴘᴛᴜ", "iagiacdemoptu")),
}
# Digits and symbols used in place of letters. 1 is left unmapped because it can mean either i or l.
LEET_SUBSTITUTIONS = dict(zip("0345789@$!", "oeastbgasi"))

_HOMOGLYPHS = str.maketrans(HOMOGLYPHS)
_STAND_INS = str.maketrans(LEET_SUBSTITUTIONS)
_SPECIAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fß-öø-ÿ]")
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_PUNCTUATION_TO_SPACES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def fold(text: str) -> str:
    """Normalise ``text`` to lower-case, deobfuscated words separated by single spaces.

    Full-width letters, styled letters and homoglyphs are mapped to plain Latin. Invisible characters and leftover
    combining marks are removed. Leetspeak is decoded only next to a letter, so numbers are preserved. Accents are
    also preserved, since they distinguish words in most languages.
    """
    text = _SPECIAL_CHAR_PATTERN.sub(
        _normalise_character, unicodedata.normalize("NFKC", text).lower()
    )
    return b" ".join(
        _LEET_PATTERN.sub(_decode_leet, text)
        .encode()
        .translate(_PUNCTUATION_TO_SPACES)
        .split()
    ).decode()


class Matcher:
    """Matches all lexicon entries and exception phrases with a single Aho-Corasick automaton.

    An entry is a word or phrase that must match whole words, or a stem that ends in ``*``.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in [
            *weights.items(),
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := fold(entry):
                pattern = f" {words}" if entry.endswith(STEM) else f" {words} "
                search_key = _fold_ambiguous_chars(pattern)
                self.automaton.add_word(
                    search_key, [*self.automaton.get(search_key, []), (pattern, weight)]
                )
        self.automaton.make_automaton()

    def weigh(self, text: str) -> tuple[float, int, int]:
        """Return the total match weight, match count and word count, ignoring matches inside exception phrases.

        If several matches start at the same word, only the one with the highest weight counts.
        """
        words = fold(text)
        padded = f" {words} "
        matches = []
        exception_ends = {}
        for end, entries in (
            self.automaton.iter(_fold_ambiguous_chars(padded))
            if len(self.automaton)
            else ()
        ):
            for pattern, weight in entries:
                start = end + 1 - len(pattern)
                if any(
                    actual not in (expected, "1")
                    for actual, expected in zip(padded[start : end + 1], pattern)
                ):
                    continue
                if weight is None:
                    exception_ends.update(dict.fromkeys(range(start, end), end))
                else:
                    matches.append((weight, start, end))
        max_weights = {
            start: weight
            for weight, start, end in sorted(matches)
            if exception_ends.get(start, -1) < end
        }
        return (
            float(sum(max_weights.values())),
            len(max_weights),
            words.count(" ") + 1 if words else 0,
        )


def _fold_ambiguous_chars(text: str) -> str:
    """Map l and 1 to i for the automaton. Matches must then be verified against the unmapped text."""
    return text.replace("l", "i").replace("1", "i")


def _normalise_character(found: re.Match) -> str:
    character = found[0]
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    return character.translate(_HOMOGLYPHS) if category[0] in "LMN" else " "


def _decode_leet(found: re.Match) -> str:
    """Decode leetspeak next to a letter, stripping exclamation marks, mention signs and symbol runs at word edges."""
    run, text, (start, end) = found[0], found.string, found.span()
    after_letter = text[max(start - 1, 0) : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return run
    if not before_letter:
        run = run.rstrip("!@$" if run.endswith(("@@", "$$$")) else "!")
    if not after_letter:
        run = run.lstrip("!@$" if run.startswith("$$") else "!@")
    return run.translate(_STAND_INS)
