"""Splits a batch of texts into hashed, lowercased words without creating a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from wardlight.llm.arrays import SubstringHashes, offsets, segment_ids, mix64

LETTERS = r"\p{L}"
LETTERS_AND_MARKS = r"\p{L}\p{M}"
LETTERS_MARKS_AND_DIGITS = r"\p{L}\p{M}\p{N}"

# Scripts written without spaces, where each character counts as a word, and their lowest code point.
_UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}"
_FIRST_UNSPACED = 0x2E80
SPACE_CODE_POINT = ord(" ")


@cache
def folding(classes: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the Unicode `classes` and maps all others to a space."""
    table = np.full(sys.maxunicode + 1, SPACE_CODE_POINT, np.uint32)
    all_characters = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"[{classes}]+", all_characters):
        table[match.start() : match.end()] = [
            ord(character.lower()[0]) for character in match[0]
        ]
    return table


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated with a space around each text. Offsets are in code points."""

    symbols: np.ndarray
    substrings: SubstringHashes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return mix64(self.substrings.between(self.starts, self.ends))

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.counts)


def split_words(texts: pa.Array, classes: str = LETTERS_MARKS_AND_DIGITS) -> Words:
    """Split non-null texts into maximal runs of characters from `classes`."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    symbols = folding(classes).take(code_points)
    is_word_char = symbols != SPACE_CODE_POINT
    continues_word = is_word_char[1:] & is_word_char[:-1]
    if symbols.max(initial=0) >= _FIRST_UNSPACED:
        is_spaced_script = folding(_UNSPACED).take(code_points) == SPACE_CODE_POINT
        continues_word &= is_spaced_script[1:] & is_spaced_script[:-1]
    starts = np.flatnonzero(is_word_char[1:] & ~continues_word) + 1
    ends = np.flatnonzero(is_word_char[:-1] & ~continues_word) + 1
    text_offsets = (
        offsets(np.array([len(string) + 1 for string in strings], np.int64)) + 1
    )
    return Words(
        symbols,
        SubstringHashes(symbols),
        text_offsets[:-1],
        starts,
        ends,
        np.diff(np.searchsorted(starts, text_offsets)),
    )
