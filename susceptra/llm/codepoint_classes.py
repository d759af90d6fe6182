"""Letter, number, white space or other: one class for each codepoint."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)

#: Letters of Unicode 16, which tokenizer libraries know and Python's tables may not: first and last codepoint.
NEWER_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4),
    (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3),
    (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
#: Numbers of Unicode 16.
NEWER_NUMBERS = ((0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA))
#: Capital letters of Unicode 16 and their small ones.
NEWER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B} | {c: c + 0x20 for c in range(0x10D50, 0x10D66)}
_CAPITAL = re.compile("[" + "".join(map(chr, NEWER_CAPITALS)) + "]")


def small_letters(text: str) -> str:
    """text in lower case, a sigma at the end of a word like any other."""
    if text.isascii():
        return text.lower()
    return _CAPITAL.sub(lambda c: chr(NEWER_CAPITALS[ord(c[0])]), text.replace("Σ", "σ")).lower()


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """The class of each codepoint, by general category; white space by Unicode's White_Space property."""
    kind = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    out = np.array([kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    out[[9, 10, 11, 12, 13, 0x85]] = SPACE
    for kind, ranges in ((LETTER, NEWER_LETTERS), (NUMBER, NEWER_NUMBERS)):
        for first, last in ranges:
            out[first : last + 1] = kind
    return out


def contraction_lengths(points: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many letters after an apostrophe belong to it, as in 's or 'll; 0 anywhere else.

    left: how many codepoints of the same text follow each one.
    """
    out = np.zeros(len(points), np.uint8)
    at = np.flatnonzero((points == ord("'")) & (left > 0))
    one = points[at + 1]
    out[at[np.isin(one, [ord(c) for c in "stmd"])]] = 1
    at = at[left[at] > 1]
    pair = points[at + 1].astype(np.uint64) << np.uint64(32) | points[at + 2]
    out[at[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = 2
    return out
