"""Token counts of whole texts under a lower-casing BPE vocabulary with word ends.

The tokenizer is compiled to a finite-state transducer.  Its states say what kind
of piece is open, its transitions say where a piece ends, and the ending
transition emits the number of tokens of that piece.  Chunks of text are mapped
from entry to exit state at once and composed by a parallel prefix scan.  What a
piece emits is compiled when the piece is first met, as the vocabulary's merges
allow no small automaton for all possible words.

Null and empty texts count 0.  A special token's string inside a text is one token.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from susceptra.llm.bpe_codec import _mapped, share
from susceptra.llm.codepoint_classes import SPACE, classes, contraction_lengths, small_letters
from susceptra.llm.pairs import Remembered, merge
from susceptra.llm.scan import Block, blocks, codepoints, run_automaton

SIGN, LET, NUM, GAP, APO1, APO2 = range(6)
OPEN, IN_LET, IN_SIGN, LEFT1, LEFT2 = range(5)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next states, and whether a symbol ends the piece before it; symbols of 6 and more are the first of a text."""
    after = np.empty((5, 12), np.uint8)
    ends = np.ones((5, 12), bool)
    after[:, :6] = [IN_SIGN, IN_LET, OPEN, OPEN, LEFT1, LEFT2]
    ends[IN_LET, LET] = ends[LEFT1, LET] = ends[LEFT2, LET] = False
    after[LEFT1, LET], after[LEFT2, LET] = OPEN, LEFT1
    after[IN_SIGN, [APO1, APO2]] = IN_SIGN
    ends[IN_SIGN, [SIGN, APO1, APO2]] = False
    after[:, 6:] = after[OPEN, :6]
    return after, ends


AFTER, ENDS = _automaton()


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Counter:
    """The emitted count of each piece, and the transducer run over texts."""

    def __init__(self, definition: dict):
        merges = (m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.word_end = definition["model"]["end_of_word_suffix"] or ""
        self.special = [t["content"] for t in definition["added_tokens"]]
        self.letters = byte_letters()
        self.emitted = Remembered(self._count)

    def _count(self, piece: bytes) -> int:
        parts = [self.letters[b] for b in piece]
        parts[-1] += self.word_end
        return len(merge(parts, lambda a, b: self.ranks.get((a, b))))

    def _segments(self, text: str) -> list[str]:
        """The text between special tokens, leftmost first."""
        out, at = [], 0
        while found := [(i, -len(s), s) for s in self.special if (i := text.find(s, at)) >= 0]:
            i, _, s = min(found)
            out.append(text[at:i])
            at = i + len(s)
        return [*out, text[at:]]

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte of every piece of a block, white space left out."""
        points, at = codepoints(block)
        if not len(points):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        first = np.searchsorted(at, np.unique(block.starts[:-1][block.lengths > 0]))
        last = np.append(first[1:], len(points)) - 1
        symbols = classes()[points].copy()
        white = symbols == SPACE
        apostrophes = contraction_lengths(points, np.repeat(last, last - first + 1) - np.arange(len(points)))
        symbols[apostrophes > 0] = GAP + apostrophes[apostrophes > 0]
        symbols[first] += 6
        cut = np.flatnonzero(ENDS[run_automaton(symbols, AFTER), symbols])
        solid = ~white[cut]
        return at[cut][solid], at[np.append(cut[1:], len(points))][solid]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        plain, owner = [], []
        out = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts.to_pylist()):
            parts = self._segments(text) if text and "<|" in text else [text or ""]
            out[i] += len(parts) - 1
            for part in parts:
                plain.append(small_letters(unicodedata.normalize("NFC", part)))
                owner.append(i)
        for block in blocks(pa.array(plain, pa.large_string())):
            raw = block.data.tobytes()
            starts, ends = self.pieces(block)
            emitted = np.array([0, *(self.emitted[raw[a:b]] for a, b in zip(starts.tolist(), ends.tolist()))]).cumsum()
            np.add.at(out, owner[block.first : block.last], np.diff(emitted[np.searchsorted(starts, block.starts)]))
        return out


@lru_cache(maxsize=2)
def _counter(name: str) -> Counter:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Counter(json.load(f))


def count_tokens(docs: DataFrame, definition_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Docs with the number of tokens of each whole text; definition_path: the tokenizer's JSON file."""
    name = share(docs.sparkSession, definition_path)
    return _mapped(docs, out, T.LongType(), lambda b: pa.array(_counter(name).count(b.column(text))))


def context_budget(docs: DataFrame, definition_path: str, limit: int = 2048) -> DataFrame:
    """Per document its size in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), definition_path)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
