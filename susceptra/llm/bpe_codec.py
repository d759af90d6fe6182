"""Byte-level BPE ids of whole texts, and the texts back from their ids.

Pieces are found without a regular expression.  Each codepoint becomes one of a
few symbols by its class and its near neighbours, and an automaton over those
symbols is run as a parallel prefix scan.  The pieces' byte slices are merged by
rank, each distinct piece once per worker as long as it is remembered.

Null and empty texts have no ids and decode to nothing.  Rows keep their other
columns; repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from susceptra.llm.codepoint_classes import LETTER, NUMBER, SPACE, classes, contraction_lengths
from susceptra.llm.pairs import Remembered, merge
from susceptra.llm.scan import Block, blocks, codepoints, run_automaton

# Symbols: a letter, a number, any other sign, an apostrophe with one or two letters of its own,
# a blank before a sign, other white space before a sign, white space before white space or the end.
LET, NUM, SIGN, APO1, APO2, BLANK, BREAK, GAP = range(8)
# States: nothing open; inside letters, numbers, signs or white space; after a blank that the next
# piece takes along; one or two letters left of a contraction.
OPEN, IN_LET, IN_NUM, IN_SIGN, IN_GAP, LED, LEFT1, LEFT2 = range(8)


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next states, and whether a symbol begins a piece; symbols of 8 and more are the first of a text."""
    after = np.empty((8, 16), np.uint8)
    begins = np.ones((8, 16), bool)
    after[:, :8] = [IN_LET, IN_NUM, IN_SIGN, LEFT1, LEFT2, LED, OPEN, IN_GAP]
    for state, symbol in ((IN_LET, LET), (IN_NUM, NUM), (IN_SIGN, SIGN), (IN_GAP, GAP), (LED, LET), (LED, NUM), (LED, SIGN)):
        begins[state, symbol] = False
    for state in (IN_SIGN, LED):
        after[state, [APO1, APO2]] = IN_SIGN
        begins[state, [APO1, APO2]] = False
    after[LEFT1, LET], begins[LEFT1, LET] = OPEN, False
    after[LEFT2, LET], begins[LEFT2, LET] = LEFT1, False
    after[:, 8:] = after[OPEN, :8]
    return after, begins


AFTER, BEGINS = _automaton()


def piece_starts(block: Block) -> np.ndarray:
    """The byte at which each piece of a block's texts begins."""
    points, at = codepoints(block)
    if not len(points):
        return np.empty(0, np.int64)
    first = np.searchsorted(at, np.unique(block.starts[:-1][block.lengths > 0]))
    last = np.append(first[1:], len(points)) - 1
    kind = classes()[points]
    left = np.repeat(last, last - first + 1) - np.arange(len(points))
    symbols = np.array([SIGN, LET, NUM, GAP], np.uint8)[kind]
    apostrophes = contraction_lengths(points, left)
    symbols[apostrophes > 0] = SIGN + apostrophes[apostrophes > 0]
    white = kind == SPACE
    before_sign = white & np.append(~white[1:], False)
    before_sign[last] = False
    symbols[before_sign] = np.where(points[before_sign] == 32, BLANK, BREAK)
    symbols[first] += 8
    return at[:-1][BEGINS[run_automaton(symbols, AFTER), symbols]]


class Codec:
    """Ids by rank for pieces, and bytes for ids."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.known = Remembered(self._ids)

    def _ids(self, piece: bytes) -> bytes:
        whole = self.ranks.get(piece)
        if whole is not None:
            return whole.to_bytes(4, "little")
        get = self.ranks.get
        parts = merge([piece[i : i + 1] for i in range(len(piece))], lambda a, b: get(a + b))
        return b"".join(self.ranks[p].to_bytes(4, "little") for p in parts)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        for block in blocks(texts):
            raw = block.data.tobytes()
            starts = piece_starts(block)
            cuts = [*starts.tolist(), len(raw)]
            ids = [self.known[raw[a:b]] for a, b in zip(cuts, cuts[1:])]
            owner = np.searchsorted(starts, block.starts).tolist()
            for a, b in zip(owner, owner[1:]):
                yield b"".join(ids[a:b])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def ends(self, ids: bytes) -> bytes:
        """The byte of the text at which each token ends, in the same format as the ids."""
        return np.cumsum([len(self.bytes_of[i]) for i in np.frombuffer(ids, "<u4").tolist()], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    with open(SparkFiles.get(name), "rb") as f:
        return Codec(f.read())


def share(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != name] + [T.StructField(name, kind)])


def _mapped(docs: DataFrame, column: str, kind: T.DataType, compute) -> DataFrame:
    """Docs with one more column, or that column anew, computed from each Arrow batch."""
    schema = with_column(docs.schema, column, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(f.name) for f in schema.fields[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, compute(batch)], names=schema.fieldNames())

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Docs with a binary column of token ids (little-endian unsigned 32-bit) of each whole text.

    ranks_path: a rank file with one base64 token and its rank a line.
    """
    name = share(docs.sparkSession, ranks_path)
    return _mapped(docs, ids, T.BinaryType(), lambda b: pa.array(_codec(name).encode(b.column(text)), pa.binary()))


def decode(docs: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Docs with a binary column of the bytes that the ids stand for."""
    name = share(docs.sparkSession, ranks_path)
    return _mapped(docs, out, T.BinaryType(), lambda b: pa.array((_codec(name).decode(x.as_py() or b"") for x in b.column(ids)), pa.binary()))


def token_ends(docs: DataFrame, ranks_path: str, ids: str = "ids", out: str = "token_ends") -> DataFrame:
    """Docs with the byte offset at which each token ends, to decode any range of tokens by itself."""
    name = share(docs.sparkSession, ranks_path)
    return _mapped(docs, out, T.BinaryType(), lambda b: pa.array((_codec(name).ends(x.as_py() or b"") for x in b.column(ids)), pa.binary()))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its token count and the digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
