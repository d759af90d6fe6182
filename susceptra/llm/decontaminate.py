"""Benchmark items inside texts, found by fingerprints of windows of the items' own size.

An item of m words is compared with every window of m words that could match it;
a text of fewer words is one window.
Windows and items have 128-bit SimHash fingerprints over their five-word shingles.
A multi-index over fingerprint blocks returns every item within RADIUS bits: with
16 blocks, fingerprints that close differ by at most RADIUS // 16 bits in some
block, and each block's table lists items under all values that near.  The exact
similarity, shared over combined shingles counted with repetition, decides.

A window can only match if SIMILARITY of its shingles stand in items of its size, so
others are not fingerprinted.  Words are lower-cased in A-Z.  Null, empty and blank
texts and items match nothing; items of fewer than five words are one shingle and
must stand in the text exactly.  Repeated items are all reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.scan import blocks, lowered, mix, prefix_hashes, shingles, span_hashes, words

SIZE = 5
SIMILARITY = 0.8
#: Two windows of similarity 0.8 differ in about 19 of 128 bits, with a deviation of 4.
RADIUS = 40
BLOCKS = 16
#: Most items that are sent to every task at once; more are searched for in several passes.
ITEMS_PER_PASS = 20_000


def fingerprints(rows: np.ndarray) -> np.ndarray:
    """For each row of shingle hashes 16 bytes: the majority of the shingles' bits."""
    wide = np.stack([rows, mix(rows + np.uint64(1))], 2)
    bits = np.unpackbits(wide.view(np.uint8).reshape(*rows.shape, 16), axis=2)
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > rows.shape[1], axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over combined shingles, repeated ones counted as often as they stand there."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / (a | b).total()


def word_hashes(block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = words(block)
    return span_hashes(prefix_hashes(lowered(block.data)), starts, ends), owner


class Items:
    """Benchmark items of one shingle size: shingles, fingerprints, and the index over their blocks."""

    def __init__(self, size: int, items: list[tuple[int, int, np.ndarray]]):
        self.size = size
        self.ids = [i for i, _, _ in items]
        self.words = np.array([n for _, n, _ in items])
        self.shingles = [s for _, _, s in items]
        self.known = np.unique(np.concatenate(self.shingles))
        self.lengths = np.unique(self.words)
        self.stands_in = np.zeros((len(self.lengths), len(self.known)), bool)  # whether an item of a length has a shingle
        for length, found in zip(self.words, self.shingles):
            self.stands_in[np.searchsorted(self.lengths, length), np.searchsorted(self.known, found)] = True
        self.near = np.zeros(1 << 22, bool)
        self.near[(self.known >> np.uint64(42)).astype(np.intp)] = True
        self.prints = np.concatenate([fingerprints(s[None]) for s in self.shingles])
        flips = [sum(1 << b for b in bits) for k in range(RADIUS // BLOCKS + 1) for bits in combinations(range(8), k)]
        self.index: dict[tuple[int, int], list[int]] = {}
        for item, row in enumerate(self.prints.tolist()):
            for block, value in enumerate(row):
                for flip in flips:
                    self.index.setdefault((block, value ^ flip), []).append(item)

    def within_radius(self, print_: np.ndarray) -> list[int]:
        """Every item whose fingerprint differs in at most RADIUS bits."""
        some = sorted({i for place in enumerate(print_.tolist()) for i in self.index.get(place, ())})
        return [i for i in some if np.bitwise_count(self.prints[i] ^ print_).sum() <= RADIUS]

    def matches(self, word: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word in the block, similarity) of the windows that match."""
        found, first = shingles(word, owner, self.size)
        maybe = np.flatnonzero(self.near[(found >> np.uint64(42)).astype(np.intp)])
        place = np.minimum(np.searchsorted(self.known, found[maybe]), len(self.known) - 1)
        real = self.known[place] == found[maybe]
        known, place = first[maybe[real]], place[real]
        if not len(known):
            return
        at = np.zeros(len(word), np.uint64)
        at[first] = found
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        ends = np.append(starts[1:], len(owner))
        for length, stands_in in zip(self.lengths, self.stands_in):
            hit = known[stands_in[place]]
            if not len(hit):
                continue
            n = int(length) - self.size + 1
            least = -int(-n * SIMILARITY // 1)
            begin = np.unique(hit[:, None] - np.arange(n - least + 1))
            begin = begin[(begin >= 0) & (begin + length <= len(word))]
            begin = begin[(owner[begin] == owner[begin + length - 1]) & (np.searchsorted(hit, begin + n) - np.searchsorted(hit, begin) >= least)]
            whole = (begin[a : a + 4096, None] + np.arange(n) for a in range(0, len(begin), 4096))
            short = (ends - starts < length) & (np.searchsorted(hit, ends) - np.searchsorted(hit, starts) >= least)
            texts = (np.arange(a, b - self.size + 1)[None] for a, b in zip(starts[short], ends[short]))
            for some in chain(whole, texts):
                rows = at[some]
                for s, row, print_ in zip(some[:, 0].tolist(), rows, fingerprints(rows)):
                    for item in self.within_radius(print_):
                        if self.words[item] == length and (close := similarity(row, self.shingles[item])) >= SIMILARITY:
                            yield int(owner[s]), self.ids[item], s, close


def prepare(rows: list[tuple[int, str | None]]) -> list[Items]:
    """Items by shingle size; those without words are left out."""
    by_size: dict[int, list] = {}
    for block in blocks(pa.array([text for _, text in rows], pa.string())):
        word, owner = word_hashes(block)
        for i in range(block.last - block.first):
            mine = word[np.searchsorted(owner, i) : np.searchsorted(owner, i + 1)]
            if len(mine):
                size = min(SIZE, len(mine))
                found, _ = shingles(mine, np.zeros(len(mine)), size)
                by_size.setdefault(size, []).append((rows[block.first + i][0], len(mine), found))
    return [Items(size, items) for size, items in sorted(by_size.items())]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): the best window of each item in each text that holds it."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    out = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in some])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            prepared = prepare(shared.value)
            for batch in batches:
                found: dict[tuple, tuple] = {}
                for block in blocks(batch.column("text")):
                    word, owner = word_hashes(block)
                    for items in prepared:
                        for text, item, start, close in items.matches(word, owner):
                            place = (close, int(np.searchsorted(owner, text)) - start)
                            found[block.first + text, item] = max(place, found.get((block.first + text, item), (0.0, 0)))
                ids = batch.column("doc_id").take(pa.array([text for text, _ in found], pa.int64()))
                columns = [ids, pa.array([item for _, item in found], pa.int64()), pa.array([-p for _, p in found.values()], pa.int64()), pa.array([c for c, _ in found.values()], pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "first_word", "similarity"])

        found = docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, similarity double")
        out = found if out is None else out.union(found)
    return out
