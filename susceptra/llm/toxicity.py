"""Toxicity of whole texts, with disguised words restored before they are scored.

A disguised word (digits and signs for letters, letters set apart, letters
repeated) is read as a lattice of the letters that each character may stand for.
The Viterbi path under a letter trigram model of the whole collection is the
word that was most likely meant.  A text's evidence is its strongest word or
word beginning, plain or restored, by how much more often labelled toxic texts
hold it than clean ones; a logistic curve turns evidence into a score.

Null, empty and wordless texts have no evidence and get the curve's lowest score.
Without labelled rows of both classes nothing is evidence and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.pairs import Remembered
from susceptra.llm.quality import calibrate
from susceptra.llm.samples import is_held_out, labelled_texts
from susceptra.llm.scan import Block, blocks, lowered, mix, prefix_hashes, span_hashes, spans, words
from susceptra.llm.store import stored

#: Most labelled rows of each class that evidence is learned from.
PER_CLASS = 8000
#: Most features kept as evidence, strongest first, and the fewest toxic texts that must hold one.
MOST_EVIDENCE = 200_000
FEWEST = 2
#: What a character may stand for besides itself; an empty string is a mere separator.
STANDS_FOR = {
    "0": ["o"], "1": ["i", "l"], "3": ["e"], "4": ["a"], "5": ["s"], "7": ["t"], "8": ["b"], "9": ["g"],
    "@": ["a"], "$": ["s"], "!": ["i", "l"], "|": ["i", "l"], "+": ["t"], "*": ["a", "e", "i", "o", "u", ""],
    ".": [""], "-": [""], "_": [""], " ": [""],
}
LETTERS = 27  # a to z, and 0 for the edge of a word


def _marked(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    return out


STAND_INS = _marked("".join(STANDS_FOR).replace(" ", ""))
#: Signs that never stand for a letter, and characters that may be a word of their own beside letters set apart.
SEPARATORS = "".join(c for c, options in STANDS_FOR.items() if options == [""])
ALONE = "ai" + "".join(c for c in STANDS_FOR if c not in SEPARATORS)
#: Fewest characters of a word whose letters are set apart, and most characters in ALONE that it may begin or end with.
FEWEST_APART = 3
MOST_ALONE = 4


def readings(run: str) -> list[str]:
    """The words that single characters in a row may spell: all of them, or without some at the edges that are words of their own."""
    run = "".join(c for c in run if c not in SEPARATORS)
    first, last = len(run) - len(run.lstrip(ALONE)), len(run.rstrip(ALONE))
    starts = {0, *range(max(first - MOST_ALONE, 0), first + 1)}
    ends = {len(run), *range(last, min(last + MOST_ALONE, len(run)) + 1)}
    found = {run[a:b] for a in starts for b in ends if b - a >= FEWEST_APART}
    return sorted(word for word in found if any("a" <= c <= "z" for c in word))


def trigrams(block: Block) -> np.ndarray:
    """How often each three letters follow each other inside words, edges included."""
    low = lowered(block.data)
    code = np.where((low >= 97) & (low <= 122), low - 96, 0).astype(np.int64)
    code = np.insert(code, block.starts, 0)
    found = (code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:]
    return np.bincount(found[code[1:-1] > 0], minlength=LETTERS**3)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from the words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                total += trigrams(block)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["gram", "n"])

    found = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(LETTERS**3, 0.1)
    for row in found:
        counts[row.gram] += row.n
    counts = counts.reshape(LETTERS**2, LETTERS)
    return np.log(counts / counts.sum(1, keepdims=True)).ravel()


class Restorer:
    """The most likely plain form of a disguised word."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.known = Remembered(self._restore, 100_000)

    def _restore(self, word: str) -> str:
        """Viterbi over the lattice of word; a state is the last two letters."""
        best = {(0, 0): (0.0, None)}
        at = 0
        while at < len(word):
            end = at + 1
            while end < len(word) and word[end] == word[at]:
                end += 1
            options = STANDS_FOR.get(word[at]) or ([word[at]] if "a" <= word[at] <= "z" else [""])
            options = [*options, *(o * 2 for o in options if o and end - at > 1)]
            after: dict = {}
            for (a, b), (score, path) in best.items():
                for option in options:
                    x, y, total = a, b, score
                    for letter in option:
                        z = ord(letter) - 96
                        total += self.model[(x * LETTERS + y) * LETTERS + z]
                        x, y = y, z
                    if (x, y) not in after or total > after[x, y][0]:
                        after[x, y] = (total, (path, option) if option else path)
            best, at = after, end
        ends = ((score + self.model[(a * LETTERS + b) * LETTERS], path) for (a, b), (score, path) in best.items())
        _, path = max(ends, key=lambda e: e[0])
        letters = []
        while path:
            path, option = path
            letters.append(option)
        return "".join(reversed(letters))

    def found(self, block: Block) -> tuple[list[str], list[int]]:
        """Restored forms of a block's disguised words, and the text of each."""
        low = lowered(block.data)
        letter = (low >= 97) & (low <= 122)
        starts, ends, owner = words(block)
        if not len(starts):
            return [], []
        solid = letter | ((low >= 48) & (low <= 57)) | (low >= 128)
        sign = (ends - starts == 1) & STAND_INS[low[starts]]
        last = np.maximum.accumulate(np.where(solid, np.arange(len(low)), -1))[ends - 1] + 1
        ends = np.maximum(last, starts)  # signs that close a word are punctuation
        triple = np.zeros(len(low), bool)
        triple[2:] = letter[2:] & (low[2:] == low[1:-1]) & (low[2:] == low[:-2])

        def within(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked, dtype=np.int32)])
            return total[ends] - total[starts]

        letters = within(letter)
        odd = np.flatnonzero((letters > 0) & (ends - starts > 2) & ((within(STAND_INS[low]) > 0) | (within(triple) > 0)))
        raw = low.tobytes().decode("latin-1")
        found = [self.known[raw[a:b]] for a, b in zip(starts[odd].tolist(), ends[odd].tolist())]
        of = owner[odd].tolist()
        single = sign | ((ends - starts == 1) & (letter | STAND_INS[low])[starts])
        joined = single[1:] & single[:-1] & (owner[1:] == owner[:-1])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
        some = np.concatenate([[0], np.cumsum(letter[starts] & single)])
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a + 1 >= FEWEST_APART and some[b + 1] > some[a]:  # letters set apart
                for word in readings("".join(raw[i] for i in starts[a : b + 1].tolist())):
                    found.append(self.known[" ".join(word)])
                    of.append(int(owner[a]))
        return found, of


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and word beginnings of four to eight bytes, with the text of each."""
    low = lowered(block.data)
    starts, ends, owner = spans(((low >= 97) & (low <= 122)) | (low >= 128), block)
    prefix = prefix_hashes(low)
    hashes, owners = [span_hashes(prefix, starts, ends)], [owner]
    for size in (4, 5, 6, 8):
        long = ends - starts >= size
        hashes.append(mix(span_hashes(prefix, starts[long], starts[long] + size) + np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(hashes), np.concatenate(owners)


def restored_features(block: Block, restorer: Restorer) -> tuple[np.ndarray, np.ndarray]:
    """Features of the plain and the restored words of a block."""
    hashes, owner = features(block)
    found, of = restorer.found(block)
    if found:
        for more in blocks(pa.array(found, pa.string())):
            h, o = features(more)
            hashes, owner = np.concatenate([hashes, h]), np.concatenate([owner, np.array(of[more.first : more.last])[o]])
    return hashes, owner


class Evidence(NamedTuple):
    """Features that speak for toxicity, by ascending hash, with their log ratios and the logistic curve."""

    hashes: np.ndarray
    ratios: np.ndarray
    letters: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


class Scorer:
    """Strongest evidence of each text; a bit for the top of each known hash spares most searches."""

    def __init__(self, evidence: Evidence):
        self.evidence, self.restorer = evidence, Restorer(evidence.letters)
        self.near = np.zeros(1 << 22, bool)
        self.near[(evidence.hashes >> np.uint64(42)).astype(np.intp)] = True

    def strongest(self, texts: pa.Array) -> np.ndarray:
        out = [np.empty(0)]
        for block in blocks(texts):
            top = np.zeros(block.last - block.first)
            hashes, owner = restored_features(block, self.restorer)
            maybe = self.near[(hashes >> np.uint64(42)).astype(np.intp)]
            hashes, owner = hashes[maybe], owner[maybe]
            at = np.minimum(np.searchsorted(self.evidence.hashes, hashes), max(len(self.evidence.hashes) - 1, 0))
            if len(hashes):
                real = self.evidence.hashes[at] == hashes
                np.maximum.at(top, owner[real], self.evidence.ratios[at[real]])
            out.append(top)
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(self.evidence.hashes):
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.evidence.slope * self.strongest(texts) + self.evidence.offset, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, parts: int = 4, held: int = 2, per_class: int = PER_CLASS) -> Evidence:
    """Learn evidence from a bounded sample outside the held-out fold; a fifth of it only fits the curve."""
    letters = letter_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(letters)
    sample = stored(labelled_texts(docs, labels, "toxic", parts, held, per_class), "toxicity-sample")
    curve = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, F.lit(False))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for block in blocks(batch.column("text")):
                hashes, owner = restored_features(block, restorer)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, toxic = hashes[new], label[block.first + owner[new]]
                found, at = np.unique(hashes, return_index=True)
                held_by = np.diff(np.append(at, len(hashes)))
                by = np.add.reduceat(toxic, at) if len(at) else np.empty(0)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(by.astype(np.int64)), pa.array((held_by - by).astype(np.int64))], names=["feature", "toxic", "clean"])

    sizes = {r.label: r["count"] for r in sample.where(~curve).groupBy("label").count().collect()}
    none = Evidence(np.empty(0, np.uint64), np.empty(0), letters)
    if len(sizes) < 2:
        return none
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    counts = sample.where(~curve).select("text", "label").mapInArrow(hashed, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    kept = counts.where(F.col("toxic") >= FEWEST).select("feature", ratio.alias("ratio")).where("ratio > 1")
    found = kept.orderBy(F.desc("ratio"), "feature").limit(MOST_EVIDENCE).toPandas()
    if not len(found):
        return none
    hashes = found["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    evidence = Evidence(hashes[order], found["ratio"].to_numpy()[order], letters)
    rest = [(r.strongest, r.label) for r in strongest(sample.where(curve), evidence, "label").collect()]
    if len({label for _, label in rest}) < 2:
        return evidence._replace(offset=-5.0)
    return Evidence(*evidence[:3], *calibrate(np.array([s for s, _ in rest]), np.array([k for _, k in rest])))


def _scored(docs: DataFrame, evidence: Evidence, what: str, *keep: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = pa.array(getattr(scorer, what)(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), found], names=[*keep, what])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(run, ", ".join([*(f"{k} {kinds[k]}" for k in keep), f"{what} double"]))


def strongest(docs: DataFrame, evidence: Evidence, *keep: str) -> DataFrame:
    """The columns keep, and the strongest evidence of each whole text."""
    return _scored(docs, evidence, "strongest", *keep)


def rate(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document its toxicity score and whether it reaches the threshold, learned from three quarters of the ids."""
    scored = _scored(docs, train(docs, labels), "score", "doc_id")
    return scored.select("doc_id", is_held_out(4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
