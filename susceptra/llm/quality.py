"""Text quality by a linear model over n-gram indicators scaled with class log-count ratios.

Words are reduced to their form: how they begin and end, whether they are short,
and whether they repeat one of the two words before.  Runs of one to three forms,
each with the share of the text that it makes up, are the indicators.  Each is
scaled by the log ratio of its counts in the two classes, and a hinge-loss model
is fitted to the scaled rows by dual coordinate descent.

Null and empty texts have no indicators; their score comes from the bias alone.
Without labelled rows of both classes every score is the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.samples import is_held_out, labelled_texts
from susceptra.llm.scan import WORD_BASE, Block, blocks, lowered, mix, prefix_hashes, span_hashes, words

BITS = 16
#: Most labelled rows of each class that the model is fitted to.
PER_CLASS = 6000
PENALTY = 1.0
EPOCHS = 12


def _byte_kinds() -> np.ndarray:
    """Signs stand for themselves, letters and digits for their kind."""
    out = np.arange(256, dtype=np.uint64)
    out[97:123], out[65:91], out[48:58], out[128:] = 1, 2, 3, 4
    return out


KINDS = _byte_kinds()


def indicators(block: Block) -> list[np.ndarray]:
    """The distinct indicators of each text of a block, as numbers below 2**BITS."""
    low = lowered(block.data)
    starts, ends, owner = words(block)
    word = span_hashes(prefix_hashes(low), starts, ends)
    form = KINDS[block.data[starts]] << np.uint64(16) | KINDS[block.data[ends - 1]] << np.uint64(8)
    form |= np.minimum(ends - starts, 4).astype(np.uint64) << np.uint64(4)
    for back in (1, 2):
        form[back:] |= ((word[back:] == word[:-back]) & (owner[back:] == owner[:-back])).astype(np.uint64) << np.uint64(back)
    size = np.bincount(owner, minlength=len(block.lengths))
    found = []
    run = np.zeros(len(form), np.uint64)
    for n in range(1, 4):
        run = run[: len(form) - n + 1] * np.uint64(WORD_BASE) + form[n - 1 :]
        of = owner[: len(run)]
        inside = of == owner[n - 1 :]
        gram = mix(run[inside] + np.uint64(n)) >> np.uint64(24)
        key, count = np.unique(of[inside].astype(np.uint64) << np.uint64(40) | gram, return_counts=True)
        text = key >> np.uint64(40)
        share = np.log2(count / size[text.astype(np.intp)])
        level = np.maximum(np.rint(share) + 8, 0).astype(np.uint64)
        found.append(text << np.uint64(BITS) | mix(key << np.uint64(24) | level) >> np.uint64(64 - BITS))
    found = np.unique(np.concatenate(found))
    cuts = np.searchsorted(found, np.arange(len(size) + 1, dtype=np.uint64) << np.uint64(BITS))
    found = (found & np.uint64((1 << BITS) - 1)).astype(np.int32)
    return [found[a:b] for a, b in zip(cuts, cuts[1:])]


class Model(NamedTuple):
    """Weights of the indicators, already scaled, and the curve from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum() / max(len(row), 1) ** 0.5) + self.bias

    def score(self, row: np.ndarray) -> float:
        return 1 / (1 + float(np.exp(-np.clip(self.slope * self.margin(row) + self.offset, -500, 500))))


def constant(share: float) -> Model:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return Model(np.zeros(1 << BITS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))


def calibrate(margins: np.ndarray, labels: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, by damped Newton steps."""
    at = np.zeros(2)
    x = np.stack([margins, np.ones(len(margins))], 1)
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - target) + 1e-3 * at
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at = at - step / max(1.0, float(np.abs(step).max()))
    return float(at[0]), float(at[1])


def descend(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Hinge-loss weights over scaled rows of unit indicators, by dual coordinate descent."""
    weights, bias = np.zeros(len(ratio)), 0.0
    sign = np.where(labels == 1, 1.0, -1.0)
    scaled = [ratio[r] / max(len(r), 1) ** 0.5 for r in rows]
    square = np.array([x @ x for x in scaled]) + 1.0
    dual = np.zeros(len(rows))
    most = np.where(labels == 1, 1 / max(labels.mean(), 1e-9), 1 / max(1 - labels.mean(), 1e-9)) * PENALTY / 2
    order = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gap = sign[i] * (scaled[i] @ weights[rows[i]] + bias) - 1
            new = min(max(dual[i] - gap / square[i], 0.0), most[i])
            change = (new - dual[i]) * sign[i]
            if change:
                weights[rows[i]] += change * scaled[i]
                bias += change
                dual[i] = new
    return weights * ratio, bias


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Model:
    """A model from rows of indicators and their 0 or 1 labels; every fifth row only calibrates the scores."""
    if len(set(labels.tolist())) < 2:
        return constant(float(labels.mean()) if len(labels) else 0.5)
    counts = np.ones((2, 1 << BITS))
    for row, label in zip(rows, labels):
        counts[label][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    learn = np.arange(len(rows)) % 5 > 0
    if len(set(labels[learn].tolist())) < 2 or len(set(labels[~learn].tolist())) < 2:
        learn[:] = True
    weights, bias = descend([r for r, k in zip(rows, learn) if k], labels[learn], ratio)
    model = Model(weights.astype(np.float32), bias, 1.0, 0.0)
    rest = ~learn if not learn.all() else learn
    margins = np.array([model.margin(r) for r, k in zip(rows, rest) if k])
    return Model(model.weights, bias, *calibrate(margins, labels[rest]))


def train(docs: DataFrame, labels: DataFrame, label: str, parts: int, held: int, per_class: int = PER_CLASS) -> Model:
    """Fit to at most about per_class rows of each class outside the held-out fold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for block in blocks(batch.column("text")) for row in indicators(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()), batch.column("label")], names=["doc_id", "row", "label"])

    sample = labelled_texts(docs, labels, label, parts, held, per_class)
    got = sorted(sample.mapInArrow(rows, "doc_id long, row binary, label int").collect())
    return fit([np.frombuffer(r.row, np.int32) for r in got], np.array([r.label for r in got], int))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(row) for block in blocks(batch.column("text")) for row in indicators(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def rate(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document its quality score and whether it reaches the threshold, learned from four fifths of the ids."""
    scored = score(docs, train(docs, labels, "quality", 5, 0))
    return scored.select("doc_id", is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
