"""Language of whole texts by a small convolutional network over their bytes.

A text is cut into windows of WINDOW bytes.  Filters of several widths run over
the embedded bytes, the largest response of each filter is kept, and a softmax
layer names the language.  A text's answer is the mean over all of its windows.

Texts that are null or have no letter are ``und`` with score 0, and so is every
text if there is no labelled one to learn from.  Equal scores go to the language
that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.samples import fold, is_held_out, sample_by_class
from susceptra.llm.scan import Block, blocks

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8
#: Most labelled texts of each language to learn from, and most windows of each of them.
PER_CLASS = 1200
WINDOWS_PER_TEXT = 4
STEPS, BATCH, RATE = 300, 64, 0.01


class Model(NamedTuple):
    """Byte embedding, filters of all widths in one matrix, output layer and language names."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    names: list[str]


def windows(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a block as rows, short ones filled up with zeros, and the text of each."""
    count = -(-block.lengths // WINDOW)
    owner = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = (block.starts[owner] + within * WINDOW)[:, None] + np.arange(WINDOW)
    inside = at < block.starts[owner + 1][:, None]
    return np.where(inside, block.data[np.minimum(at, max(len(block.data) - 1, 0))], 0), owner


def width_mask() -> np.ndarray:
    """Which inputs of the widest filter each filter sees; narrower ones see only the first bytes."""
    rows = np.repeat(np.arange(max(WIDTHS)), DEPTH)
    return (rows[:, None] < np.repeat(WIDTHS, FILTERS)[None, :]).astype(np.float32)


def stretches(rows: np.ndarray, model: Model) -> np.ndarray:
    """The embedded bytes under the widest filter at each position of each window."""
    embedded = model.embedding[rows].reshape(len(rows), -1)
    view = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS) * DEPTH, 1)[:, ::DEPTH]
    return np.ascontiguousarray(view)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def probabilities(rows: np.ndarray, model: Model, size: int = 128) -> np.ndarray:
    """The share that each language gets of each window."""
    out = []
    for a in range(0, len(rows), size):
        top = (stretches(rows[a : a + size], model) @ model.filters).max(1)
        out.append(softmax(np.maximum(top + model.bias, 0) @ model.out + model.out_bias))
    return np.concatenate(out) if out else np.empty((0, len(model.names)))


def fit(rows: np.ndarray, labels: np.ndarray, names: list[str], seed: int = 3) -> Model:
    """Train by Adam on the cross-entropy of single windows; labels are places in names."""
    draw = np.random.default_rng(seed)
    inputs, filters = max(WIDTHS) * DEPTH, len(WIDTHS) * FILTERS
    mask = width_mask()
    weights = [
        draw.normal(0, 0.5, (256, DEPTH)), draw.normal(0, inputs**-0.5, (inputs, filters)) * mask, np.zeros(filters),
        draw.normal(0, filters**-0.5, (filters, len(names))), np.zeros(len(names)),
    ]
    weights = [w.astype(np.float32) for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    places = [np.flatnonzero(labels == k) for k in range(len(names))]
    for step in range(1, STEPS + 1):
        at = np.concatenate([draw.choice(p, max(1, BATCH // len(names))) for p in places])
        model = Model(*weights, names)
        x = stretches(rows[at], model)
        response = x @ model.filters
        best = response.argmax(1)
        each = np.arange(len(at))[:, None]
        top = np.maximum(response[each, best, np.arange(filters)] + model.bias, 0)
        error = softmax(top @ model.out + model.out_bias)
        error[np.arange(len(at)), labels[at]] -= 1
        error /= len(at)
        back = (error @ model.out.T) * (top > 0)
        seen = x[each, best]  # what the strongest position of each filter saw
        to_input = (back[:, :, None] * model.filters.T[None]).reshape(len(at), filters, max(WIDTHS), DEPTH)
        byte = rows[at][each[:, :, None], np.minimum(best[:, :, None] + np.arange(max(WIDTHS)), WINDOW - 1)]
        embedding = np.zeros_like(model.embedding)
        np.add.at(embedding, byte, to_input)
        slopes = [embedding, np.einsum("nfi,nf->if", seen, back) * mask, back.sum(0), top.T @ error, error.sum(0)]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            pace = RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            weights[k] = (weights[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return Model(*weights, names)


def train(docs: DataFrame, parts: int = 4, held: int = 2, per_class: int = PER_CLASS) -> Model | None:
    """Learn from a bounded sample of the texts with a language outside the held-out fold."""
    known = docs.where((fold(parts) != held) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows, langs = batch.column("lang").to_pylist(), [], []
            for block in blocks(batch.column("text")):
                found, owner = windows(block)
                for i in range(len(block.lengths)):
                    mine = np.flatnonzero(owner == i)
                    for k in np.unique(np.linspace(0, len(mine) - 1, WINDOWS_PER_TEXT).astype(int)):
                        rows.append(found[mine[k]].tobytes())
                        langs.append(names[block.first + i])
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], names=["lang", "row"])

    got = sorted((r.lang, r.row) for r in sample_by_class(known, "lang", per_class).mapInArrow(cut, "lang string, row binary").collect())
    if not got:
        return None
    names = sorted({lang for lang, _ in got})
    rows = np.frombuffer(b"".join(row for _, row in got), np.uint8).reshape(-1, WINDOW)
    return fit(rows, np.array([names.index(lang) for lang, _ in got]), names)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Docs with lang_pred and score; every other column stays."""
    plain = docs.drop("lang_pred", "score")
    if model is None:
        return plain.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            total = [np.empty((0, len(model.names)))]
            for block in blocks(batch.column("text")):
                rows, owner = windows(block)
                sums = np.zeros((len(block.lengths), len(model.names)))
                np.add.at(sums, owner, probabilities(rows, model))
                total.append(sums / np.maximum(-(-block.lengths // WINDOW), 1)[:, None])
            share = np.concatenate(total)
            langs = pa.array([model.names[k] for k in share.argmax(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), langs, pa.array(share.max(1))], names=[*columns, "lang_pred", "score"])

    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = plain.mapInArrow(run, schema)
    return found.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)})


def label(docs: DataFrame) -> DataFrame:
    """Per document its predicted language and score, learned from three quarters of the ids."""
    found = identify(docs.select("doc_id", "text"), train(docs))
    return found.select("doc_id", is_held_out(4, 2).alias("held_out"), "lang_pred", "score")
