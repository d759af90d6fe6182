"""Stretches of text that repeat themselves at once: loops of generated text, pasted rows, refrains.

A run is a stretch of at least LEAST_WORDS words that holds its smallest period at
least LEAST_TURNS times and that no neighbouring word extends.  Runs are found with
a dictionary of basic factors: every stretch of 1, 2, 4, 8, ... words gets a name,
equal stretches of one text the same one, and the names of one length come from
pairs of names of half that length.

- Within twice its length, the occurrences of a factor stand at equal distances, and
  this distance is the period of the text there.  A factor of ``size`` words whose
  next occurrence is ``size`` words or less away therefore proposes a period.
- Each period is taken from one length only, the least power of two that is not
  shorter.  There, all starts inside a run propose the same period and no start
  outside does, so a row of equal proposals is a whole run: extending it would break
  the period, and no run is found twice.
- Factors that do not recur in their text are dropped before the next length.

Words are separated by blanks, tabs and line breaks and compared as they are.  Null,
empty and blank texts have no runs; repeated rows and ids are one text each.  A task
holds one block of texts, or one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.scan import blocks

LEAST_WORDS = 24
LEAST_TURNS = 3
RUN = "struct<start: long, length: long, period: long>"


def find_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of the runs of several texts whose numbered words stand in one array, by first word and period."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    end = np.cumsum(lengths)[owner]
    at, factor, size = np.arange(len(words)), words.astype(np.int64), 1
    found = [np.empty((3, 0), np.int64)]
    while len(at):
        order = np.argsort(factor, kind="stable")
        place, alike = at[order], factor[order]
        differs = alike[1:] != alike[:-1]
        again = ~differs & (owner[place[1:]] == owner[place[:-1]])
        step = np.zeros(len(at), np.int64)
        step[order[:-1][again]] = (place[1:] - place[:-1])[again]
        proposes = (step <= size) & (2 * step > size)
        start, period = at[proposes], step[proposes]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1] + 1) | (period[1:] != period[:-1])
        first = np.flatnonzero(new)
        start, period, length = start[first], period[first], np.diff(np.append(first, len(start))) - 1 + size + period[first]
        long = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
        found.append(np.stack([start[long], length[long], period[long]]))

        name = np.full(len(words) + size, -1)  # names of the factors that recur, by place
        number = np.concatenate([[0], np.cumsum(differs)])
        name[place[:-1][again]] = number[:-1][again]
        name[place[1:][again]] = number[1:][again]
        at = at[(name[at] >= 0) & (name[at + size] >= 0) & (at + 2 * size <= end[at])]
        factor = name[at] * len(words) + name[at + size]
        size *= 2
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def repetitive(starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray, n: int) -> np.ndarray:
    """Marks those of n words that a run holds after its first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def collapse(docs: DataFrame) -> DataFrame:
    """Per row its doc_id, its runs by start and period, and its words with each run cut to one period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                raw = block.data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(block.starts, block.starts[1:])]
                lengths = np.array([len(t) for t in texts])
                words = [w for t in texts for w in t]
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
                start, length, period = find_runs(numbers, lengths)
                kept = ~repetitive(start, length, period, len(words))
                first = np.append(0, np.cumsum(lengths))
                cuts = np.searchsorted(start, first)
                within = start - np.repeat(first[:-1], np.diff(cuts))
                runs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (within, length, period)], names=["start", "length", "period"])
                rest = [b" ".join(compress(t, kept[a:])) for t, a in zip(texts, first)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(texts)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs), pa.array(rest, pa.binary())],
                    names=["doc_id", "runs", "collapsed"],
                )

    schema = docs.select("doc_id").withColumns({"runs": F.lit(None).cast(f"array<{RUN}>"), "collapsed": F.lit(None).cast("binary")}).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row how many runs it has, the one with the most turns, and digests of all runs and of the collapsed text.

    Of runs with equally many turns the first counts, and of these the one with the shortest period.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    strongest = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, r: F.when(more(best, r), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse(docs).withColumn("strongest", strongest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
