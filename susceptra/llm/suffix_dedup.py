"""Removal of every passage of 100 bytes or more that also stands earlier in the collection.

Texts are compared through a prefix-free parse.  In each string of 100 bytes the
24 bytes with the least rolling hash are its trigger; starts with the same trigger
form a phrase, so equal strings always meet under one trigger and at one distance
from it.  The parse is the phrases in order of id and place, the dictionary its
distinct phrases.

- A phrase that the parse holds earlier is a repetition throughout.
- Dictionary phrases that share a trigger may overlap in part.  Their suffix array,
  built by doubling ranks up to 100 bytes, puts equal strings side by side, and the
  parse tells which of them comes first.
- A trigger with very many phrases is not sorted in one task: its strings become
  rows, and Spark finds the first of each.

Every byte of a string that also starts earlier (in a smaller id, or before in the
same text) is removed, judged on the input.  Null texts count as empty, texts under
100 bytes stay whole, and of equal texts the one with the smallest id stays.  Copies of
one row are the same text and keep the same bytes.  A row without an id stays whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.scan import Block, blocks, prefix_hashes, span_hashes
from susceptra.llm.store import stored

LENGTH = 100
TRIGGER = 24
#: Most phrases of one trigger whose suffixes are sorted in one task.
MOST_PHRASES = 4000
#: Bytes of phrases whose suffixes are sorted together, unless one trigger has more; sorting takes up to a hundred times as much memory.
SORT_BYTES = 1 << 18
MARKS = "trigger long, doc_id long, start long, starts long, repeated boolean"


def phrases(block: Block) -> tuple[np.ndarray, ...]:
    """Trigger, content hash, text number, first start and number of starts of each phrase of a block."""
    empty = np.empty(0, np.int64)
    if len(block.data) < LENGTH:
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    prefix = prefix_hashes(block.data)
    at = np.arange(len(block.data) - TRIGGER + 1)
    gram = span_hashes(prefix, at, at + TRIGGER)
    width = LENGTH - TRIGGER + 1
    least, reach = gram, 1
    while reach < width:  # minimum over windows that double until they have the full width
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = np.repeat(np.arange(len(block.lengths)), block.lengths)[: len(least)]
    start = np.flatnonzero(at[: len(least)] + LENGTH <= block.starts[owner + 1])
    if not len(start):
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty, empty
    trigger = least[start]
    new = gram[start + width - 1] == trigger  # a trigger that enters takes over from an equal one before it
    new[0] = True
    new[1:] |= (trigger[1:] != trigger[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    return trigger[first], span_hashes(prefix, begin, begin + count - 1 + LENGTH), owner[begin], begin - block.starts[owner[begin]], count


def parse(docs: DataFrame) -> DataFrame:
    """(trigger, content, doc_id, start, starts) of every phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in blocks(batch.column("text")):
                trigger, content, text, start, starts = phrases(block)
                columns = [pa.array(trigger.view(np.int64)), pa.array(content.view(np.int64)), ids.take(pa.array(block.first + text)), pa.array(start), pa.array(starts)]
                yield pa.RecordBatch.from_arrays(columns, names=["trigger", "content", "doc_id", "start", "starts"])

    return docs.select("doc_id", "text").mapInArrow(run, "trigger long, content long, doc_id long, start long, starts long")


def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From phrases in order of trigger, content, id and start: repeated ones, and dictionary phrases that share a trigger.

    Holds one batch and the last dictionary phrase before it, however many rows a trigger has.
    """
    held = np.empty((0, 6), np.int64)  # the last dictionary phrase, with whether it was returned already
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy() for c in ("trigger", "content", "doc_id", "start", "starts")] + [np.zeros(batch.num_rows, np.int64)], 1)
        if not len(rows):
            continue
        rows = np.concatenate([held, rows])
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
        entry = rows[new]
        shares = np.zeros(len(entry), bool)
        same = entry[1:, 0] == entry[:-1, 0]
        shares[1:] |= same
        shares[:-1] |= same
        again = ~new & (rows[:, 2:4] != entry[np.cumsum(new) - 1][:, 2:4]).any(1)  # a copy of the row that holds the first one is no repetition
        out = np.concatenate([rows[again], entry[shares & (entry[:, 5] == 0)]])
        held = entry[-1:].copy()
        held[:, 5] |= shares[-1]
        repeated = np.arange(len(out)) < again.sum()
        yield pa.RecordBatch.from_arrays([*(pa.array(out[:, k]) for k in (0, 2, 3, 4)), pa.array(repeated)], names=["trigger", "doc_id", "start", "starts", "repeated"])


def ranks(data: np.ndarray) -> np.ndarray:
    """The rank of the LENGTH bytes from each place of data in the order of all of them, equal strings alike."""
    word, n = np.concatenate([data, np.zeros(LENGTH, np.uint8)]).astype(np.uint64), len(data)
    for size in (1, 2, 4):
        word = word << np.uint64(8 * size) | np.append(word[size:], np.zeros(size, np.uint64))
    _, rank = np.unique(word, return_inverse=True)
    size = 8
    while size < LENGTH:
        step = min(size, LENGTH - size)
        pair = rank.astype(np.uint64) << np.uint64(32) | np.append(rank[step:], np.zeros(step, np.int64)).astype(np.uint64)
        _, rank = np.unique(pair, return_inverse=True)
        size += step
    return rank[:n]


def runs(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first start and length of the runs of neighbouring starts, which come in order."""
    new = np.ones(len(start), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return text[first], start[first], np.diff(np.append(first, len(start)))


def later_starts(rows: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of phrases (doc_id, start, starts, bytes): the runs of starts whose string an earlier phrase holds."""
    rows = sorted(set(rows))
    data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
    doc, begin, starts, size = (np.array(c, np.int64) for c in zip(*((r[0], r[1], r[2], len(r[3])) for r in rows)))
    phrase = np.repeat(np.arange(len(rows)), starts)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(starts) - starts, starts)
    rank = ranks(data)[(np.cumsum(size) - size)[phrase] + within]
    _, first = np.unique(rank, return_index=True)
    later = np.ones(len(rank), bool)
    later[first] = False
    return runs(doc[phrase[later]], (begin[phrase] + within)[later])


def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated starts among dictionary phrases that come in order of trigger; whole triggers are sorted together."""
    rows, size, last = [], 0, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in later_starts(rows)], names=["doc_id", "start", "starts"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("trigger", "doc_id", "start", "starts", "phrase"))):
            if row[0] != last and size >= SORT_BYTES:
                yield done()
                rows, size = [], 0
            last = row[0]
            rows.append(row[1:])
            size += len(row[4])
    if rows:
        yield done()


def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of 100 bytes of each phrase as a row of its hash and place."""
    for batch in batches:
        for trigger, doc, start, starts, phrase in zip(*(batch.column(c).to_pylist() for c in ("trigger", "doc_id", "start", "starts", "phrase"))):
            at = np.arange(starts)
            found = span_hashes(prefix_hashes(np.frombuffer(phrase, np.uint8)), at, at + LENGTH)
            columns = [np.full(starts, trigger), found.view(np.int64), np.full(starts, doc), start + at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["trigger", "string", "doc_id", "start"])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, start, starts): runs of places at which a string of 100 bytes begins that also stands earlier."""
    docs = docs.where("doc_id is not null")
    order = ["trigger", "content", "doc_id", "start"]
    marked = stored(parse(docs).repartition("trigger").sortWithinPartitions(*order).mapInArrow(mark, MARKS), "phrases")
    entries = marked.where("not repeated").drop("repeated")
    large = stored(entries.groupBy("trigger").count().where(F.col("count") > MOST_PHRASES).select("trigger", F.lit(True).alias("large")), "large-triggers")
    by_text = entries.join(large, "trigger", "left").groupBy("doc_id").agg(F.collect_list(F.struct("trigger", "start", "starts", "large")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
                raw = text.as_py().encode()
                found = [(w["trigger"], doc, w["start"], w["starts"], raw[w["start"] : w["start"] + w["starts"] - 1 + LENGTH], bool(w["large"])) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["trigger", "doc_id", "start", "starts", "phrase", "large"])

    dictionary = docs.select("doc_id", "text").join(by_text, "doc_id").mapInArrow(cut, "trigger long, doc_id long, start long, starts long, phrase binary, large boolean")
    dictionary = stored(dictionary, "dictionary")
    places = "doc_id long, start long, starts long"
    some = dictionary.where("not large").repartition("trigger").sortWithinPartitions("trigger").mapInArrow(overlaps, places)
    rows = dictionary.where("large").mapInArrow(strings, "trigger long, string long, doc_id long, start long")
    first = rows.groupBy("trigger", "string").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    many = rows.join(first, ["trigger", "string"]).where("struct(doc_id, start) <> first").select("doc_id", "start", F.lit(1).cast("long").alias("starts"))
    return marked.where("repeated").select("doc_id", "start", "starts").union(some).union(many)


def deduplicate(docs: DataFrame) -> DataFrame:
    """Docs with kept (binary: the bytes that remain), n_bytes, n_removed and n_spans; columns of these names are replaced."""
    plain = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    spans = repeated_starts(docs).groupBy("doc_id").agg(F.collect_list("start").alias("_starts"), F.collect_list("starts").alias("_counts"))
    columns = plain.columns

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, counts in zip(batch.column("text"), batch.column("_starts"), batch.column("_counts")):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int64)
                if starts.is_valid:
                    begin, count = starts.values.to_numpy(), counts.values.to_numpy()
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + count - 1 + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((raw[~gone].tobytes(), len(raw), int(gone.sum()), n_spans))
            made = zip(*out) if out else ([], [], [], [])
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *(pa.array(c, k) for c, k in zip(made, kinds))], names=[*columns, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = plain.withColumns({"kept": F.lit(b""), **{c: F.lit(0).cast("long") for c in ("n_bytes", "n_removed", "n_spans")}}).schema
    return plain.join(spans, "doc_id", "left").mapInArrow(remove, schema)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document its size, how much of it repeats earlier text, and the digest of what remains."""
    return deduplicate(docs.select("doc_id", "text")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
