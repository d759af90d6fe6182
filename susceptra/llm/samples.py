"""Folds by document id, and bounded samples of labelled rows for fitting a classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int, key: str = "doc_id") -> Column:
    """The remainder by which an id is held out or learned from: CRC-32 of its decimal text modulo parts."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def is_held_out(parts: int, held: int, key: str = "doc_id") -> Column:
    """True for ids of the held-out fold; a null id is in no fold and gives false."""
    return F.coalesce(fold(parts, key) == held, F.lit(False))


def sample_by_class(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About per_class rows of each value of label, all of them where there are fewer, chosen by the hash of their id."""
    sizes = rows.groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    kept = [(F.col(label) == r[label]) & (place < per_class / r["count"]) for r in sizes if r[label] is not None]
    return rows.where(reduce(lambda a, b: a | b, kept, F.lit(False)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, parts: int, held: int, per_class: int) -> DataFrame:
    """(doc_id, text, label) of a bounded sample outside the held-out fold.

    The sample's ids are few by construction, so they are broadcast and no text is shuffled.
    """
    learned = labels.where((fold(parts) != held) & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(sample_by_class(learned, "label", per_class)), "doc_id")
