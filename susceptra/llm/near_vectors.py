"""Near-equal vectors, found through an index over the order of their nearest pivots.

Pivots are spread-out vectors of the collection.  Every vector is described by its
NEAREST pivots in order of closeness and is filed in the inverted list of each.
Vectors that share at least SHARED pivots are candidates, and candidates link when
their cosine in double precision is at least THRESHOLD.  A pair is handled only in
the list of its lowest shared pivot.

Equal vectors are filed once and counted with their number.  A long list is dealt
into blocks, and each pair of blocks is a group of bounded size.  Groups return a
count of links and the lowest linked vector for each vector, never the pairs.

Vectors are compared with those of their own length, each length on its own.  Vectors
that are null, zero or hold null or non-finite components link with nothing, and so do
rows without an id.  Every row is returned once; a repeated row is one more vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from susceptra.llm.components import components
from susceptra.llm.store import stored

THRESHOLD = 0.95
NEAREST = 8
SHARED = 2
#: Pivots for n vectors: PIVOT_RATE times the root of n, at most MOST_PIVOTS, drawn by hash.
PIVOT_RATE = 8
MOST_PIVOTS = 1 << 14
#: Two pivots are less alike than this, so that a dense group does not take up the pivots.
PIVOT_COSINE = 0.7
BLOCK = 1500


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of length one in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps very small and very large vectors from under- or overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def with_digests(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, digest) of every row; vector and digest are null if it cannot link at all."""
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            ends = column.offsets.to_numpy()
            parts = column.values.to_numpy(zero_copy_only=False) + 0.0  # -0 becomes 0
            digests = [hashlib.blake2b(parts[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(ends, ends[1:])]
            yield batch.append_column("digest", pa.array(digests, pa.binary()))

    return vectors.select("vec_id", F.when(sound, v).alias("vector")).mapInArrow(run, "vec_id long, vector array<double>, digest binary")


def choose_pivots(distinct: DataFrame, n: int, size: int) -> np.ndarray:
    """A bounded draw of vectors, those close to an earlier one left out."""
    drawn = distinct.orderBy(F.xxhash64("digest"), "digest").limit(min(MOST_PIVOTS, int(PIVOT_RATE * n**0.5) + NEAREST))
    rows = unit(drawn.select("vector").toArrow().column("vector").combine_chunks(), size)
    kept = np.empty((0, size))
    for a in range(0, len(rows), 256):
        block = rows[a : a + 256]
        block = block[(block @ kept.T < PIVOT_COSINE).all(1)]
        for row in block:
            if len(kept) <= a or (kept[-256:] @ row < PIVOT_COSINE).all():
                kept = np.concatenate([kept, row[None]])
    return kept


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each row's nearest pivots, nearest first."""
    close = rows @ pivots.T
    k = min(NEAREST, len(pivots))
    some = np.argpartition(-close, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(close, some, 1), axis=1, kind="stable")
    return np.take_along_axis(some, order, 1).astype(np.int32)


def shared_pivots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows how many pivots they share, and the lowest of these."""
    count = np.zeros((len(a), len(b)), np.int8)
    lowest = np.full((len(a), len(b)), np.iinfo(np.int32).max, np.int32)
    for x in a.T:
        for y in b.T:
            same = x[:, None] == y
            count += same
            np.minimum(lowest, x[:, None], out=lowest, where=same)
    return count, lowest


def lowest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The lowest id that each row reaches over links; linked is symmetric."""
    at, to = np.nonzero(linked)
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, at, low[to])
        if (new == low).all():
            return low
        low = new


def compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Links within a pair of blocks of one pivot's list, as a count and the lowest linked vector for each vector."""
    pivot, low, high = (k.as_py() for k in key)
    column = {c: rows.column(c).combine_chunks() for c in ("id", "copies", "block", "order", "vector")}
    ids, copies, block = (column[c].to_numpy() for c in ("id", "copies", "block"))
    order = column["order"].flatten().to_numpy().reshape(len(ids), -1)
    vectors = column["vector"].flatten().to_numpy().reshape(len(ids), -1)
    count, lowest = shared_pivots(order, order)
    linked = (count >= min(SHARED, order.shape[1])) & (lowest == pivot) & (vectors @ vectors.T >= THRESHOLD)
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= block[:, None] != block
    some = linked.any(1)
    return pa.table({"id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "low": lowest_linked(linked, ids)[some]})


def links_of_one_length(distinct: DataFrame, size: int) -> DataFrame:
    """(digest, n_links, component_id) of distinct vectors with so many components; distinct: digest, id, copies, vector."""
    pivots = distinct.sparkSession.sparkContext.broadcast(choose_pivots(distinct, distinct.count(), size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1024):
                part = batch.slice(a, 1024)
                rows = unit(part.column("vector"), size)
                columns = [part.column("id"), part.column("copies"), pa.array(list(nearest_pivots(rows, pivots.value)), pa.list_(pa.int32())), pa.array(list(rows), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "copies", "order", "vector"])

    index = stored(distinct.select("id", "copies", "vector").mapInArrow(describe, "id long, copies long, order array<int>, vector array<double>"), "pivot-orders")
    lists = index.select("*", F.explode("order").alias("pivot"))
    sizes = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = lists.join(F.broadcast(sizes), "pivot").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("pivot", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "id", "copies", "block", "order", "vector")
    found = stored(dealt.groupBy("pivot", "a", "b").applyInArrow(compare, "id long, links long, low long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    own = distinct.select("digest", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    return own.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Per vector how many others link with it, the lowest id reachable over links, and whether that is its own."""
    rows = stored(with_digests(vectors), "vectors")
    distinct = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    out = rows.select("vec_id", "digest")
    lengths = [links_of_one_length(distinct.where(F.col("size") == r["size"]), r["size"]) for r in distinct.select("size").distinct().collect()]
    if lengths:
        out = out.join(reduce(DataFrame.union, lengths), "digest", "left")
    else:
        out = out.select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))
