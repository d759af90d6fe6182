"""Texts whose sets of word shingles are alike, joined through groups of similar texts.

A text's set holds its distinct runs of five words, lower-cased in A-Z.  Two texts
link when their sets share at least 80 % of their union, and linked texts form
components.  Instead of comparing texts pair by pair:

1. Texts with equal sets are one from the start.
2. Every set is reduced to its first shingles in one order for all texts, common
   shingles last.  Alike sets must share a known number of these, so a shingle
   that only one set has is dropped at once.  So is a set that shares too few
   shingles with all other sets together, first by these shingles, then by all of
   its own: texts that merely quote the same passage never meet.
3. Each set joins the set that heads most of its kept shingles, which partitions
   similar texts into groups.  A token-group matrix holds which shingles occur in
   which group.  It bounds how much a set can share with any member of another
   group; groups that can reach the threshold are opened to the set and become one.
4. Each group is compared in pairs of blocks, each in one task that returns only
   which sets hang together.

All comparisons are on whole sets, so the components are exact up to collisions
of 64-bit hashes.  Null, empty and blank texts have no shingles and link with
nothing; a text of fewer than five words is one shingle.  Repeated ids are one text each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from susceptra.llm.components import components
from susceptra.llm.near_vectors import lowest_linked
from susceptra.llm.scan import WORD_BASE, Block, blocks, lowered, mix, prefix_hashes, shingles, span_hashes, words
from susceptra.llm.store import matching, stored

SIZE = 5
PERCENT = 80
#: Buckets in which shingles are counted to tell common ones; any choice of common ones gives the same links.
BUCKETS = 1 << 20
#: About how many sets of a group a block holds.
BLOCK = 500


def shingle_sets(block: Block, size: int = SIZE) -> list[np.ndarray]:
    """The ascending distinct shingle hashes of each text of a block."""
    starts, ends, owner = words(block)
    word = span_hashes(prefix_hashes(lowered(block.data)), starts, ends)
    hashes, first = shingles(word, owner, size)
    of = owner[first]
    count = np.bincount(owner, minlength=len(block.lengths))
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(owner, short)
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            on = count[short] > k
            whole[on] = whole[on] * np.uint64(WORD_BASE) + word[begin[on] + k]
        hashes, of = np.concatenate([hashes, mix(whole + count[short].astype(np.uint64))]), np.concatenate([of, short])
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    hashes, of = hashes[new], of[new]
    cuts = np.searchsorted(of, np.arange(len(count) + 1))
    return [hashes[a:b] for a, b in zip(cuts, cuts[1:])]


def common_buckets(docs: DataFrame) -> np.ndarray:
    """Marks the buckets whose shingles occur clearly more often than chance would have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                starts, ends, owner = words(block)
                found, _ = shingles(span_hashes(prefix_hashes(lowered(block.data)), starts, ends), owner, SIZE)
                total += np.bincount((found >> np.uint64(44)).astype(np.int64), minlength=BUCKETS)
        mean = total.mean()
        at = np.flatnonzero(total > mean + 4 * mean**0.5 + 4)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array((total[at] - mean).astype(np.int64))], names=["bucket", "excess"])

    excess = docs.select("text").mapInArrow(count, "bucket long, excess long").groupBy("bucket").agg(F.sum("excess").alias("excess"))
    out = np.zeros(BUCKETS, bool)
    out[[r.bucket for r in excess.where("excess >= 40").select("bucket").collect()]] = True
    return out


def kept_length(n: int) -> int:
    """How many first shingles of a set of n are kept: those that may be missing from an alike set, one more, and a tenth."""
    return n - -(-n * PERCENT // 100) + 1 + n // 10


def least_shared(n: Column) -> Column:
    """How many kept shingles a set of n shares at least with any alike set."""
    return F.lit(1) + F.floor(F.ceil(n * PERCENT / 100) / 10)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n, digest, first): set size, digest of the set and its first shingles, common ones last."""
    common = docs.sparkSession.sparkContext.broadcast(common_buckets(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, first = [], [], []
            for block in blocks(batch.column("text")):
                for found in shingle_sets(block):
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    last = common.value[(found >> np.uint64(44)).astype(np.intp)]
                    first.append(np.concatenate([found[~last], found[last]])[: kept_length(len(found))].view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(first, pa.list_(pa.int64()))], names=["doc_id", "n", "digest", "first"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, digest binary, first array<long>")


def shingle_table(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, set) of the texts with these ids; a set is its ascending hashes in one binary."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for block in blocks(batch.column("text")) for s in shingle_sets(block)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "set"])

    return matching(docs.select("doc_id", "text"), ids).mapInArrow(build, "doc_id long, set binary")


def whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(token, doc, n): a row for each shingle of the texts with these ids."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                sets = shingle_sets(block)
                size = np.array([len(s) for s in sets])
                columns = np.concatenate(sets).view(np.int64), np.repeat(ids[block.first : block.last], size), np.repeat(size, size)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "doc", "n"])

    return matching(docs.select("doc_id", "text"), ids).mapInArrow(build, "token long, doc long, n long")


def with_partners(tokens: DataFrame, least: Column) -> DataFrame:
    """(doc_id) of the sets with at least this many shingles that other sets have too."""
    several = tokens.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1")
    return several.groupBy("doc", "n").count().where(F.col("count") >= least).select(F.col("doc").alias("doc_id"))


def comparable(representatives: DataFrame, docs: DataFrame) -> DataFrame:
    """The sets of which enough lies in other sets for one of these to be alike."""
    n = F.col("n")
    likely = with_partners(kept_shingles(representatives), least_shared(n))
    ids = with_partners(whole_sets(docs, likely), F.ceil(n * PERCENT / 100))
    return matching(representatives, ids.withColumnRenamed("doc_id", "doc"), key="doc")


def kept_shingles(representatives: DataFrame) -> DataFrame:
    """(token, doc, n): a row for each kept shingle."""
    return representatives.select(F.explode("first").alias("token"), "doc", "n")


def shared_shingles(representatives: DataFrame) -> DataFrame:
    """(token, doc, n, head) of the kept shingles that several sets have; head is one of these sets."""
    tokens = kept_shingles(representatives)
    by = Window.partitionBy("token")
    found = tokens.select("token", "doc", "n", F.count("*").over(by).alias("sets"), F.min("doc").over(by).alias("head"))
    return stored(found.where("sets > 1").drop("sets"), "shared-shingles")


def partition(shared: DataFrame) -> DataFrame:
    """shared with the group of each set, so that no set can be alike with a member of another group.

    Groups start from the heads and take in whatever the token-group matrix does not rule out.
    """
    heads = shared.where("doc <> head").groupBy("doc", "n", "head").count().where(F.col("count") >= least_shared(F.col("n")))
    near = heads.groupBy("doc").agg(F.max_by("head", F.struct("count", "head")).alias("b")).withColumnRenamed("doc", "a")
    while True:
        group = components(near).withColumnRenamed("node", "doc")
        members = shared.select("token", "doc", "n").join(group, "doc", "left").withColumn("group", F.coalesce("component", "doc"))
        members = stored(members.drop("component"), "groups")
        more = stored(qualifying(token_groups(members)), "qualifying")
        if more.isEmpty():
            return members
        near = near.union(more)


def compare_group(rows: pa.Table) -> pa.Table:
    """Links within two blocks of a group, as the lowest set that each one reaches."""
    docs, block = rows.column("doc").to_numpy(), rows.column("block").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("set")]
    size = np.array([len(s) for s in sets])
    token, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    several = count > 1
    column = (np.cumsum(several) - 1)[place]
    owner, column = owner[several[place]], column[several[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= PERCENT * (size[:, None] + size - shared)
    np.fill_diagonal(linked, False)
    low = lowest_linked(linked, docs)
    some = low < docs
    return pa.table({"a": docs[some], "b": low[some]})


def within_groups(members: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, b): links that connect what is alike within each group, compared in pairs of blocks of bounded size."""
    each = members.select("doc", "group").distinct()
    sizes = each.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("docs")).where("docs > 1")
    dealt = each.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")))
    dealt = stored(dealt.select("doc", "group", "block", "blocks"), "group-blocks")
    sets = shingle_table(docs, dealt.select(F.col("doc").alias("doc_id"))).withColumnRenamed("doc_id", "doc")
    pairs = dealt.join(sets, "doc").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("group", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "doc", "block", "set")
    return stored(pairs.groupBy("group", "x", "y").applyInArrow(compare_group, "a long, b long"), "group-links")


def token_groups(members: DataFrame) -> DataFrame:
    """The token-group matrix: members' rows of the shingles that occur in several groups."""
    by = Window.partitionBy("token")
    both = members.withColumn("low", F.min("group").over(by)).withColumn("high", F.max("group").over(by)).where("low < high")
    return stored(both.select("token", "doc", "n", "group"), "token-groups")


def qualifying(matrix: DataFrame) -> DataFrame:
    """(a, b): sets, and larger groups of which some member may be alike by the matrix."""
    sizes = matrix.groupBy("group").agg(F.count_distinct("doc").alias("docs"), F.min("n").alias("least"), F.max("n").alias("most"))
    held = matrix.select("token", "group").distinct().join(sizes, "group").withColumnRenamed("group", "other")
    own = matrix.join(sizes.select("group", F.col("docs").alias("own")), "group")
    fits = (F.col("least") * PERCENT <= F.col("n") * 100) & (F.col("n") * PERCENT <= F.col("most") * 100)
    larger = F.expr("struct(own, group) < struct(docs, other)")
    bound = own.join(held, "token").where(larger & fits).groupBy("doc", "n", "other").count()
    return bound.where(F.col("count") >= least_shared(F.col("n"))).select(F.col("doc").alias("a"), F.col("other").alias("b"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """Per document its set size and component: the smallest id reachable over links, itself included."""
    signed = stored(signatures(docs), "signatures")
    sets = signed.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"), F.first("first").alias("first"))
    shared = shared_shingles(comparable(sets, docs))
    links = within_groups(partition(shared), docs)
    found = components(links).select(F.col("node").alias("doc"), "component")
    groups = sets.select("digest", "doc").join(found, "doc", "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    out = signed.select("doc_id", "n", "digest").join(groups, "digest", "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
