"""A manifest that proves which rows a data set holds: a hash tree per source, and one over all sources.

The rows of a source, in order of id, are the leaves of its tree.  Every FAN
neighbouring nodes have one parent, whose digest is that of their digests; the last
parent of a level may have fewer children.  The roots of the sources, in order of
their names, are the leaves of the top tree.  A row is proven by the digests beside
its path to the root.

Trees are held as aligned subtrees of some levels each, each one row of a table, built in
one task.  The roots of these subtrees are the leaves of the next table, and so on.
Within a subtree nodes lie in van Emde Boas order: the upper half of its levels first,
then each subtree below them, both laid out the same way.  A path thus touches few
stretches of memory whatever their size, and the address of a node follows from its
depth and number alone.

Rows of one id keep the order of their digests, so repeated rows are leaves side by
side.  Null values differ from empty ones, and rows without a source form a source of
their own, which comes first.  An empty table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from susceptra.llm.places import numbered
from susceptra.llm.store import stored

FAN = 3
HEIGHT = 6
STEPS = "array<struct<before: string, after: string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of values in lowercase hex; each counts as its size in bytes, a colon and its text, or as '-' if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def leaves(docs: DataFrame) -> DataFrame:
    """(doc_id, source, leaf) of each document."""
    return docs.select("doc_id", "source", row_digest(*(F.col(c) for c in FIELDS)).alias("leaf"))


def levels_above(nodes: int) -> int:
    """How many levels a tree has above its leaves."""
    height = 0
    while FAN**height < nodes:
        height += 1
    return height


@lru_cache(maxsize=None)
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of each depth lie in a complete subtree of so many levels."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    size_above, size_below = sum(map(len, upper)), sum(map(len, lower))
    begin = size_above + size_below * np.arange(FAN * len(upper[-1]))
    return upper + [(begin[:, None] + inner).ravel() for inner in lower]


def parent(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def subtree(digests: list[str], height: int) -> list[str | None]:
    """All nodes over the digests in van Emde Boas order; places without a node are None."""
    at = addresses(height + 1)
    nodes: list[str | None] = [None] * sum(map(len, at))
    for depth in range(height, -1, -1):
        for address, digest in zip(at[depth].tolist(), digests):
            nodes[address] = digest
        digests = [parent(digests[i : i + FAN]) for i in range(0, len(digests), FAN)]
    return nodes


def grow(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Tables of subtrees from the leaves up, and (tree, root); nodes: tree, place, total, digest and a struct row."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        total, ends = rows.column("total")[0].as_py(), pa.array([0, rows.num_rows], pa.int32())
        levels = min(height, levels_above(total))
        digests = subtree(rows.column("digest").to_pylist(), levels)
        held = pa.ListArray.from_arrays(ends, rows.column("row").combine_chunks())
        return pa.table({"tree": [key[0]], "block": [key[1]], "total": [total], "levels": pa.array([levels], pa.int32()), "root": digests[:1], "nodes": pa.array([digests], pa.list_(pa.string())), "rows": held})

    tables, roots, size = [], None, FAN**height
    while True:
        kind = nodes.schema["row"].dataType.simpleString()
        schema = f"tree string, block long, total long, levels int, root string, nodes array<string>, rows array<{kind}>"
        dealt = nodes.withColumn("block", F.expr(f"place div {size}"))
        table = stored(dealt.groupBy("tree", "block").applyInArrow(build, schema).withColumn("whole", F.col("total") <= size), "subtrees")
        tables.append(table)
        done = table.where("whole").select("tree", "root")
        roots = roots.union(done) if roots else done
        rest = table.where("not whole")
        if rest.isEmpty():
            return tables, roots
        fewer = F.ceil(F.col("total") / size).alias("total")
        nodes = rest.select("tree", F.col("block").alias("place"), fewer, F.col("root").alias("digest"), F.struct("block").alias("row"))


def steps_beside(level: list[str]) -> Iterator[tuple[str, str]]:
    """For each node of a level the digests before and after it under the same parent."""
    for i in range(len(level)):
        first = i - i % FAN
        yield "".join(level[first:i]), "".join(level[i + 1 : first + FAN])


def paths(table: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, row, digest, proof, top) of every leaf of a table of subtrees; above holds proof and top of each subtree's root."""
    kind = table.schema["rows"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part = {c: batch.column(c)[k] for c in batch.schema.names}
                rows, nodes, rest = part["rows"].values, part["nodes"].as_py(), part["proof"].as_py()
                count, height = len(rows), part["levels"].as_py()
                at, place = addresses(height + 1), np.arange(count)
                steps, chosen = [], []
                for depth in range(height, 0, -1):
                    level = [nodes[a] for a in at[depth][: place[-1] + 1].tolist()]
                    chosen.append(len(steps) + place)
                    steps.extend(steps_beside(level))
                    place = place // FAN
                for step in rest:
                    chosen.append(np.full(count, len(steps)))
                    steps.append((step["before"], step["after"]))
                each = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], names=["before", "after"])
                order = np.stack(chosen, 1).ravel() if chosen else np.empty(0, np.int64)
                proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * len(chosen), pa.int32()), each.take(pa.array(order)))
                own = pa.array([nodes[a] for a in at[height][:count].tolist()], pa.string())
                same = [pa.array([part[c].as_py()] * count, pa.string()) for c in ("tree", "top")]
                yield pa.RecordBatch.from_arrays([same[0], rows, own, proof, same[1]], names=["tree", "row", "digest", "proof", "top"])

    return table.join(above, ["tree", "block"]).mapInArrow(run, f"tree string, row {kind}, digest string, proof {STEPS}, top string")


def proofs(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, row, digest, proof, top) of all leaves; above: tree, and the proof and root of each whole tree."""
    lower = None
    for table in reversed(tables):
        begin = table.where("whole").select("tree", "block").join(above, "tree")
        if lower is not None:
            begin = begin.union(lower.select("tree", "row.block", "proof", "top"))
        lower = paths(table, begin)
    return lower


def manifest(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """rows (doc_id, source, leaf and any others) with subroot, root and proof.

    A proof lists, from the leaf up, the digests before and after the path under each parent.
    """
    named = rows.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*rows.columns).alias("row"))
    tables, roots = grow(numbered(stored(named, "leaves"), ["doc_id", "digest"], "tree"), height)
    tops = roots.select("tree", F.col("root").alias("digest"))
    sources = numbered(tops, ["tree"]).select(F.lit("").alias("tree"), "place", "total", "digest", F.struct("tree").alias("row"))
    upper, root = grow(sources, height)
    start = root.select("tree", F.array().cast(STEPS).alias("proof"), F.col("root").alias("top"))
    above = stored(proofs(upper, start).select("row.tree", "proof", F.struct("digest", "top").alias("both")), "source-proofs")
    whole = above.select("both.top").first()
    found = proofs(tables, above.select("tree", "proof", F.col("both.digest").alias("top")))
    return found.select("row.*", F.col("top").alias("subroot"), F.lit(whole["top"] if whole else None).cast("string").alias("root"), "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
