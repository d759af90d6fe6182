"""Proofs and roots against a tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from susceptra.llm.merkle_manifest import addresses, fold, leaves, manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def level_by_level(nodes):
    """The root, and per node the digests before and after its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % 3
            paths[k].append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
            at[k] = i // 3
        nodes = [digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_subtrees_lie_within_each_other():
    assert [a.tolist() for a in addresses(2)] == [[0], [1, 2, 3]]
    assert [a.tolist() for a in addresses(3)] == [[0], [1, 5, 9], [2, 3, 4, 6, 7, 8, 10, 11, 12]]
    assert sorted(a for level in addresses(6) for a in level.tolist()) == list(range(364))


@pytest.mark.parametrize("height", [1, 6])
def test_roots_and_proofs(spark, height):
    sizes = {None: 3, "": 1, "b": 40, "é": 4, "z": 28, "Z": 10}
    rows = [(100 * k + i, f"text {i}" if i else None, source, "en" if i % 2 else None, i, 9) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[5], rows[5]]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, leaf int").repartition(5)
    found = manifest(leaves(docs), height).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()

    def leaf(doc_id, text, source, lang, n_chars, _):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted((r for r in rows if r[2] == source), key=lambda r: r[0])
        trees[source] = [r[0] for r in members], [leaf(*r) for r in members]
    roots = {source: level_by_level(nodes) for source, (_, nodes) in trees.items()}
    root, above = level_by_level([r for r, _ in roots.values()])
    expected = [
        (doc, own, roots[source][0], root, below + rest)
        for (source, (ids, nodes)), rest in zip(trees.items(), above) for doc, own, below in zip(ids, nodes, roots[source][1])
    ]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == sorted(expected)
    assert all(r.folded == root for r in found)


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars long, text string")
    only = manifest(leaves(docs)).collect()
    assert [(r.leaf, r.subroot, r.proof) for r in only] == [(digest("1:1----"), only[0].root, [])] and only[0].root == only[0].leaf
    assert manifest(leaves(docs.where("doc_id > 1"))).count() == 0
