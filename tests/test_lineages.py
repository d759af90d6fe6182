"""Lineage names and consensus rules on hand-built variants."""

from __future__ import annotations

from susceptra.operators import lineages


def _variants(spark, rows):
    return spark.createDataFrame(rows, "var_name string, as_wildtype boolean, consensus_availability boolean")


def test_names_resolve_in_order(spark):
    v = _variants(spark, [
        ("B.1.1.7", None, None), ("Alpha/B.1.1.7", None, None), ("B.1.351/E484K+N501Y", None, None), ("B.1.351/E484K+ORF8:84L", None, None),
        ("BA.2 w/o S371F", None, None), ("Q.3/K.7 recombinant", None, True), ("_Z.1 probable", None, None),
        ("Delta", None, None),
    ])
    syn = spark.createDataFrame([("Delta", "not a lineage", 0), ("Delta", "B.1.617.2", 1)],
                                "var_name string, synonym string, seq int")
    got = {r["var_name"]: r for r in lineages.resolve_lineages(v, syn).collect()}
    assert got["B.1.1.7"]["lineage"] == "B.1.1.7"
    assert got["Alpha/B.1.1.7"]["lineage"] == "B.1.1.7"
    assert got["Delta"]["lineage"] == "B.1.617.2"
    assert not got["B.1.351/E484K+ORF8:84L"]["resolved"]
    b = got["B.1.351/E484K+N501Y"]
    assert b["lineage"] == "B.1.351"
    assert [tuple(m) for m in b["added"]] == [("S", 484, "K"), ("S", 501, "Y")]
    ba2 = got["BA.2 w/o S371F"]
    assert ba2["lineage"] == "BA.2" and [tuple(m) for m in ba2["removed"]] == [("S", 371, "F")]
    assert not got["Q.3/K.7 recombinant"]["resolved"]
    assert not got["_Z.1 probable"]["resolved"]


def test_consensus_rules(spark):
    v = _variants(spark, [
        ("B.1", None, None), ("B.1/N501Y", None, None), ("B.2 w/o E484K", None, None), ("A", None, None),
        ("C.9", None, None), ("weird name", None, True),
    ])
    feed = spark.createDataFrame([
        ("B.1", "S", 614, "G"), ("B.1", "ORF8", 84, "L"),
        ("B.2", "S", 484, "K"), ("B.2", "S", 501, "Y"),
    ], "lineage string, gene string, position int, amino_acid string")
    cons, avail = lineages.build_consensus(lineages.resolve_lineages(v), feed)
    rows = {}
    for r in cons.collect():
        rows.setdefault(r["var_name"], set()).add((r["gene"], r["position"], r["amino_acid"]))
    # the feed mentions ORF8 84, so 84L is dropped and nothing is gained
    assert rows["B.1"] == {("S", 614, "G")}
    assert rows["B.1/N501Y"] == {("S", 614, "G"), ("S", 501, "Y")}
    # no ORF8 84 mentioned: 84S is gained
    assert rows["B.2 w/o E484K"] == {("S", 501, "Y"), ("ORF8", 84, "S")}
    assert rows["A"] == {("ORF8", 84, "S")}
    assert "C.9" not in rows
    a = {r["var_name"]: r["consensus_availability"] for r in avail.collect()}
    assert a == {"B.1": True, "B.1/N501Y": True, "B.2 w/o E484K": True, "A": True, "C.9": False, "weird name": True}
