"""Signatures, displays and labels of isolates and treatments on hand-built rows."""

from __future__ import annotations

import pytest

from susceptra.operators import signatures


@pytest.fixture(scope="module")
def mutations(spark):
    rows = [("i", "S", p, a) for p, a in ((501, "Y"), (501, "Y"), (69, "del"), (70, "del"), (144, "del"), (614, "G"), (501, "K"), (None, "A"))]
    rows += [("j", "S", 614, "G"), ("k", "S", 5, "A"), ("k", "N", 3, "L"), ("m", "S", None, "A"), ("n", "S", 9, "del"), ("o", "S", 614, "G"), ("o", "S", 5, "A")]
    return spark.createDataFrame(rows, "iso_name string, gene string, position int, amino_acid string")


@pytest.fixture(scope="module")
def found(spark, mutations):
    ignored = signatures.mutation_list(spark, [("S", 614, "G")])
    return signatures.mutation_signature(mutations, ignored, signatures.range_list(spark, [("S", 69, 70)]))


def test_ranges_merge_and_ignored_mutations_go(found):
    # a gene without any placed mutation (m) has no row; one that keeps nothing (j) has an empty one
    assert {tuple(r) for r in found.collect()} == {
        ("i", "S", "S:69-70del+144del+501K+501Y", 4), ("j", "S", None, None), ("k", "S", "S:5A", 1), ("k", "N", "N:3L", 1), ("n", "S", "S:9del", 1), ("o", "S", "S:5A", 1),
    }


def test_single_mutations_and_pairs(spark, found):
    assert {tuple(r) for r in signatures.single_mutation_isolates(found).collect()} == {("k", "S:5A", 5), ("n", "S:9del", None), ("o", "S:5A", 5)}
    results = spark.createDataFrame([("c", "k"), ("c", "k"), ("c", "j")], "control_iso_name string, iso_name string")
    pairs = signatures.isolate_pair_signatures(results, found)
    got = {tuple(r) for r in pairs.collect()}
    assert len(got) == pairs.count() == 6 and {r for r in got if r[3]} == {("S", "c", "k", "S:5A", 1)}


def test_dimension_of_signatures(spark, found, mutations):
    results = spark.createDataFrame([("c", i) for i in "iko"], "control_iso_name string, iso_name string")
    isolates = spark.createDataFrame([("i", "V"), ("k", "W"), ("o", "A")], "iso_name string, var_name string")
    pairs = signatures.isolate_pair_signatures(results, found)
    rows = {r.iso_aggkey: r for r in signatures.signature_dimension(pairs, mutations, isolates, signatures.mutation_list(spark, [("S", 614, "G")])).collect()}
    assert set(rows) == {"S:5A", "S:69-70del+144del+501K+501Y"}
    assert (rows["S:5A"].var_name, rows["S:5A"].position, rows["S:5A"].iso_type, rows["S:5A"].num_mutations) == ("A", "S:5", "indiv-mut", 1)
    assert rows["S:69-70del+144del+501K+501Y"].iso_type == "combo-muts"


def test_readable_lists(spark, mutations):
    isolates = spark.createDataFrame([(i,) for i in "ijkx"], "iso_name string")
    shown = {r.iso_name: r.iso_display for r in signatures.mutation_display(isolates, mutations).collect()}
    assert shown == {"i": "Δ69-70 + Δ144 + 501K + 501Y + 614G", "j": "614G", "k": "5A", "x": "Wildtype"}


def test_mutations_are_shuffled_once(spark, mutations, capsys):
    signatures.mutation_signature(mutations, signatures.mutation_list(spark), signatures.range_list(spark)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_many_mutations_are_dealt_out_to_more_tasks(mutations, monkeypatch):
    monkeypatch.setattr(signatures, "TASK_MUTATIONS", 1)
    assert signatures.distinct_mutations(mutations).rdd.getNumPartitions() == mutations.count()


def test_cocktails_are_named_by_priority(spark):
    rx = spark.createDataFrame([("S", "r", "x"), ("S", "r", "y,z"), ("S", "r", "x"), ("S", "q", "x"), ("S", "q", "unknown"), ("S", "h", 'a"b')], "ref_name string, rx_name string, ab_name string")
    antibodies = spark.createDataFrame([("x", 2, True), ("y,z", 1, None), ('a"b', 3, False)], "ab_name string, priority int, visibility boolean")
    rows = {r.rx_name: tuple(r)[2:5] for r in signatures.cocktail_names(rx, antibodies).collect()}
    assert rows["r"][:2] == ('"y,z",x', 22) and rows["q"] == ("x", 21, True) and rows["h"] == ('a""b', 31, False)
