"""Analyst views and experiment counts on hand-built rows."""

from __future__ import annotations

import re

import pytest

from susceptra.functions.aggregates import unique_sum
from susceptra.operators import summary, views


@pytest.fixture(scope="module")
def mutations(spark):
    rows = [("i", 70, "del"), ("i", 69, "del"), ("i", 69, "del"), ("i", 144, "del"), ("i", 501, "Y"), ("i", 614, "G"), ("j", 614, "G"), ("j", 501, "Y"), ("k", 614, "G"), ("m", 5, "del"), ("m", 6, "del")]
    return spark.createDataFrame([(i, "S", p, a) for i, p, a in rows] + [("k", "N", 7, "del")], "iso_name string, gene string, position int, amino_acid string")


def test_deletions_and_patterns(spark, mutations):
    assert {tuple(r) for r in views.merged_spike_deletions(mutations).collect()} == {("i", 69, 70, 1, "69-70∆"), ("i", 144, 144, 0, "144∆"), ("m", 5, 6, 1, "5-6∆")}
    assert [tuple(r) for r in views.combo_spike_isolates(mutations).collect()] == [("i", "69-70∆+144∆+501Y", 3)]
    assert {tuple(r) for r in views.single_spike_isolates(mutations).collect()} == {("j", 501, "501Y"), ("m", 5, "5-6∆")}
    isolates = spark.createDataFrame([("i", None), ("j", "V"), ("k", "V"), ("x", "V")], "iso_name string, var_name string")
    assert {tuple(r) for r in views.variant_isolate_patterns(isolates, mutations).collect()} == {("j", "V", "501Y+614G"), ("k", "V", "614G")}


def test_patterns_need_one_shuffle(mutations, capsys):
    views.combo_spike_isolates(mutations).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_wild_types(spark):
    variants = spark.createDataFrame([("W", True), ("K", False), ("U", None)], "var_name string, as_wildtype boolean")
    isolates = spark.createDataFrame([("a", "W"), ("b", "K"), ("c", "U"), ("d", None), ("e", "gone")], "iso_name string, var_name string")
    assert {r.iso_name: r.is_wildtype for r in views.isolate_classes(isolates, variants).collect()} == {"a": True, "b": False, "c": None, "d": False, "e": None}
    plasma = spark.createDataFrame([("S", n, v) for n, v in (("a", "W"), ("b", "K"), ("c", "U"), ("d", None), ("e", "gone"))], "ref_name string, rx_name string, infected_var_name string")
    assert {r.rx_name for r in views.wildtype_infected_plasma(plasma, variants).collect()} == {"a", "d"}


def test_antibody_pairs(spark):
    rx = spark.createDataFrame([("S", "r", a) for a in "yxxz"] + [("S", "q", "x")], "ref_name string, rx_name string, ab_name string")
    antibodies = spark.createDataFrame([("x", "approved", "A"), ("y", "approved", "B"), ("z", None, "A")], "ab_name string, availability string, institute string")
    assert {tuple(r)[2:] for r in views.antibody_pair_view(rx, antibodies).collect()} == {("x", "y", "approved", None), ("x", "z", None, "A"), ("y", "z", None, None)}


@pytest.fixture(scope="module")
def results(spark):
    key = "ref_name string, rx_name string, rx_group string, rx_type string, control_iso_name string, iso_name string, potency_type string, control_assay_name string, assay_name string, "
    rows = [
        ("S", "a", "a", "antibody", "c", "i", "IC50", "A", "A", 2), ("S", "a", "a", "antibody", "c", "j", "IC50", "A", "A", 2), ("S", "a", "a", "antibody", "c", "k", "IC50", "A", "A", 3),
        ("S", "b", "b", "antibody", "c", "i", "IC90", "A", "A", None), ("T", None, "$$cp$$", "conv-plasma", "w", "i", "NT50", "A", "A", 4),
    ]
    rest = {c: "string" for c in ("section", "fold_cmp", "potency_unit", "resistance_level", "ineffective")} | {"fold": "double", "control_potency": "double", "potency": "double", "control_cumulative_count": "long", "date_added": "date"}
    found = spark.createDataFrame(rows, key + "cumulative_count long")
    return found.selectExpr("*", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in rest.items()))


def test_cohorts_are_expanded_to_members(spark, results):
    unlinked = spark.createDataFrame([("T", "$$cp$$", "i", "A", "NT50", who, 9.0, n) for who, n in (("p", 1), ("q", 3))] + [("T", "$$cp$$", "j", "A", "NT50", "r", 9.0, 1)],
                                     "ref_name string, rx_group string, iso_name string, assay_name string, potency_type string, rx_name string, potency double, cumulative_count int")
    view = views.susc_results_view(results, unlinked)
    assert sorted((r.rx_name, r.iso_name, r.cumulative_count) for r in view.where("ref_name = 'T'").collect()) == [("p", "i", 1), ("q", "i", 3)]
    pooled = {(r.rx_name, r.iso_name) for r in views.flag_aggregated(view).where("aggregated").collect()}
    assert view.count() == 6 and pooled == {("a", "i"), ("a", "j"), ("a", "k"), ("q", "i")}
    classes = spark.createDataFrame([("c", True), ("w", False)], "iso_name string, is_wildtype boolean")
    kinds = spark.createDataFrame([("S", "a", "antibody", "x,y")], "ref_name string, rx_name string, rx_type string, antibody_names string")
    assert sorted((r.iso_name, r.rx_type, r.antibody_names) for r in views.results_50_wt(view, classes, kinds).collect()) == [(i, "antibody", "x,y") for i in "ijk"]


def test_experiments_are_counted_once(spark, results):
    assert {tuple(r) for r in summary.experiments_by_study(results).collect()} == {("S", 4, 6, 8), ("T", 1, 4, 4)}
    assert {tuple(r) for r in summary.experiments_by_treatment_type(results).collect()} == {("antibody", False, 1, 8), ("conv-plasma", False, 1, 4), (None, True, 2, 12)}
    rx = spark.createDataFrame([("S", "a", "x"), ("S", "a", "y"), ("S", "a", "y"), ("S", "b", "x")], "ref_name string, rx_name string, ab_name string")
    assert {tuple(r) for r in summary.experiments_by_antibody(results, rx).collect()} == {("x", 1, 8), ("y", 1, 7)}
    isolates = spark.createDataFrame([("i", "V"), ("j", "V"), ("k", None)], "iso_name string, var_name string")
    assert {tuple(r) for r in summary.experiments_by_variant(results, isolates).collect()} == {("V", 2, 9)}
    counts = spark.createDataFrame([("S", "a", 2), ("S", "a", 2), ("S", "a", 3), ("S", "b", 2)], "ref_name string, rx_name string, cumulative_count int")
    assert [tuple(r) for r in summary.unique_weight_sum(counts).collect()] == [("S", 7)]


def shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning(ref_name")


def test_result_keys_are_shuffled_once(results, capsys):
    assert shuffles(summary.experiments_by_treatment_type(results), capsys) == 1


def test_a_column_is_not_shuffled_twice(results, capsys):
    unique_sum(results, ["ref_name"], ["ref_name", "rx_name"], "cumulative_count", "n").explain()
    [keys] = re.findall(r"HashAggregate\(keys=\[(ref_name#\d+, .*?)\], functions=\[\]\)\n.*Exchange", capsys.readouterr().out)
    assert keys.count("ref_name") == 1


def test_pooled_results_are_flagged_where_repeats_are_found(spark, results, capsys):
    unlinked = spark.createDataFrame([], "ref_name string, rx_group string, iso_name string, assay_name string, potency_type string, rx_name string, potency double, cumulative_count int")
    view = views.susc_results_view(results, unlinked)
    plain = shuffles(view, capsys)
    assert shuffles(views.flag_aggregated(view), capsys) == plain
