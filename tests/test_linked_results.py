"""Linked folds, unlinked plasma and treatment kinds on a few measurements worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from susceptra.operators import susceptibility
from susceptra.session import CLEANUP_CONF, shuffle_files_removed

POTENCY = (
    "ref_name string, rx_name string, iso_name string, section string, assay_name string, "
    "potency_type string, potency decimal(10,3), cumulative_count int, potency_upper_limit decimal(10,3), "
    "potency_lower_limit decimal(10,3), potency_unit string, date_added date"
)
C, T = "control", "target"


def potency(spark, rows):
    """(treatment, isolate, assay, type, potency, lower, upper, unit) of one study; the date tells the isolate."""
    def number(x):
        return None if x is None else Decimal(x)

    return spark.createDataFrame([
        ("S", rx, iso, f"on {iso}", assay, kind, number(x), 1, number(high), number(low), unit, dt.date(2021, 1, 1 if iso == C else 2))
        for rx, iso, assay, kind, x, low, high, unit in rows
    ], POTENCY)


def folds(spark, rows, preferred=()):
    pairs = spark.createDataFrame([("S", C, T)], "ref_name string, control_iso_name string, iso_name string")
    flags = spark.createDataFrame([("S", *p) for p in preferred], "ref_name string, rx_name string, iso_name string, preferred boolean, has_preferred boolean")
    found = susceptibility.linked_results(potency(spark, rows), pairs, flags).collect()
    return {(r.rx_name, r.control_assay_name, r.assay_name): r for r in found}


def test_direction_limits_and_rounding(spark):
    found = folds(spark, [
        ("antibody", C, "A", "IC50", "2", None, "100", None), ("antibody", T, "A", "IC50", "100", None, "100", None),
        ("plasma", C, "A", "NT50", "10", "10", None, None), ("plasma", T, "A", "NT50", "40", "10", None, None),
        ("both", C, "A", "NT50", "10", "10", None, None), ("both", T, "A", "NT50", "10", "10", None, None),
        ("zero", C, "A", "IC50", "0", None, "100", None), ("zero", T, "A", "IC50", "5", None, "100", None),
        ("half", C, "A", "IC50", "4", None, None, None), ("half", T, "A", "IC50", "5", None, None, None),
    ])
    got = {rx: (r.fold_cmp, r.fold and str(r.fold), r.ineffective) for (rx, _, _), r in found.items()}
    assert got == {
        "antibody": (">", "50.0", "experimental"), "plasma": ("<", "0.3", "control"), "both": ("=", "1.0", "both"),
        "zero": ("=", None, None), "half": ("=", "1.3", None),
    }
    assert {(r.section, r.date_added) for r in found.values()} == {(f"on {T}", dt.date(2021, 1, 1))}


def test_assays_units_and_types_must_fit(spark):
    rows = [
        ("free", C, "A", "IC50", "1", None, None, None), ("free", T, "B", "IC50", "2", None, None, None),
        ("strict", C, "A", "IC50", "1", None, None, None), ("strict", C, "B", "IC50", "1", None, None, None), ("strict", T, "B", "IC50", "2", None, None, None),
        ("unit", C, "A", "IC50", "1", None, None, "nM"), ("unit", T, "A", "IC50", "2", None, None, "µM"),
        ("type", C, "A", "IC50", "1", None, None, None), ("type", T, "A", "IC90", "2", None, None, None),
    ]
    assert set(folds(spark, rows)) == {("free", "A", "B"), ("strict", "B", "B")}


def test_plasma_controls_must_be_preferred_if_any_is(spark):
    rows = [(rx, iso, "A", "NT50", "80", None, None, None) for rx in ("p", "q") for iso in (C, T)]
    assert set(folds(spark, rows, [("p", C, False, True), ("q", C, False, False)])) == {("q", "A", "A")}


def test_measurements_are_shuffled_once(spark, capsys):
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        rows = potency(spark, [("p", iso, "A", "NT50", "80", None, None, None) for iso in (C, T)])
        pairs = spark.createDataFrame([("S", C, T)], "ref_name string, control_iso_name string, iso_name string")
        flags = spark.createDataFrame([], "ref_name string, rx_name string, iso_name string, preferred boolean, has_preferred boolean")
        susceptibility.linked_results(rows, pairs, flags).explain()
    finally:
        spark.conf.set(broadcast, before)
    # besides the measurements: the sizes of studies and the parts of declared isolates
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


def test_measurements_are_shuffled_with_wanted_columns_only(spark, capsys):
    pairs = spark.createDataFrame([("S", C, T)], "ref_name string, control_iso_name string, iso_name string")
    flags = spark.createDataFrame([], "ref_name string, rx_name string, iso_name string, preferred boolean, has_preferred boolean")
    # one treatment measured the target twice, in two units
    rows = potency(spark, [("a", iso, "A", "IC50", x, None, "100", unit) for unit, x in (("nM", "4"), ("µM", "2")) for iso, x in ((C, "1"), (T, x))])
    whole = susceptibility.linked_results(rows, pairs, flags).collect()
    for columns in ([], ["fold"], ["fold_cmp", "fold", "ineffective"]):
        found = susceptibility.linked_results(rows, pairs, flags, columns=columns)
        key = susceptibility.RESULT_KEY
        assert [r.asDict() for r in found.collect()] == [{c: r[c] for c in found.columns} for r in whole]
        assert set(found.columns) == {*key, *columns}
        found.explain()
        plan = "".join(line for line in capsys.readouterr().out.splitlines() if "Scan ExistingRDD" not in line)
        assert "section" not in plan and "date_added" not in plan and ("potency_upper_limit" in plan) == ("ineffective" in columns)


def test_shuffle_files_go_when_a_stage_is_written(spark, tmp_path):
    kept = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = kept.size()
    with shuffle_files_removed(spark):
        spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().write.parquet(str(tmp_path / "stage"))
    assert kept.size() <= before
    assert spark.conf.get(CLEANUP_CONF, None) != "true"


def test_large_studies_dealt_out_by_treatment_give_the_same(spark):
    names = [f"rx{i}" for i in range(9)]
    rows = potency(spark, [(rx, iso, "A", "NT50", str(x), None, None, None) for i, rx in enumerate(names) for iso, x in ((C, 80 + i), (T, 20), ("elsewhere", 5))])
    pairs = spark.createDataFrame([("S", C, T)], "ref_name string, control_iso_name string, iso_name string")
    # the even treatments come from donors infected by the variant of the target isolate, so the control is barred
    infections = spark.createDataFrame([("S", rx, "v" if i % 2 == 0 else "w") for i, rx in enumerate(names)], "ref_name string, rx_name string, infected_var_name string")
    variants = spark.createDataFrame([(T, "v", False), (C, None, False)], "iso_name string, var_name string, is_wt boolean")
    types = spark.createDataFrame([("S", rx, f"kind of {rx}") for rx in names], "ref_name string, rx_name string, rx_type string")
    for share_rows in (1, 4, 1000):
        flags = susceptibility.preferred_controls(rows, infections, variants, share_rows)
        assert {tuple(r)[1:] for r in flags.collect()} == {(rx, iso, i % 2 == 0 and iso == T, i % 2 == 0) for i, rx in enumerate(names) for iso in (C, T, "elsewhere")}
        found = susceptibility.linked_results(rows, pairs, flags, types, share_rows).collect()
        assert sorted((r.rx_name, r.rx_type, int(r.control_potency)) for r in found) == [(rx, f"kind of {rx}", 80 + i) for i, rx in enumerate(names) if i % 2]


def test_unlinked_plasma_and_one_pass_of_orphans(spark):
    measured = potency(spark, [
        (rx, iso, "A", "NT50", "20", "20", None, None)
        for rx, iso in [("linked", C), ("linked", T), ("only control", C), ("only target", T), ("alone", "elsewhere"), ("antibody", C)]
    ])
    pairs = spark.createDataFrame([("S", C, T)], "ref_name string, control_iso_name string, iso_name string")
    plasma = spark.createDataFrame([("S", rx) for rx in ("linked", "only control", "only target", "alone")], "ref_name string, rx_name string")
    groups = plasma.selectExpr("*", "'g' AS rx_group")
    found = susceptibility.unlinked_measurements(measured, pairs, plasma, groups).collect()
    assert {(r.rx_name, r.iso_name, r.ineffective) for r in found} == {("only control", C, True), ("only target", T, True), ("alone", "elsewhere", True)}


def test_unlinked_plasma_of_a_study_dealt_out_by_treatment(spark):
    # "partly" measured a pair, but lacks the target of another pair that only "holder" measured
    measured = potency(spark, [(rx, iso, "A", "NT50", "20", None, None, None) for rx, iso in [("partly", C), ("partly", T), ("holder", "other target"), ("linked", T), ("linked", C)]])
    pairs = spark.createDataFrame([("S", C, T), ("S", C, "other target")], "ref_name string, control_iso_name string, iso_name string")
    plasma = spark.createDataFrame([("S", rx) for rx in ("partly", "holder")], "ref_name string, rx_name string")
    for share_rows in (1, 1000):
        found = susceptibility.unlinked_measurements(measured, pairs, plasma, plasma.selectExpr("*", "'g' AS rx_group"), share_rows).collect()
        assert sorted((r.rx_name, r.iso_name) for r in found) == [("holder", "other target"), ("partly", C)]


def test_treatment_kinds_and_inactive_antibodies(spark):
    def named(*names):
        return spark.createDataFrame([("S", n) for n in names], "ref_name string, rx_name string")

    types = susceptibility.treatment_types(named("a", "ap"), named("ap", "c", "cv"), named("cv", "v"), named("a", "ap", "c", "cv", "v", "none"))
    assert {r.rx_name: r.rx_type for r in types.collect() if r.rx_type} == {"a": "antibody", "ap": "antibody", "c": "conv-plasma", "cv": "conv-plasma", "v": "vacc-plasma"}
    rows = [(t, i) for t in ("antibody", "conv-plasma") for i in (None, "experimental", "control", "both")]
    kept = susceptibility.drop_inactive_antibodies(spark.createDataFrame(rows, "rx_type string, ineffective string")).collect()
    assert {tuple(r) for r in kept} == set(rows) - {("antibody", "control"), ("antibody", "both")}
