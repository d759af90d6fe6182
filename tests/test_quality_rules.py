"""Each data-quality rule on rows that keep and rows that break it, made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from susceptra.operators import quality

SUBJECT = "ref_name string, subject_name string, "


def day(n):
    return dt.date(2021, 1, n)


def keys(found):
    return sorted(r.row_key for r in found.collect())


@pytest.fixture(scope="module")
def potency(spark):
    rows = [
        ("r1", "NT50", None, None, None, 1), ("r2", "NT50", "ng/ml", 1, None, 1), ("r3", "NT50", None, 1, None, 0), ("r4", "IC50", "mg", None, 9, None),
        ("r5", "IC50", None, None, 9, 1), ("r6", "EC50", "nM", None, None, 1), ("r7", "NC20", "percent", 1, None, 1), ("r8", "NC20", None, 1, None, 1), ("r9", "NC20", "nM", 1, None, -1), ("r9", "NC20", "nM", 1, None, -1),
    ]
    made = [("S", rx, "i", "A", kind, unit, *(None if v is None else Decimal(v) for v in numbers)) for rx, kind, unit, *numbers in rows]
    return spark.createDataFrame(made, "ref_name string, rx_name string, iso_name string, assay_name string, potency_type string, potency_unit string, potency_lower_limit decimal(10,3), potency_upper_limit decimal(10,3), potency decimal(10,3)")


def test_potencies_limits_and_units(potency):
    assert keys(quality.check_potency_values(potency)) == ["S|r3|i|A|NT50", "S|r4|i|A|IC50", "S|r9|i|A|NC20", "S|r9|i|A|NC20"]
    assert keys(quality.check_limits_and_units(potency)) == ["S|r1|i|A|NT50", "S|r2|i|A|NT50", "S|r4|i|A|IC50", "S|r6|i|A|EC50", "S|r9|i|A|NC20", "S|r9|i|A|NC20"]


def test_potency_types_fit_the_treatment(spark, potency):
    antibodies = spark.createDataFrame([("S", "r1"), ("S", "r4"), ("T", "r2")], "ref_name string, rx_name string")
    plasma = spark.createDataFrame([("S", "r5"), ("S", "r7"), ("S", "r1")], "ref_name string, rx_name string")
    assert keys(quality.check_potency_types(potency, antibodies, plasma)) == ["S|r1|NT50", "S|r5|IC50"]


def test_doses_must_rise_with_their_number(spark):
    doses = [("a", 1, 1), ("a", 2, 5), ("b", 1, 5), ("b", 2, 4), ("b", 3, 6), ("c", 1, 5), ("c", 2, 5), ("d", 1, 9), ("d", 3, 7), ("d", 2, 8)]
    rows = spark.createDataFrame([("S", who, n, day(d)) for who, n, d in doses], SUBJECT + "dosage int, vaccination_date date")
    # both doses of one day are reported
    assert keys(quality.check_dose_order(rows)) == ["S|b|2", "S|c|1", "S|c|2", "S|d|2", "S|d|3"]


def test_samples_follow_infections_and_doses(spark):
    infections = spark.createDataFrame([("S", "a", day(5)), ("S", "b", day(6)), ("S", "b", None), ("T", "c", day(1))], SUBJECT + "infection_date date")
    doses = spark.createDataFrame([("S", "b", day(2))], SUBJECT + "vaccination_date date")
    taken = [("a", day(5)), ("b", day(3)), ("c", day(9)), ("a", day(4))]
    plasma = spark.createDataFrame([("S", who, f"p{i}", d) for i, (who, d) in enumerate(taken)], SUBJECT + "rx_name string, collection_date date")
    samples = spark.createDataFrame([("S", who, f"i{i}", d) for i, (who, d) in enumerate(taken)], SUBJECT + "iso_name string, collection_date date")
    assert keys(quality.check_plasma_timeline(plasma, infections, doses)) == ["S|p2", "S|p3"]
    assert keys(quality.check_isolate_timeline(samples, infections)) == ["i1", "i2", "i3"]
    followed = quality.check_events_followed(infections, doses, plasma, samples)
    assert sorted((r.rule, r.row_key) for r in followed.collect()) == [("infection_followed_by_sample", k) for k in ("S|b", "S|b", "T|c")]


def test_keys_references_and_declared_isolates(spark, potency):
    child = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 2), (None, 1)], "x string, y int")
    parent = spark.createDataFrame([("a", 1), ("b", 2)], "p string, q int")
    assert [(r.table_name, r.row_key) for r in quality.check_keys({"child": (child, ["x", "y"]), "parent": (parent, ["p"])}).collect()] == [("child", "a|1")]
    assert keys(quality.check_foreign_keys([("child", child, ["x", "y"], parent, ["p", "q"]), ("child", child, ["x"], parent, ["p"])])) == ["c", "c|2"]
    pairs = spark.createDataFrame([("T", "i", "j"), ("S", "k", "l")], "ref_name string, control_iso_name string, iso_name string")
    assert keys(quality.check_isolates_declared(potency, pairs)) == ["S|i"]
    assert keys(quality.check_isolates_declared(potency, pairs, spark.createDataFrame([("S", "i")], "ref_name string, iso_name string"))) == []


def test_warnings_and_rows(spark, potency):
    plasma = spark.createDataFrame([("S", "r1"), ("S", "unused"), ("T", "r1"), ("T", "r1")], "ref_name string, rx_name string")
    assert keys(quality.warn_unused_plasma(plasma, potency)) == ["S|unused", "T|r1"]
    signatures = spark.createDataFrame([("S", "S:1A", "i"), ("S", "S:1A", "j"), ("S", "S:2A", "i"), ("S", "S:2A", "k"), ("S", None, "j")], "gene string, iso_aggkey string, iso_name string")
    isolates = spark.createDataFrame([("i", "V"), ("j", "W"), ("k", "V")], "iso_name string, var_name string")
    assert [(r.row_key, r.detail) for r in quality.warn_signature_conflicts(signatures, isolates).collect()] == [("S|S:1A", "V, W")]
    key = ["ref_name", "rx_group", "control_iso_name", "iso_name", "potency_type", "control_assay_name", "assay_name"]
    results = spark.createDataFrame([tuple("abcdefg") + (None,), tuple("ABCDEFG") + ("antibody",)], ", ".join(f"{k} string" for k in [*key, "rx_type"]))
    assert keys(quality.check_rows(spark.createDataFrame([("_x",), ("y_",)], "var_name string"), results)) == ["_x", "a|b|c|d|e|f|g"]
