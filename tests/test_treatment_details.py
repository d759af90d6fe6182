"""What was tested in each result, on hand-built treatments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from susceptra.operators import signatures, timeline, views

KEY = "ref_name string, rx_name string, "


def test_infections_on_one_date_give_the_smallest_name(spark):
    day = dt.date(2021, 5, 1)
    plasma = spark.createDataFrame([("S", "rx", "p", None, day, None)], KEY + "subject_name string, location string, collection_date date, cumulative_group string")
    subject = "ref_name string, subject_name string, "
    infections = spark.createDataFrame([("S", "p", day, v, s) for v, s in (("Z9", None), ("A1", "Mild"), ("B", "Severe"))], subject + "infection_date date, infected_var_name string, severity string")
    doses = spark.createDataFrame([], subject + "vaccination_date date, dosage int, vaccine_name string")
    found = timeline.convalescent_plasma(timeline.plasma_timelines(plasma, infections, doses)).first()
    assert (found.infected_var_name, found.severity) == ("A1", "Mild")


def test_labels_of_cocktails_are_passed_on_but_not_those_of_single_antibodies(spark):
    rx = spark.createDataFrame([
        ("S", "xy", "x"), ("S", "xy", "y"), ("S", "x", "x"), ("T", "x", "x"), ("S", "z", "z"), ("S", "xx", "x"), ("S", "xx", "x"), ("S", "xu", "x"), ("S", "xu", "unknown"), ("S", "u", "unknown"),
    ], KEY + "ab_name string")
    antibodies = spark.createDataFrame([(a, i, True) for i, a in enumerate("xyz")], "ab_name string, priority int, visibility boolean")
    found = {tuple(r) for r in signatures.cocktail_any_labels(rx, signatures.cocktail_names(rx, antibodies)).collect()}
    assert found == {
        ("S", "xy", "x,y"), ("S", "x", "x"), ("S", "x", "x,y"), ("T", "x", "x"), ("T", "x", "x,y"), ("S", "z", "z"),
        ("S", "xx", "x"), ("S", "xx", "x,y"), ("S", "xu", "x"), ("S", "xu", "x,y"),
    }


def test_details_and_medians(spark):
    results = spark.createDataFrame([
        ("S", "ab", "antibody", "wt", "k", "IC50", Decimal("2.3")), ("S", "ab", "antibody", "wt", "k2", "IC50", Decimal("2.4")), ("S", "ab", "antibody", "wt", "k", "IC90", Decimal("9.0")),
        ("S", "ab", "antibody", "q", "k", "IC50", Decimal("9.0")), ("S", "cp", "conv-plasma", "wt", "k", "NT50", None), ("S", "vp", "vacc-plasma", "wt", "none", "NT50", Decimal("1.0")),
        ("S", "vp", "vacc-plasma", "gone", "k", "NT50", Decimal("1.0")), ("S", "odd", None, "wt", "k", "NT50", Decimal("1.0")),
    ], KEY + "rx_type string, control_iso_name string, iso_name string, potency_type string, fold decimal(10,1)")
    cocktails = spark.createDataFrame([("S", "ab", "x,y"), ("S", "cp", "wrong type")], KEY + "antibody_names string")
    cp = spark.createDataFrame([("S", "cp", "W", Decimal(3))], KEY + "infected_var_name string, timing decimal(4,0)")
    vp = spark.createDataFrame([("S", "vp", None, "VaxA", Decimal(2), Decimal(1))], KEY + "infected_var_name string, vaccine_name string, dosage decimal(2,0), timing decimal(4,0)")
    variants = spark.createDataFrame([("W", True, None), ("K", False, None)], "var_name string, as_wildtype boolean, consensus_availability boolean")
    isolates = spark.createDataFrame([("wt", "W"), ("k", "K"), ("k2", "K"), ("q", "K"), ("none", None)], "iso_name string, var_name string")
    detailed = views.with_treatment_details(results, cocktails, views.plasma_details(cp, vp, variants), views.isolate_classes(isolates, variants))
    found = sorted((tuple(r)[1:] for r in detailed.drop("rx_type", "fold").collect()), key=str)
    assert found == sorted([
        ("ab", "wt", "k", "IC50", "x,y", None, None, None, None, None, "W", True, "K"), ("ab", "wt", "k2", "IC50", "x,y", None, None, None, None, None, "W", True, "K"),
        ("ab", "wt", "k", "IC90", "x,y", None, None, None, None, None, "W", True, "K"), ("ab", "q", "k", "IC50", "x,y", None, None, None, None, None, "K", False, "K"),
        ("cp", "wt", "k", "NT50", None, "W", True, None, None, 3, "W", True, "K"), ("vp", "wt", "none", "NT50", None, None, None, "VaxA", 2, 1, "W", True, None),
        ("vp", "gone", "k", "NT50", None, None, None, "VaxA", 2, 1, None, None, "K"), ("odd", "wt", "k", "NT50", None, None, None, None, None, None, "W", True, "K"),
    ], key=str)
    medians = {tuple(r) for r in views.variant_susceptibility(detailed).collect()}
    assert medians == {("antibody", "x,y", "K", 1, 2, Decimal("2.4")), ("conv-plasma", "W", "K", 1, 1, None)}


def test_titers_are_weighted_by_samples(spark):
    potency = spark.createDataFrame([
        ("S", "cp", "k", "NT50", Decimal("10.000"), 3, Decimal("10.000")), ("T", "cp", "k", "NT50", Decimal("160.000"), 1, None), ("S", "cp", "k", "NT50", Decimal("0.000"), 1, None), ("S", "cp", "k", "NT90", Decimal("5.000"), 1, None),
    ], KEY + "iso_name string, potency_type string, potency decimal(10,3), cumulative_count int, potency_lower_limit decimal(10,3)")
    plasma = spark.createDataFrame([(r, "cp", "conv-plasma", "W", None, None, Decimal(2)) for r in "ST"], KEY + "rx_type string, infected_var_name string, vaccine_name string, dosage decimal(2,0), timing decimal(4,0)")
    found = views.neutralizing_titers(potency, plasma, spark.createDataFrame([("k", "K")], "iso_name string, var_name string")).collect()
    assert [tuple(r)[:10] for r in found] == [("conv-plasma", "W", None, None, 2, "K", 2, 2, 4, 1)] and abs(found[0].geomean_titer - 20) < 1e-9
