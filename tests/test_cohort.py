"""Pooled cohort folds on hand-built rows, checked against the arithmetic done by hand."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from susceptra.operators import susceptibility
from susceptra.plans.derived import Derived

POTENCY_DDL = (
    "ref_name string, rx_name string, iso_name string, section string, assay_name string, "
    "potency_type string, potency decimal(10,3), cumulative_count int, potency_upper_limit decimal(10,3), "
    "potency_lower_limit decimal(10,3), potency_unit string, date_added date"
)


def _pot(rx, iso, potency, count, section, day):
    return ("S1", rx, iso, section, "A", "NT50", Decimal(potency), count, None, Decimal("10"), None,
            dt.date(2021, 1, day))


def test_cohort_fold_is_ratio_of_weighted_geometric_means(spark):
    # r1 and r3 measured only the control isolate, r2 only the target: none of
    # them is linked on its own, but as one cohort they form a control/target pair.
    potency = spark.createDataFrame([
        _pot("r1", "C", "100", 2, "fig 1", 3),
        _pot("r3", "C", "400", 1, "fig 1", 9),
        _pot("r2", "T", "25", 3, "fig 2", 5),
        # a second cohort in another study is never mixed in
        ("S2", "q1", "C", None, "A", "NT50", Decimal("50"), 1, None, Decimal("10"), None, dt.date(2021, 1, 1)),
    ], POTENCY_DDL)
    pairs = spark.createDataFrame([("S1", "C", "T"), ("S2", "C", "T")],
                                  "ref_name string, control_iso_name string, iso_name string")
    unlinked = potency.withColumn(
        "rx_group", susceptibility.F.when(susceptibility.F.col("ref_name") == "S1", "$$cp$$G$$1$$null$$")
        .otherwise("$$cp$$H$$1$$null$$")
    )
    preferred = potency.select("ref_name", "rx_name", "iso_name").distinct().withColumn(
        "preferred", susceptibility.F.lit(True)).withColumn("has_preferred", susceptibility.F.lit(True))
    rows = susceptibility.cohort_results(potency, pairs, unlinked, preferred).collect()
    assert len(rows) == 1
    r = rows[0]
    control = round(math.exp((2 * math.log(100) + math.log(400)) / 3), 3)
    assert r["ref_name"] == "S1" and r["rx_name"] is None and r["rx_group"] == "$$cp$$G$$1$$null$$"
    assert r["control_potency"] == Decimal(str(control))
    assert r["potency"] == Decimal("25.000")
    assert r["fold"] == Decimal(str(round(control / 25, 1)))
    assert (r["control_cumulative_count"], r["cumulative_count"]) == (3, 3)
    assert r["fold_cmp"] == "=" and r["ineffective"] is None
    assert r["section"] == "fig 2"
    assert r["date_added"] == dt.date(2021, 1, 9)
    assert r["rx_type"] == "conv-plasma"


def _cohort(spark, rows):
    """One cohort of study S1 from (treatment, isolate, potency, count, unit), through the search for unlinked rows."""
    potency = spark.createDataFrame(
        [("S1", rx, iso, None, "A", "NT50", potency and Decimal(potency), count, None, None, unit, dt.date(2021, 1, 1)) for rx, iso, potency, count, unit in rows],
        POTENCY_DDL,
    )
    pairs = spark.createDataFrame([("S1", "C", "T")], "ref_name string, control_iso_name string, iso_name string")
    plasma = potency.select("ref_name", "rx_name").distinct()
    groups = plasma.withColumn("rx_group", susceptibility.F.lit("$$cp$$G$$1$$null$$"))
    preferred = potency.select("ref_name", "rx_name", "iso_name").distinct().selectExpr("*", "true AS preferred", "true AS has_preferred")
    unlinked = susceptibility.unlinked_measurements(potency, pairs, plasma, groups)
    return susceptibility.cohort_results(potency, pairs, unlinked, preferred).collect()


def test_a_member_without_a_positive_potency_leaves_no_mean(spark):
    for none in ("0", None):
        [r] = _cohort(spark, [("r1", "C", "100", 1, None), ("r2", "C", none, 1, None), ("r3", "T", "10", 1, None)])
        assert r["control_potency"] is None and r["fold"] is None
        assert (r["control_cumulative_count"], r["potency"]) == (2, Decimal("10.000"))


def test_a_repeated_measurement_is_one_member(spark):
    [r] = _cohort(spark, [("r1", "C", "100", 1, None), ("r1", "C", "900", 1, None), ("r3", "T", "10", 1, None)])
    assert (r["control_potency"], r["control_cumulative_count"], r["fold"]) == (Decimal("100.000"), 1, Decimal("10.0"))


def test_units_do_not_split_a_result(spark):
    rows = [("r1", "C", "100", 1, "x"), ("r2", "C", "100", 1, "y"), ("r3", "T", "10", 1, "x"), ("r4", "T", "10", 1, "y")]
    [r] = _cohort(spark, rows)
    assert (r["control_cumulative_count"], r["cumulative_count"], r["potency_unit"]) == (2, 2, None)


def test_assays_of_cohorts_come_from_unlinked_measurements(spark, tmp_path):
    # no table of measurements is landed in the folder, so reading all of them again would fail
    derived = Derived(spark, str(tmp_path))
    derived.t._cache["ref_isolate_pairs"] = spark.createDataFrame([("S1", "C", "T")], "ref_name string, control_iso_name string, iso_name string")
    measured = [_pot("r1", "C", "100", 1, None, 1), _pot("r2", "T", "25", 1, None, 1)]
    derived.unlinked = spark.createDataFrame(measured, POTENCY_DDL).selectExpr("*", "'$$cp$$G$$' AS rx_group")
    derived.preferred = spark.createDataFrame([], "ref_name string, rx_name string, iso_name string, preferred boolean, has_preferred boolean")
    assert [r.fold for r in derived.cohort.collect()] == [Decimal("4.0")]
