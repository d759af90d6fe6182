"""Emergent mutations kept only after a panel drug was started, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from susceptra.operators import timeline


def test_only_mutations_after_the_first_panel_start(spark):
    d = dt.date
    emergent = spark.createDataFrame([
        ("S", "p", "_3CLpro", 166, "V", d(2022, 3, 1)),
        ("S", "p", "_3CLpro", 50, "L", d(2022, 1, 1)),
        ("S", "q", "RdRP", 802, "D", d(2022, 5, 1)),
        ("S", "r", "RdRP", 10, "A", d(2022, 5, 1)),
    ], "ref_name string, subject_name string, gene string, position int, amino_acid string, appearance_date date")
    treatments = spark.createDataFrame([
        ("S", "p", "NTV", d(2022, 1, 1)),   # same day as the 50L appearance: not strictly before
        ("S", "p", "NTV", d(2022, 2, 1)),
        ("S", "q", "other", d(2022, 1, 1)),  # not a panel drug
        ("S", "r", "RDV", None),
    ], "ref_name string, subject_name string, agent string, start_date date")
    got = sorted((r["subject_name"], r["position"]) for r in
                 timeline.after_treatment(emergent, treatments, ["NTV", "ENS", "RDV", "MOL"]).collect())
    assert got == [("p", 166)]
