"""Mutations that appear in a patient's later samples, on a hand-built course."""

from __future__ import annotations

import datetime as dt

from susceptra.operators import timeline


def test_only_what_no_earlier_sample_has(spark):
    day = dt.date
    samples = spark.createDataFrame([
        ("S", "p", "i1", day(2021, 1, 5), "="), ("S", "p", "i2", day(2021, 2, 5), "="), ("S", "p", "i3", day(2021, 3, 5), "="),
        ("S", "q", "i4", day(2021, 1, 5), "="),
        # '<' puts the second sample before the first, though both name one day
        ("S", "r", "i5", day(2021, 1, 5), "="), ("S", "r", "i6", day(2021, 1, 5), "<"),
    ], "ref_name string, subject_name string, iso_name string, collection_date date, collection_date_cmp string")
    mutations = spark.createDataFrame([
        ("i1", "S", 614, "G", None, None), ("i2", "S", 614, "G", None, None), ("i2", "S", 484, "K", 7, 9), ("i3", "S", 484, "K", 9, 9),
        ("i3", "S", 501, "Y", None, None), ("i4", "S", 484, "K", None, None), ("i5", "S", 417, "N", None, None), ("i3", None, 5, "A", None, None),
    ], "iso_name string, gene string, position int, amino_acid string, count int, total int")
    infections = spark.createDataFrame(
        [("S", who, "V", day(2021, 1, 1), None, "mild") for who in ("p", "q", "r")],
        "ref_name string, subject_name string, infected_var_name string, infection_date date, immune_status string, severity string",
    )
    found = timeline.emergent_mutations(samples, mutations, infections).collect()
    assert {(r.subject_name, r.position, r["count"], r.total, r.appearance_date) for r in found} == {
        ("p", 484, 7, 9, day(2021, 2, 5)), ("p", 501, 1, 1, day(2021, 3, 5)), ("r", 417, 1, 1, day(2021, 1, 5)),
    }
