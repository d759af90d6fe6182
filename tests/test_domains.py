"""Domain rules on hand-built rows: one bad value per enumerated column, nulls pass."""

from __future__ import annotations

import datetime as dt

from susceptra.operators import quality


def test_each_bad_value_is_reported_once(spark):
    d = dt.date(2021, 1, 1)
    potency = spark.createDataFrame(
        [("S", "r", "i", "A", "NT50", None), ("S", "r", "j", "A", "XX50", "ng/ml"), ("S", "r", "k", "A", "IC50", "mg")],
        "ref_name string, rx_name string, iso_name string, assay_name string, potency_type string, potency_unit string")
    mutations = spark.createDataFrame([("i", "S", 1, "del"), ("i", "S", 2, "-"), ("i", "S", 3, None)],
                                      "iso_name string, gene string, position int, amino_acid string")
    plasma = spark.createDataFrame([("S", "r", "=", d), ("S", "q", "<=", d)],
                                   "ref_name string, rx_name string, collection_date_cmp string, collection_date date")
    infections = spark.createDataFrame([("S", "p", "~", "Severe", None), ("S", "q", None, "Critical", "Weak")],
                                       "ref_name string, subject_name string, infection_date_cmp string, "
                                       "severity string, immune_status string")
    vaccines = spark.createDataFrame([("S", "p", ">")], "ref_name string, subject_name string, vaccination_date_cmp string")
    samples = spark.createDataFrame([("i", "=", "NP"), ("j", "=", "nose")],
                                    "iso_name string, collection_date_cmp string, iso_source string")
    got = sorted((r["rule"], r["detail"]) for r in
                 quality.check_domains(potency, mutations, plasma, infections, vaccines, samples).collect())
    assert got == [
        ("domain_amino_acid", "amino_acid=-"),
        ("domain_collection_date_cmp", "collection_date_cmp=<="),
        ("domain_immune_status", "immune_status=Weak"),
        ("domain_iso_source", "iso_source=nose"),
        ("domain_potency_type", "potency_type=XX50"),
        ("domain_potency_unit", "potency_unit=mg"),
        ("domain_severity", "severity=Critical"),
    ]
