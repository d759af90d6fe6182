"""ACE2 contact flags on hand-built binding rows."""

from __future__ import annotations

from susceptra.operators import clean


def test_contact_flag_reads_booleans_and_nulls_blanks(spark):
    binding = spark.createDataFrame(
        [("S", 501, "Y", "0.5", ""), ("S", 484, "K", "", "1.0"), ("S", 614, "G", None, None)],
        "gene string, position int, amino_acid string, ace2_binding string, expression string")
    contacts = spark.createDataFrame([(501, "TRUE"), (484, "FALSE"), (614, "yes"), (614, "")],
                                     "position int, ace2_contact string")
    rows = {r["position"]: r for r in clean.flag_ace2_contacts(binding, contacts).collect()}
    assert len(rows) == 3
    assert (rows[501]["ace2_contact"], rows[484]["ace2_contact"], rows[614]["ace2_contact"]) == (True, False, True)
    assert (rows[501]["ace2_binding"], rows[501]["expression"]) == ("0.5", None)
    assert (rows[484]["ace2_binding"], rows[484]["expression"]) == (None, "1.0")
