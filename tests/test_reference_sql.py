"""Each job equals its reference SQL, run by DuckDB over the same tables.

The SQL states the result in a different form (correlated EXISTS and ranked
subqueries where the jobs use windows, grouped facts and semi joins).
"""

from __future__ import annotations

import pytest

from susceptra.operators import clean, timeline
from susceptra.plans import jobs

from .compare import assert_same

CASES = [
    ("clean_potency", clean.CLEAN_POTENCY_SQL),
    ("clean_isolates", clean.CLEAN_ISOLATES_SQL),
    ("clean_plasma", clean.CLEAN_PLASMA_SQL),
    ("clean_infections", clean.CLEAN_INFECTIONS_SQL),
    ("clean_vaccinations", clean.CLEAN_VACCINATIONS_SQL),
    ("clean_subject_isolates", clean.CLEAN_SUBJECT_ISOLATES_SQL),
    ("derive_treatments", clean.DERIVE_TREATMENTS_SQL),
    ("derive_subjects", clean.DERIVE_SUBJECTS_SQL),
    ("convalescent_plasma", timeline.CONVALESCENT_PLASMA_SQL),
    ("vaccinee_plasma", timeline.VACCINEE_PLASMA_SQL),
    ("vaccine_regimens", timeline.VACCINE_REGIMENS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, sql)
