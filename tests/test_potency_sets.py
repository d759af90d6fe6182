"""Counts by potency type and unit on hand-built results."""

from __future__ import annotations

from susceptra.operators import potency_sets


def test_sets_and_fan_out(spark):
    results = spark.createDataFrame([
        (1, "S", "ab", "ab", "C", "k", "IC50", "A", "nM", 2), (2, "S", "ab", "ab", "C", "k2", "IC50", "A", "nM", 2), (3, "S", "$$cp$$", None, "C", "k", "NT50", "A", None, 5),
    ], "id long, ref_name string, rx_group string, rx_name string, control_iso_name string, iso_name string, potency_type string, assay_name string, potency_unit string, n long")
    unlinked = spark.createDataFrame([
        ("S", "$$cp$$", "k", "NT50", "A", who, None) for who in ("p", "q", "r")
    ] + [("S", "$$cp$$", "k", "NT90", "A", "other type", None)], "ref_name string, rx_group string, iso_name string, potency_type string, assay_name string, rx_name string, potency_unit string")
    members = potency_sets.measured_members(results, unlinked)
    assert sorted((r.id, r.rx_name) for r in members.collect()) == [(1, "ab"), (2, "ab"), (3, "p"), (3, "q"), (3, "r")]
    details = spark.createDataFrame(
        [("ab", "x,y", None, None, None, None), ("p", None, "W", None, None, 1), ("q", None, "W", None, None, 2), ("r", None, None, None, None, 2)],
        "rx_name string, antibody_names string, infected_var_name string, vaccine_name string, dosage int, timing int",
    )
    isolates = spark.createDataFrame([("k", "K", "S:484K"), ("k2", "K", None)], "iso_name string, var_name string, iso_aggkey string")
    rows = members.join(details, "rx_name").join(isolates, "iso_name").withColumn("study", members.ref_name)
    found = {}
    for r in potency_sets.count_sets(rows).collect():
        group = tuple(v for v in tuple(r)[1:-3] if v is not None)
        found.setdefault(r.aggregate_by.removesuffix(",potency_type,potency_unit"), {})[group] = tuple(r)[-3:]
    pooled = (1, 5, 5)
    assert found == {
        # two results of one treatment: its two samples count once, its experiments twice
        "antibody,variant": {("x,y", "K", "IC50", "nM"): (1, 2, 4)}, "antibody,isolate_agg": {("x,y", "S:484K", "IC50", "nM"): (1, 2, 2)},
        # members of one cohort do not multiply it, but part by their timing
        "infected_variant,variant": {("W", "K", "NT50"): pooled}, "infected_variant,isolate_agg": {("W", "S:484K", "NT50"): pooled},
        "infected_variant,variant,timing": {("W", "K", 1, "NT50"): pooled, ("W", "K", 2, "NT50"): pooled},
        "infected_variant,isolate_agg,timing": {("W", "S:484K", 1, "NT50"): pooled, ("W", "S:484K", 2, "NT50"): pooled},
        "article,infected_variant,isolate": {("S", "W", "C", "k", "NT50"): pooled},
        "article,infected_variant,isolate,timing": {("S", "W", "C", "k", 1, "NT50"): pooled, ("S", "W", "C", "k", 2, "NT50"): pooled},
    }
    assert len(potency_sets.SETS) == 14
