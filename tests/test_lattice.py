"""The summary lattice and its facets on four results whose counts are worked out by hand.

Study A tests a cocktail of X and Y once, X alone twice and a pool of three
convalescent samples against isolate I1.  Study B tests one vaccinee against I2.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from susceptra.operators import facets, lattice


@pytest.fixture(scope="module")
def parts(spark):
    def rows(data, schema):
        return spark.createDataFrame(data, schema)

    results = rows([
        ("A", "mix", "mix", "antibody", "C", "I1", 1), ("A", "solo", "solo", "antibody", "C", "I1", 2),
        ("A", "p1", "p1", "conv-plasma", "C", "I1", 3), ("B", "p2", "p2", "vacc-plasma", "C", "I2", None),
    ], "ref_name string, rx_name string, rx_group string, rx_type string, control_iso_name string, iso_name string, cumulative_count int")
    rx_antibodies = rows([("A", "mix", "X"), ("A", "mix", "Y"), ("A", "mix", "Y"), ("A", "solo", "X")], "ref_name string, rx_name string, ab_name string")
    antibodies = rows([("X", 1), ("Y", 2)], "ab_name string, priority int")
    cocktails = rows([("A", "mix", "X,Y", 12), ("A", "solo", "X", 1)], "ref_name string, rx_name string, antibody_names string, antibody_order int")
    cp = rows([("A", "p1", "d1", "V0")], "ref_name string, rx_name string, subject_name string, infected_var_name string")
    vp = rows([("B", "p2", "d2", "VaxA")], "ref_name string, rx_name string, subject_name string, vaccine_name string")
    subjects = rows([("A", "d1", 1), ("B", "d2", 1)], "ref_name string, subject_name string, num_subjects int")
    variants = rows([("V0", True), ("V1", None)], "var_name string, as_wildtype boolean")
    pairs = rows([("S", "C", "I1", "S:484K"), ("S", "C", "I2", "S:501Y")], "gene string, control_iso_name string, iso_name string, iso_aggkey string")
    signatures = rows([("S:484K", "484"), ("S:501Y", "501")], "iso_aggkey string, position string")
    isolates = rows([("C", None), ("I1", "V1"), ("I2", "V1")], "iso_name string, var_name string")
    unlinked = rows([], "ref_name string, rx_name string, rx_group string")

    keyed = lattice.keyed_results(results).cache()
    members = lattice.group_members(keyed, unlinked)
    sets = lattice.member_sets(rx_antibodies)
    options = (
        lattice.treatment_options(keyed, sets, rx_antibodies, antibodies, cocktails),
        lattice.plasma_options(keyed, members, cp, vp, subjects, variants),
    )
    donors = lattice.plasma_donors(keyed, members, cp.unionByName(vp, allowMissingColumns=True), subjects)
    virus, labels = lattice.virus_options(keyed, pairs, signatures, isolates), lattice.set_labels(sets, cocktails)
    counts = lattice.lattice_counts(keyed, *options, donors, virus, labels).collect()
    groups = lattice.facet_groups(lattice.experiment_counts(keyed, *options, virus, labels), cocktails, antibodies, variants)
    return counts, groups.cache(), (keyed, *options, donors, virus, labels)


def measures(counts, aggregate_by):
    return {
        tuple(v for v in (r.ref_name, r.rx_val, r.iso_val) if v is not None): (r.num_studies, r.num_subjects, r.num_samples, r.num_experiments)
        for r in counts if r.aggregate_by == aggregate_by
    }


def test_seventy_grouping_sets(parts):
    assert len({r.aggregate_by for r in parts[0]}) == 70


@pytest.mark.parametrize("aggregate_by, expected", [
    (None, {(): (2, None, 7, 7)}),
    ("article", {("A",): (1, None, 6, 6), ("B",): (1, None, 1, 1)}),
    ("variant", {("V1",): (2, 2, 7, 7)}),
    ("position", {("484",): (1, None, 6, 6), ("501",): (1, None, 1, 1)}),
    ("infected_variant,position", {("V0", "484"): (1, 1, 3, 3)}),
    ("antibody", {("X",): (1, None, 2, 2), ("X,Y",): (1, None, 1, 1)}),
    ("antibody:indiv", {("X",): (1, None, 3, 3), ("Y",): (1, None, 1, 1)}),
    # X alone also counts for the cocktail that holds it, but the cocktail not for X alone
    ("antibody:any", {("X",): (1, None, 2, 2), ("X,Y",): (1, None, 3, 3)}),
    ("vaccine", {("VaxA",): (1, 1, 1, 1)}),
    ("article,infected_variant", {("A", "V0"): (1, 1, 3, 3)}),
])
def test_counts_of_a_grouping_set(parts, aggregate_by, expected):
    assert measures(parts[0], aggregate_by) == expected


@pytest.mark.parametrize("treatment, virus", [("antibody:indiv", "variant"), ("antibody:any", None), (None, "position"), ("vaccine", "isolate"), (None, None)])
def test_one_set_alone_equals_its_part_of_the_lattice(parts, treatment, virus):
    keyed, rx, plasma, donors, isolates, labels = parts[2]
    def chosen(name, value):
        return F.col(name).eqNullSafe(F.lit(value))
    alone = lattice.lattice_counts(keyed, rx.where(chosen("rx_dim", treatment)), plasma.where(chosen("rx_dim", treatment)), donors, isolates.where(chosen("iso_dim", virus)), labels)
    expected = [tuple(r) for r in parts[0] if (r.rx_dim, r.iso_dim) == (treatment, virus)]
    assert expected and sorted(map(tuple, alone.collect()), key=str) == sorted(expected, key=str)


def test_nine_facets_without_a_filter(parts):
    found = {}
    for r in facets.facet_counts(facets.facet_entries(parts[1])).where("restriction = '{}'").collect():
        found.setdefault(r.facet, {})[r.key] = r.num_experiments
    assert found == {
        "article": {"any": 7, "A": 6, "B": 1},
        "antibody:any": {"any": 7, "ab-any": 3, "X": 2, "X,Y": 3},
        "antibody": {"any": 7, "ab-any": 3, "X": 2, "X,Y": 1},
        "infectedVariant": {"any": 7, "cp-any": 3, "Wild Type": 3},
        "vaccine": {"any": 7, "vp-any": 1, "VaxA": 1},
        "isolateAgg": {"any": 7, "S:484K": 6, "S:501Y": 1},
        "variant": {"any": 7, "V1": 7},
        "isolate": {"any": 7, "I1": 6, "I2": 1},
        "position": {"any": 7, "484": 6, "501": 1},
    }


def test_a_combination_finds_its_facets(parts):
    filters = facets.facet_filters(parts[1])
    counts = facets.facet_counts(facets.facet_entries(parts[1]))
    [one] = filters.where("ref_name = 'A' and antibody_names = 'any' and position = '484'").collect()
    found = {(r.facet, r.key): r.num_experiments for r in counts.where(counts.restriction == one.without_rx).collect()}
    assert found["antibody", "X"] == 2 and found["infectedVariant", "Wild Type"] == 3 and found["vaccine", "any"] == 6
    assert {(r.facet, r.key): r.num_experiments for r in counts.where(counts.restriction == one.without_ref).collect()}["article", "A"] == 3


def test_filter_shapes():
    shapes = facets.filter_shapes()
    assert len(shapes) == 32 and () in shapes
    for s in shapes:
        families = [facets.FAMILY[p] for p in s]
        assert len(families) == len(set(families))


def test_documents_point_to_their_lists(parts):
    lists = facets.facet_lists(facets.facet_counts(facets.facet_entries(parts[1])))
    fragments = {r.fragment for r in facets.facet_fragments(lists).collect()}
    named = facets.facet_documents(facets.facet_filters(parts[1])).collect()
    assert len({r.path for r in named}) == len(named)
    assert sum(f in r.document for r in named for f in fragments) > len(named)
