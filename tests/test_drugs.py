"""Evidence on drug targets from hand-built treatments, folds and residues."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from susceptra.operators import drugs, lineages, resistance

NTV, ENS, RDV, OTHER = ("Nelci", "NTV"), ("Enso", "ENS"), ("Redo", "RDV"), ("Calo", None)
DAY = dt.date(2022, 3, 1)


@pytest.fixture(scope="module")
def treatments(spark):
    patient = ("p", "=", dt.date(2022, 2, 1), None)
    rows = [
        ("A", "ntv", [NTV, NTV], [patient, ("q", ">", DAY, None), ("r", "=", None, None)],
         [("WT", "nsp5", 166, "V"), ("WT", "_3CLpro", 166, "V"), (None, "_3CLpro", 166, "V"), ("", "_3CLpro", 166, "V"), ("WT", "_3CLpro", 50, "*"), ("WT", None, 1, "A")]),
        ("A", "both", [NTV, ENS], None, None),
        ("A", "mab", [NTV], None, []),
        ("A", "rdv", [RDV], [patient], [("WT", "RdRP", 10, "-"), ("WT", "N", 5, "A")]),
        ("B", "calo", [OTHER], [("p", "=", dt.date(2021, 1, 1), None)], [("WT", "nsp5", 166, "V")]),
    ]
    drug, chosen = "struct<drug_name: string, abbreviation_name: string>", "struct<backbone: string, gene: string, position: int, amino_acid: string>"
    patient_type = "struct<subject_name: string, start_date_cmp: string, start_date: date, end_date: date>"
    schema = f"ref_name string, rx_name string, compounds array<{drug}>, patients array<{patient_type}>, selected_mutations array<{chosen}>"
    return spark.createDataFrame(rows + rows[:1], schema)  # one treatment occurs twice


@pytest.fixture(scope="module")
def folds(spark):
    linked = spark.createDataFrame([
        ("A", "ntv", "i1", "IC50", "cell", Decimal("2.0")), ("A", "ntv", "i1", "IC50", "cell", Decimal("2.0")), ("A", "ntv", "i2", "IC50", "cell", None),
        ("A", "mab", "i1", "IC50", "cell", Decimal("99.0")), ("A", "both", "i1", "IC50", "cell", Decimal("99.0")),
        ("A", "ntv", "i1", "Kcat/Km", "kinetic", Decimal("7.0")), ("A", "ntv", "i1", "Kcat/Km", "cell", Decimal("4.9")),
    ], "ref_name string, rx_name string, iso_name string, potency_type string, assay_name string, fold decimal(10,1)")
    reported = spark.createDataFrame([
        ("A", "ntv", "i3", "IC50", None, "pseudovirus", Decimal("30.0")), ("A", "rdv", "i3", "IC50", "cell", "live-virus", Decimal("2.4")),
        ("C", "mix", "i1", "Kcat/Km", "kinetic", "enzyme", Decimal("8.0")),
    ], "ref_name string, rx_name string, iso_name string, potency_type string, assay_name string, virus_type string, fold decimal(10,1)")
    return drugs.measured_folds(linked, reported)


@pytest.fixture(scope="module")
def isolates(spark):
    signatures = spark.createDataFrame([
        ("i1", "_3CLpro", "_3CLpro:166V", 1), ("i2", "_3CLpro", "_3CLpro:50L", 1), ("i3", "_3CLpro", "_3CLpro:50L+166V", 2), ("i3", "RdRP", "RdRP:10del", 1), ("i1", "S", None, None),
    ], "iso_name string, gene string, iso_aggkey string, num_mutations int")
    mutations = spark.createDataFrame([
        ("i1", "_3CLpro", 166, "V"), ("i1", "_3CLpro", 166, "V"), ("i2", "_3CLpro", 50, "L"), ("i3", "_3CLpro", 50, "L"), ("i3", "_3CLpro", 166, "V"), ("i3", "RdRP", 10, "del"), ("i1", "S", 5, "A"),
    ], "iso_name string, gene string, position int, amino_acid string")
    return signatures, mutations


@pytest.fixture(scope="module")
def residues(spark):
    drug = "struct<drug_name: string, abbreviation_name: string>"
    return spark.createDataFrame([
        ("_3CLpro", 166, "E", [NTV, OTHER], [("V", 5, Decimal("0.0000100"))]), ("_3CLpro", 50, "L", None, None),
        ("S", 5, "L", None, [("A", 5, Decimal("0.1"))]), ("RdRP", 10, "T", [RDV], None),
    ], f"gene string, position int, amino_acid string, pocket_drugs array<{drug}>, prevalence array<struct<amino_acid: string, count: long, proportion: decimal(8,7)>>")


@pytest.fixture(scope="module")
def emergent(spark):
    rows = [("A", who, gene, at, aa, n, DAY) for who, gene, at, aa, n in [
        ("p", "_3CLpro", 166, "V", 2), ("p", "_3CLpro", 166, "V", 1), ("p", "_3CLpro", 50, "stop", 9), ("p", "S", 5, "A", 1), ("q", "_3CLpro", 50, "L", 5), ("r", "_3CLpro", 50, "L", 5), ("p", "RdRP", 10, "del", 1),
    ]]
    return spark.createDataFrame(rows + [("B", "p", "_3CLpro", 50, "L", 5, DAY)], "ref_name string, subject_name string, gene string, position int, amino_acid string, count int, appearance_date date")


def test_selected_mutations_count_once_per_treatment_and_backbone(treatments):
    found = {tuple(r) for r in resistance.invitro_counts(drugs.selections(treatments), drugs.SELECTION_GENES).collect()}
    # two backbones in A (a missing and an empty one are the same), and one in B
    assert found == {("_3CLpro", 166, "V", "INVITRO", "3"), ("RdRP", 10, "del", "INVITRO", "1")}


def test_all_evidence_and_calls(spark, treatments, folds, isolates, residues, emergent):
    antibodies = spark.createDataFrame([("A", "mab")], "ref_name string, rx_name string")
    single = drugs.on_single_mutations(drugs.single_drug_folds(folds, treatments, antibodies), *isolates)
    after = drugs.after_panel_drug(emergent, drugs.drug_starts(treatments))
    found = drugs.evidence(single, drugs.selections(treatments), after, residues)
    calls = drugs.drug_calls(found, spark.createDataFrame([], "gene string, position int, amino_acid string"))
    rows = {tuple(r)[:4]: (float(r.col_value), r.called) for r in drugs.with_calls(found, calls).collect()}
    assert rows == {
        # 2.0 twice and 4.9, which is no enzyme kinetics: its assay is not known as one
        ("_3CLpro", 166, "V", "FOLD:Nelci"): (2.0, True), ("RdRP", 10, "del", "FOLD:Redo"): (2.4, True),
        ("_3CLpro", 166, "V", "INVITRO"): (3, True), ("RdRP", 10, "del", "INVITRO"): (1, True),
        ("_3CLpro", 166, "V", "INVIVO"): (3, True), ("RdRP", 10, "del", "INVIVO"): (1, True),
        ("_3CLpro", 166, "V", "PREVALENCE"): (0.00001, True),
    }
    fitness = resistance.median_fitness(folds.where("kinetics"), *isolates)
    assert [tuple(r) for r in fitness.collect()] == [("_3CLpro", 166, "V", "FITNESS", "7.5")]
    consensus = spark.createDataFrame([("K", "_3CLpro", 166, "V"), ("W", "RdRP", 10, "del")], "var_name string, gene string, position int, amino_acid string")
    flags = lineages.consensus_flags(calls, consensus, spark.createDataFrame([("K",), ("L",)], "var_name string"))
    flags = flags.unionByName(resistance.pocket_flags(calls, drugs.pockets(residues)))
    assert {tuple(r)[1:] for r in flags.collect()} == {(166, "V", "VARCONS", "1"), (166, "V", "POCKET:Nelci", "1")}
    kinetics = drugs.on_single_mutations(folds.where("kinetics").withColumn("gene", F.lit("_3CLpro")), *isolates)
    studies = drugs.evidence_studies(single, kinetics, drugs.selections(treatments), after)
    report = {r.position: tuple(r)[3:] for r in drugs.report(drugs.with_calls(found, calls), fitness, flags, studies, residues).collect()}
    assert report == {
        166: ("E166V", Decimal("2.0"), ["Nelci"], Decimal("7.5"), 3, 3, Decimal("0.0000100"), ["Nelci"], True, ["A", "B", "C"]),
        10: ("T10del", Decimal("2.4"), ["Redo"], None, 1, 1, None, [], False, ["A"]),
    }


@pytest.mark.parametrize("profile, value, called", [
    (resistance.PROTEASE_PROFILE, ("FOLD:x", "2.5"), True), (resistance.PROTEASE_PROFILE, ("FOLD:x", "2.4"), False),
    (resistance.PROTEASE_PROFILE, ("INVITRO", "1"), False), (resistance.POLYMERASE_PROFILE, ("INVITRO", "1"), True),
    (resistance.POLYMERASE_PROFILE, ("INVIVO", "1"), False), (resistance.PROTEASE_PROFILE, ("INVIVO", "2"), True), (resistance.PROTEASE_PROFILE, ("PREVALENCE", "9"), False),
])
def test_thresholds(spark, profile, value, called):
    found = spark.createDataFrame([(profile.gene, 5, "A", *value)], "gene string, position int, amino_acid string, col_name string, col_value string")
    ignored = spark.createDataFrame([], "gene string, position int, amino_acid string")
    assert drugs.drug_calls(found, ignored).count() == called


def test_patterns_hold_any_number_of_mutations(spark, treatments, folds, isolates):
    antibodies = spark.createDataFrame([], "ref_name string, rx_name string")
    single = drugs.single_drug_folds(folds.where("rx_name <> 'mab'"), treatments, antibodies)
    found = {r.iso_aggkey: tuple(r)[3:] for r in drugs.folds_by_pattern(single, isolates[0]).where("gene = '_3CLpro'").collect()}
    assert found == {
        "_3CLpro:166V": (1, 1, 1, 3, Decimal("2.0"), Decimal("4.9")), "_3CLpro:50L": (1, 1, 1, 1, None, None), "_3CLpro:50L+166V": (2, 1, 1, 1, Decimal("30.0"), Decimal("30.0")),
    }


def test_mutations_after_the_first_day_on_each_drug(treatments, residues, emergent):
    found = {tuple(r) for r in drugs.treatment_emergent(emergent, drugs.drug_starts(treatments), residues).collect()}
    start = dt.date(2022, 2, 1)
    after = {("A", "p", drug, *m, start, DAY, 28, near) for drug, m, near in [
        ("Nelci", ("_3CLpro", 166, "V"), True), ("Nelci", ("S", 5, "A"), False), ("Nelci", ("RdRP", 10, "del"), False),
        ("Redo", ("_3CLpro", 166, "V"), False), ("Redo", ("S", 5, "A"), False), ("Redo", ("RdRP", 10, "del"), True),
    ]}
    assert found == after | {("B", "p", "Calo", "_3CLpro", 50, "L", dt.date(2021, 1, 1), DAY, 424, False)}
