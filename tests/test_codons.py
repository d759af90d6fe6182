"""Codons cut from ranges, translated and compared with proteins and mutations."""

from __future__ import annotations

from susceptra.operators import codons


def test_base_changes_of_observed_mutations(spark):
    mutations = spark.createDataFrame([
        ("i1", "S", 1, "Y"), ("i1", "S", 1, "Y"), ("i2", "S", 1, "Y"), ("i1", "S", 1, "N"), ("i1", "S", 1, "stop"), ("i1", "S", 1, "del"), ("i1", "S", 1, "X"), ("i1", "S", 2, "A"), ("i1", "S", 9, "A"),
    ], "iso_name string, gene string, position int, amino_acid string")
    residues = spark.createDataFrame([("S", 1, "AAT"), ("S", 1, "AAT"), ("S", 2, "GNT")], "gene string, position int, codon string")
    found = {tuple(r)[1:] for r in codons.mutation_base_changes(mutations, residues).collect()}
    assert found == {(1, "Y", "AAT", 1, 2, 2), (1, "N", "AAT", 0, 1, 1), (1, "stop", "AAT", 2, 3, 1), (2, "A", "GNT", None, None, 1)}


def test_codons_across_ranges(spark):
    sequences = spark.createDataFrame([("g", "xxATGGCCTAAxx")], "genome string, bases string")
    ranges = spark.createDataFrame([
        ("g", "whole", 1, 3, 11), ("g", "parted", 2, 7, 11), ("g", "parted", 1, 3, 6), ("g", "slipped", 1, 3, 7), ("g", "slipped", 2, 7, 10), ("g", "short", 1, 1, 2), ("other", "gone", 1, 1, 9),
    ], "genome string, gene string, part int, first int, last int")
    found = {}
    for r in codons.extract_codons(sequences, ranges).orderBy("gene", "position").collect():
        found.setdefault(r.gene, []).append(r.codon)
    assert found == {"whole": ["ATG", "GCC", "TAA"], "parted": ["ATG", "GCC", "TAA"], "slipped": ["ATG", "GCC", "CTA"]}


def test_ambiguous_codons_and_mismatches(spark):
    rows = [(1, "ATG", "M"), (2, "TGG", "R"), (3, "ATN", "I"), (4, "TAY", "Y"), (5, "-GC", "C"), (6, "A?G", "K"), (7, "TAA", "stop"), (8, "NNN", "L")]
    cut = spark.createDataFrame([("S", p, c) for p, c, _ in rows] + [("S", 9, "ATG")], "gene string, position int, codon string")
    expected = spark.createDataFrame([("S", p, a) for p, _, a in rows] + [("S", 10, "K")], "gene string, position int, amino_acid string")
    found = {r.position: (r.residues, r.kind) for r in codons.mismatches(cut, expected).collect()}
    assert found == {
        2: ("W", "different"), 3: ("IM", "ambiguous"), 5: ("CGRS", "ambiguous"), 6: (None, "unreadable"),
        8: ("*ACDEFGHIKLMNPQRSTVWY", "ambiguous"), 9: ("M", "missing"), 10: (None, "missing"),
    }
