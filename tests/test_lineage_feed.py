"""Jobs over the lineage feed, the reference residues and reported folds, on hand-built rows."""

from __future__ import annotations

from susceptra.operators import clean, lineages, quality, views

FEED = "lineage string, synonyms array<string>, mutations array<struct<gene:string,type:string,codon_num:int,codon_end:int,alt_aa:string>>"


def test_feed_entries_become_single_mutations(spark):
    listed = [
        ("S", "deletion", 69, 70, None), ("S", "deletion", 144, None, None), ("S", "deletion", 9, 8, None), ("S", "substitution", 484, None, "K"),
        ("ORF8", "substitution", 27, None, "*"), ("S", "substitution", 1, None, ""), (None, "substitution", 2, None, "A"), ("S", "substitution", None, None, "A"),
        ("ORF1a", "deletion", 3675, 3677, None), ("S", "substitution", 484, None, "K"),
    ]
    found = lineages.expand_lineage_mutations(spark.createDataFrame([("B.1", None, listed), ("B.2", None, None)], FEED)).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("B.1", "S", 69, "del"), ("B.1", "S", 70, "del"), ("B.1", "S", 144, "del"), ("B.1", "S", 484, "K"), ("B.1", "ORF8", 27, "stop"),
        ("B.1", "nsp6", 106, "del"), ("B.1", "nsp6", 107, "del"), ("B.1", "nsp6", 108, "del"),
    ])


def test_variants_find_their_lineage_by_synonym(spark):
    variants = spark.createDataFrame([("Named", None, None), ("Other", None, True)], "var_name string, as_wildtype boolean, consensus_availability boolean")
    feed = spark.createDataFrame([("B.7", None, [("S", "substitution", 5, None, "F")]), ("Named", ["no lineage", "B.7", "B.8"], None)], FEED)
    consensus, available = lineages.variant_consensus(variants, feed)
    assert sorted(map(tuple, consensus.collect())) == [("Named", "ORF8", 84, "S"), ("Named", "S", 5, "F")]
    assert {r.var_name: r.consensus_availability for r in available.collect()} == {"Named": True, "Other": True}
    isolates = spark.createDataFrame([("i1", "D.2"), ("i2", "D.2"), ("i3", "D.20"), ("i4", "D.2")], "iso_name string, var_name string")
    measured = spark.createDataFrame([("i1",), ("i1",), ("i3",)], "iso_name string")
    folds = spark.createDataFrame([("i3", "i2")], "iso_name string, control_iso_name string")
    found = quality.check_variants(isolates, variants, measured, folds, consensus).collect()
    assert sorted((r.rule, r.row_key) for r in found) == [("consensus_missing", "Other"), ("infection_only_variant", "i1"), ("infection_only_variant", "i2")]


def test_reported_folds_get_their_defaults_once(spark):
    schema = (
        "fold double, fold_cmp string, control_iso_name string, cumulative_count int, potency_type string, "
        "resistance_level string, ineffective string, assay_name string"
    )
    rows = spark.createDataFrame([(2.0, "", "", None, "50", "", "", ""), (None, ">", "C", 3, "90", "high", None, "A"), (1.0, "<", None, 1, "Kcat/Km", None, None, None)], schema)
    once = clean.clean_reported_folds(rows)
    assert list(map(tuple, once.collect())) == [
        (2.0, "=", "Control", 1, "IC50", None, None, None), (None, None, "C", 3, "IC90", "high", None, "A"), (1.0, "<", "Control", 1, "Kcat/Km", None, None, None),
    ]
    assert clean.clean_reported_folds(once).collect() == once.collect()


def test_mutation_names_and_domains(spark):
    mutations = spark.createDataFrame([("i", "S", 501, "Y"), ("i", "S", 501, "Y"), ("i", "S", 69, "del"), ("i", "N", 3, "L"), ("i", "S", 9999, "L")], "iso_name string, gene string, position int, amino_acid string")
    residues = spark.createDataFrame([("S", 501, "N"), ("S", 69, "H"), ("N", 3, "D")], "gene string, position int, amino_acid string")
    found = {r.single_mut_name: (r.display_amino_acid, r.domain) for r in views.mutations_with_domain(mutations, residues).collect()}
    assert found == {"N501Y": ("Y", "RBD"), "H69del": ("∆", "NTD"), "D3L": ("L", "")}


def test_infecting_variants_of_plasma(spark):
    schema = "ref_name string, rx_name string, infected_var_name string, vaccine_name string, dosage int, timing int"
    cp = spark.createDataFrame([("S", "c", "W", None, None, 1), ("S", "c", "V", None, None, 1)], schema)
    vp = spark.createDataFrame([("S", "v", None, "VaxA", 1, 1), ("S", "u", "gone", "VaxA", 1, 1)], schema)
    variants = spark.createDataFrame([("V", True), ("W", False)], "var_name string, as_wildtype boolean")
    found = {tuple(r) for r in views.plasma_infecting_variants(cp, vp, variants).collect()}
    assert found == {("S", "c", "conv-plasma", "V", True), ("S", "v", "vacc-plasma", None, None), ("S", "u", "vacc-plasma", "gone", None)}


def test_a_family_is_told_by_its_prefix(spark):
    columns = "ref_name string, rx_name string, rx_type string, control_iso_name string, iso_name string, potency_type string, control_assay_name string, assay_name string, fold_cmp string, fold double"
    results = spark.createDataFrame([("S", "r", None, c, "t", kind, "A", "A", "=", 1.0) for c, kind in (("a", "IC50"), ("b", "NT50"), ("a", "IC90"), ("c", "IC50"))], columns)
    isolates = spark.createDataFrame([("a", "Q.3.5"), ("b", "q.3/x"), ("c", "Q.4")], "iso_name string, var_name string")
    variants = isolates.select("var_name")
    found = views.variant_family_results(results, isolates, variants, "Q.3", "Q.3.5").collect()
    assert {(r.control_iso_name, r.in_sublineage) for r in found} == {("a", True), ("b", False)}


def test_gene_aliases_and_residues(spark):
    rows = [("i", "spike", 69, "-"), ("i", "ORF1ab", 3675, "ins_EPE"), ("i", "nsp5", 1, "*"), ("i", None, None, "K"), ("i", "N", 3, "L")]
    mutations = spark.createDataFrame([(*r, None, None) for r in rows], "iso_name string, gene string, position int, amino_acid string, count int, total int")
    found = {(r.gene, r.position, r.amino_acid) for r in clean.clean_mutations(mutations).collect()}
    assert found == {("S", 69, "del"), ("nsp6", 106, "ins"), ("_3CLpro", 1, "stop"), (None, None, "K"), ("N", 3, "L")}
