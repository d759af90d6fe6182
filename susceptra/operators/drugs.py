"""Evidence that mutations in the targets of antiviral drugs resist them.

A treatment is one nested row: its compounds, the patients who took it and the
mutations selected under it in culture.  Each kind of evidence unnests only what it
needs, and everything after that is a grouped aggregation on the mutation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import exact_median_1dp
from . import resistance, timeline
from .clean import canonical_mutations
from .resistance import DRUG_PROFILES
from .signatures import MUT, distinct_mutations

FOLD_COLUMNS = ["ref_name", "rx_name", "iso_name", "potency_type", "assay_name", "fold"]
SELECTION_GENES = ("S", "_3CLpro", "RdRP")


def one_per_treatment(drug_treatments: DataFrame) -> DataFrame:
    return drug_treatments.dropDuplicates(["ref_name", "rx_name"])


def measured_folds(linked: DataFrame, reported: DataFrame) -> DataFrame:
    """Folds worked out from potencies and folds as authors report them, with ``kinetics`` for enzyme kinetics.

    Enzyme assays are known only from reported folds, by the name of the assay.
    """
    folds = linked.select(*FOLD_COLUMNS).unionByName(reported.select(*FOLD_COLUMNS))
    enzyme = reported.where("virus_type = 'enzyme'").select("assay_name", F.lit(True).alias("_enzyme")).distinct()
    kinetics = (F.col("potency_type") == "Kcat/Km") & F.coalesce("_enzyme", F.lit(False))
    return folds.join(enzyme, "assay_name", "left").withColumn("kinetics", kinetics).select(*FOLD_COLUMNS, "kinetics")


def panel_gene(abbreviations):
    """The gene that a panel drug among the abbreviations acts on, null if none is."""
    gene = F.lit(None).cast("string")
    for profile in DRUG_PROFILES:
        gene = F.when(F.arrays_overlap(abbreviations, F.lit(list(profile.panel_abbreviations))), profile.gene).otherwise(gene)
    return gene


def single_drug_folds(folds: DataFrame, drug_treatments: DataFrame, rx_antibodies: DataFrame) -> DataFrame:
    """(ref_name, iso_name, drug_name, gene, fold) of treatments with one compound, a panel drug, without antibodies."""
    names = F.array_distinct(F.transform("compounds", lambda c: c["drug_name"]))
    gene = panel_gene(F.transform("compounds", lambda c: c["abbreviation_name"]))
    single = one_per_treatment(drug_treatments).where(F.size(names) == 1).select("ref_name", "rx_name", names[0].alias("drug_name"), gene.alias("gene"))
    found = folds.where("not kinetics").join(single.where("gene is not null"), ["ref_name", "rx_name"])
    return found.join(rx_antibodies, ["ref_name", "rx_name"], "left_anti").select("ref_name", "iso_name", "drug_name", "gene", "fold")


def on_single_mutations(folds: DataFrame, signatures: DataFrame, mutations: DataFrame) -> DataFrame:
    """folds (with gene) whose target has one counted mutation in that gene, once for each mutation it has there."""
    one = signatures.where("num_mutations = 1").select("iso_name", "gene")
    return folds.join(one, ["iso_name", "gene"], "left_semi").join(distinct_mutations(mutations), ["iso_name", "gene"])


def selections(drug_treatments: DataFrame) -> DataFrame:
    """Distinct (ref_name, rx_name, backbone, gene, position, amino_acid) selected in culture; incomplete ones are left out."""
    rows = one_per_treatment(drug_treatments).select("ref_name", "rx_name", F.explode("selected_mutations").alias("m"))
    found = canonical_mutations(rows.select("ref_name", "rx_name", F.coalesce("m.backbone", F.lit("")).alias("backbone"), "m.gene", "m.position", "m.amino_acid"))
    return found.where("gene <> '' and position is not null and amino_acid <> ''").distinct()


def drug_starts(drug_treatments: DataFrame) -> DataFrame:
    """(ref_name, subject_name, drug_name, agent, start_date): each patient's first day on each drug; agent is its abbreviation."""
    rows = one_per_treatment(drug_treatments).select("ref_name", "compounds", F.explode("patients").alias("p"))
    rows = rows.select("ref_name", "p.subject_name", "p.start_date", F.explode("compounds").alias("c"))
    rows = rows.where("start_date is not null").groupBy("ref_name", "subject_name", "c.drug_name", "c.abbreviation_name")
    return rows.agg(F.min("start_date").alias("start_date")).withColumnRenamed("abbreviation_name", "agent")


def after_panel_drug(emergent: DataFrame, starts: DataFrame) -> DataFrame:
    """Emergent mutations in a drug target, of patients who took a panel drug against it before."""
    parts = [timeline.after_treatment(emergent.where(F.col("gene") == p.gene), starts, p.panel_abbreviations) for p in DRUG_PROFILES]
    return reduce(DataFrame.unionByName, parts)


def prevalence(residues: DataFrame) -> DataFrame:
    """PREVALENCE: the share of public sequences with a residue, for the drug targets."""
    rows = residues.where(F.col("gene").isin(*(p.gene for p in DRUG_PROFILES))).select("gene", "position", F.explode("prevalence").alias("p"))
    return rows.groupBy("gene", "position", "p.amino_acid").agg(F.max("p.proportion").cast("string").alias("col_value")).withColumn("col_name", F.lit("PREVALENCE"))


def evidence(single: DataFrame, selected: DataFrame, emergent: DataFrame, residues: DataFrame) -> DataFrame:
    """(gene, position, amino_acid, col_name, col_value): all evidence on mutations in drug targets, as text."""
    genes = [p.gene for p in DRUG_PROFILES]
    folds = single.groupBy(*MUT, "drug_name").agg(exact_median_1dp("fold").alias("median")).where("median is not null")
    folds = folds.select(*MUT, F.concat(F.lit("FOLD:"), "drug_name").alias("col_name"), F.col("median").cast("string").alias("col_value"))
    counted = [resistance.invitro_counts(selected, genes), *(resistance.invivo_counts(emergent, g) for g in genes), prevalence(residues)]
    return reduce(DataFrame.unionByName, counted, folds)


def drug_calls(found: DataFrame, ignored: DataFrame) -> DataFrame:
    """Mutations that the evidence calls resistant, by the thresholds of their gene."""
    return reduce(DataFrame.unionByName, [resistance.call_resistance(found, ignored, p) for p in DRUG_PROFILES])


def with_calls(found: DataFrame, calls: DataFrame) -> DataFrame:
    """Evidence as numbers, with ``called`` alike on all rows of a mutation."""
    rows = found.join(calls.withColumn("called", F.lit(True)), MUT, "left")
    return rows.select(*MUT, "col_name", F.col("col_value").cast("decimal(20,7)").alias("col_value"), F.coalesce("called", F.lit(False)).alias("called"))


def evidence_studies(single: DataFrame, kinetics: DataFrame, selected: DataFrame, emergent: DataFrame) -> DataFrame:
    """(gene, position, amino_acid, ref_name) of the studies behind the evidence; folds without a value do not count."""
    parts = [single.where("fold is not null"), kinetics.where("fold is not null"), selected.where("amino_acid <> 'stop'"), emergent.where("amino_acid <> 'stop'")]
    return reduce(DataFrame.unionByName, [p.select(*MUT, "ref_name") for p in parts]).distinct()


def report(called: DataFrame, fitness: DataFrame, flags: DataFrame, studies: DataFrame, residues: DataFrame) -> DataFrame:
    """One row per called mutation with all its evidence; missing evidence is null, missing lists are empty."""
    def value(name: str, kind: str):
        return F.max(F.when(F.col("col_name") == name, F.col("col_value"))).cast(kind)

    def names(prefix: str):
        found = F.when(F.startswith("col_name", F.lit(prefix)), F.substr("col_name", F.lit(len(prefix) + 1)))
        return F.array_sort(F.collect_set(found))

    fold = F.when(F.startswith("col_name", F.lit("FOLD:")), F.col("col_value"))
    rows = called.where("called").groupBy(*MUT).agg(
        F.max(fold).cast("decimal(10,1)").alias("max_fold"), names("FOLD:").alias("fold_drugs"),
        value("INVITRO", "bigint").alias("num_invitro"), value("INVIVO", "bigint").alias("num_invivo"), value("PREVALENCE", "decimal(8,7)").alias("prevalence"),
    )
    marks = flags.groupBy(*MUT).agg(names("POCKET:").alias("pocket_drugs"), F.bool_or(F.col("col_name") == "VARCONS").alias("in_variants"))
    fit = fitness.select(*MUT, F.col("col_value").cast("decimal(10,1)").alias("fitness"))
    cited = studies.groupBy(*MUT).agg(F.array_sort(F.collect_set("ref_name")).alias("ref_names"))
    ref = residues.dropDuplicates(["gene", "position"]).select("gene", "position", F.col("amino_acid").alias("ref"))
    rows = rows.join(marks, MUT, "left").join(fit, MUT, "left").join(cited, MUT, "left").join(ref, ["gene", "position"], "left")
    none = F.array().cast("array<string>")
    return rows.select(
        *MUT, F.concat("ref", F.col("position").cast("string"), "amino_acid").alias("single_mut_name"), "max_fold", "fold_drugs", "fitness",
        "num_invitro", "num_invivo", "prevalence", F.coalesce("pocket_drugs", none).alias("pocket_drugs"),
        F.coalesce("in_variants", F.lit(False)).alias("in_variants"), F.coalesce("ref_names", none).alias("ref_names"),
    )


def pockets(residues: DataFrame) -> DataFrame:
    """(gene, position, drug_name, abbreviation_name) of residues in the binding pocket of a drug."""
    return residues.select("gene", "position", F.explode("pocket_drugs").alias("d")).select("gene", "position", "d.*").distinct()


def treatment_emergent(emergent: DataFrame, starts: DataFrame, residues: DataFrame) -> DataFrame:
    """Mutations that appeared in a patient after the first day on a drug, once per drug."""
    key = ["ref_name", "subject_name"]
    seen = emergent.where("amino_acid <> 'stop'").select(*key, *MUT, "appearance_date").distinct()
    first = starts.groupBy(*key, "drug_name").agg(F.min("start_date").alias("start_date"))
    found = seen.join(first, key).where("start_date < appearance_date")
    near = pockets(residues).select("gene", "position", "drug_name", F.lit(True).alias("_near")).distinct()
    return found.join(near, ["gene", "position", "drug_name"], "left").select(
        *key, "drug_name", *MUT, "start_date", "appearance_date",
        F.datediff("appearance_date", "start_date").alias("days_to_appearance"), F.coalesce("_near", F.lit(False)).alias("in_pocket"),
    )


def folds_by_pattern(folds: DataFrame, signatures: DataFrame) -> DataFrame:
    """Per drug and signature of its target gene: studies, isolates, results, median and greatest fold."""
    known = signatures.where("iso_aggkey is not null").select("iso_name", "gene", "iso_aggkey", "num_mutations")
    return folds.join(known, ["iso_name", "gene"]).groupBy("drug_name", "gene", "iso_aggkey", "num_mutations").agg(
        F.count_distinct("ref_name").alias("num_studies"), F.count_distinct("iso_name").alias("num_isolates"), F.count("*").alias("num_results"),
        exact_median_1dp("fold").alias("median_fold"), F.max("fold").cast("decimal(10,1)").alias("max_fold"),
    )
