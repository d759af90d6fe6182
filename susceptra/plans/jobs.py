"""Query jobs: each function takes (spark, root) and returns the named table.

``root`` is the folder of landed tables.  Jobs that must persist their result
(cleaned tables, snapshots) write under the session's shared work folder and
return the table read back from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.aggregates import exact_median_1dp
from ..operators import clean, codons, drugs, facets, lineages, potency_sets, quality, resistance, screening, signatures, summary, susceptibility, timeline, views
from ..session import new_output_dir
from . import build
from ..sources import export
from ..sources.tables import STUDY_TABLES, table_path
from .derived import Derived


#: The variant family whose results have a view of their own, and the sublineage marked in it.
FAMILY, SUBLINEAGE = "Q.3", "Q.3.5"


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# -- cleaning ---------------------------------------------------------------

def clean_potency(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned potency table, written to a new location and read back."""
    return _write_and_read(spark, Derived(spark, root).potency, "rx_potency_clean")


def clean_isolates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned isolate table, written and read back."""
    return _write_and_read(spark, Derived(spark, root).isolates, "isolates_clean")


def clean_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Mutations with gene aliases and polyprotein positions mapped, del/ins/stop recoded."""
    return Derived(spark, root).mutations


def clean_plasma(spark: SparkSession, root: str) -> DataFrame:
    """Plasma samples with the subject defaulting to the treatment and comparators to '='."""
    return Derived(spark, root).plasma


def clean_infections(spark: SparkSession, root: str) -> DataFrame:
    """Infections with an unknown-variant default, '=' comparators and empty text as null."""
    return Derived(spark, root).infections


def clean_vaccinations(spark: SparkSession, root: str) -> DataFrame:
    """Doses with '=' comparators and empty text as null."""
    return Derived(spark, root).vaccinations


def clean_subject_isolates(spark: SparkSession, root: str) -> DataFrame:
    """In-vivo samples with source 'Pending', culture false and '=' comparators by default."""
    return Derived(spark, root).samples


def derive_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Every (study, treatment) named by the antibody and plasma tables."""
    return Derived(spark, root).treatments


def derive_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with a plasma or isolate sample, with default attributes."""
    d = Derived(spark, root)
    return clean.derive_subjects(d.plasma, d.samples)


# -- timelines ----------------------------------------------------------------

def convalescent_plasma(spark: SparkSession, root: str) -> DataFrame:
    """Plasma without an earlier dose, with its latest infection on or before collection."""
    return Derived(spark, root).cp


def vaccinee_plasma(spark: SparkSession, root: str) -> DataFrame:
    """Plasma with its latest dose strictly before collection, regimen and latest infection."""
    return Derived(spark, root).vp


def vaccine_regimens(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vaccine regimens reached by plasma samples, with sample counts."""
    return timeline.vaccine_regimens(Derived(spark, root).vp)


def emergent_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Mutations first seen in a patient's later sample, per infection."""
    return Derived(spark, root).emergent


# -- susceptibility -------------------------------------------------------------

PAIR_FOLD_COLUMNS = [
    "ref_name", "rx_name", "control_iso_name", "iso_name", "potency_type",
    "control_assay_name", "assay_name", "fold_cmp", "fold", "ineffective",
    "control_potency", "potency", "potency_unit", "section", "date_added",
]


def pair_fold_results(spark: SparkSession, root: str) -> DataFrame:
    """Censored fold changes of declared isolate pairs measured by the same treatment."""
    return Derived(spark, root).linked.select(*PAIR_FOLD_COLUMNS)


def classify_treatments(spark: SparkSession, root: str) -> DataFrame:
    """Each treatment labelled antibody, conv-plasma or vacc-plasma by the first matching rule."""
    return Derived(spark, root).types


def drop_inactive_antibodies(spark: SparkSession, root: str) -> DataFrame:
    """Linked results without antibody rows that failed on the control or both sides."""
    return Derived(spark, root).active_linked.select(
        "ref_name", "rx_name", "rx_type", "control_iso_name", "iso_name", "potency_type",
        "control_assay_name", "assay_name", "fold_cmp", "fold", "ineffective",
    )


def unlinked_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Plasma measurements with no paired isolate measured by their treatment, plus orphans."""
    return Derived(spark, root).unlinked.drop("potency_unit", "section", "date_added")


COHORT_COLUMNS = [
    "ref_name", "rx_group", "control_iso_name", "iso_name", "potency_type",
    "control_assay_name", "assay_name", "control_potency", "potency",
    "control_cumulative_count", "cumulative_count", "fold", "section", "date_added",
]


def cohort_fold_results(spark: SparkSession, root: str) -> DataFrame:
    """Fold changes between pooled cohorts of unlinked plasma."""
    return Derived(spark, root).cohort.select(*COHORT_COLUMNS)


def susceptibility_results(spark: SparkSession, root: str) -> DataFrame:
    """Linked, cohort and reported results, classified, inactive antibodies dropped."""
    return Derived(spark, root).published_results


def results_with_treatment_details(spark: SparkSession, root: str) -> DataFrame:
    """Every linked result with its antibodies, infecting variant, vaccine, dosage, timing and both isolates' variants."""
    return _detailed_results(Derived(spark, root))


def _detailed_results(d: Derived) -> DataFrame:
    results = d.active_linked.select(
        "ref_name", "rx_name", "rx_type", "control_iso_name", "iso_name", "potency_type", "control_assay_name", "assay_name", "fold_cmp", "fold"
    )
    return views.with_treatment_details(results, d.cocktails, d.plasma_details, views.isolate_classes(d.t.isolates, d.t.variants))


def variant_susceptibility(spark: SparkSession, root: str) -> DataFrame:
    """Median fold against wild type of each variant, per antibody, vaccine or infecting variant."""
    return views.variant_susceptibility(_detailed_results(Derived(spark, root)))


def neutralizing_titers(spark: SparkSession, root: str) -> DataFrame:
    """Geometric mean plasma titers against each variant, by infection, vaccine, dosage and months since."""
    d = Derived(spark, root)
    return views.neutralizing_titers(d.potency, d.plasma_details, d.t.isolates)


# -- signatures -----------------------------------------------------------------

def mutation_signature(spark: SparkSession, root: str) -> DataFrame:
    """Canonical per-gene mutation signature of each isolate."""
    return Derived(spark, root).signatures


def isolate_pair_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Target signatures of each measured isolate pair for S, _3CLpro and RdRP."""
    return Derived(spark, root).pair_signatures


def mutation_display(spark: SparkSession, root: str) -> DataFrame:
    """Readable spike mutation list per isolate, 'Wildtype' when empty."""
    d = Derived(spark, root)
    return signatures.mutation_display(d.t.isolates, d.mutations)


def signature_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per spike signature: union of mutations, display, variant and single position."""
    d = Derived(spark, root)
    return signatures.signature_dimension(d.pair_signatures, d.mutations, d.t.isolates, d.ignored)


def single_mutation_isolates(spark: SparkSession, root: str) -> DataFrame:
    """Isolates whose spike signature holds exactly one mutation."""
    return signatures.single_mutation_isolates(Derived(spark, root).signatures)


def cocktail_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name, order and visibility of each antibody treatment."""
    return Derived(spark, root).cocktails.select(
        "ref_name", "rx_name", "antibody_names", "antibody_order", "visible"
    )


def cocktail_any_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each antibody treatment with the labels of treatments sharing an antibody."""
    d = Derived(spark, root)
    return signatures.cocktail_any_labels(d.t.rx_antibodies, d.cocktails)


# -- resistance -------------------------------------------------------------------

def entry_single_mutation_antibody_escape(spark: SparkSession, root: str) -> DataFrame:
    """Single spike mutations whose median fold for one antibody is at least five."""
    d = Derived(spark, root)
    single = d.members.where(F.col("num_members") == 1).select("ref_name", "rx_name", "ab_name")
    one_mut = d.signatures.where((F.col("gene") == "S") & (F.col("num_mutations") == 1)).select("iso_name")
    results = d.linked_folds.join(single, ["ref_name", "rx_name"]).join(one_mut, "iso_name", "left_semi")
    target_muts = signatures.distinct_mutations(d.mutations).where(F.col("gene") == "S")
    med = (
        results.select("iso_name", "ab_name", "fold")
        .join(target_muts, "iso_name")
        .groupBy("gene", "position", "amino_acid", "ab_name")
        .agg(exact_median_1dp("fold").alias("median_fold"))
    )
    return med.where(F.col("median_fold") >= 5)


def median_antibody_fold(spark: SparkSession, root: str) -> DataFrame:
    """Median fold per spike mutation and panel antibody (FOLD evidence)."""
    return Derived(spark, root).spike_fold


def invivo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Summed in-vivo emergence counts per spike mutation (INVIVO evidence)."""
    return Derived(spark, root).spike_invivo


def call_spike_resistance(spark: SparkSession, root: str) -> DataFrame:
    """Spike mutations with a median fold of at least 5 for some panel antibody."""
    return Derived(spark, root).spike_calls


def evidence_articles(spark: SparkSession, root: str) -> DataFrame:
    """Studies contributing fold and in-vivo evidence to each spike mutation."""
    d = Derived(spark, root)
    return resistance.fold_articles(d.spike_single, d.mutations, "S").unionByName(
        resistance.invivo_articles(d.emergent, "S")
    ).distinct()


def spike_evidence(d: Derived) -> dict[str, DataFrame]:
    """Evidence attributes and citing studies of the called spike mutations."""
    calls = d.spike_calls
    articles = resistance.fold_articles(d.spike_single, d.mutations, "S").unionByName(
        resistance.invivo_articles(d.emergent, "S")
    ).distinct()
    return {
        "attributes": resistance.publish(d.spike_fold.unionByName(d.spike_invivo), calls),
        "articles": articles.join(calls, ["gene", "position", "amino_acid"], "left_semi"),
    }


def published_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Evidence attributes of the called spike mutations."""
    return spike_evidence(Derived(spark, root))["attributes"]


def invitro_selection_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each mutation was selected in culture (INVITRO evidence)."""
    return resistance.invitro_counts(drugs.selections(Derived(spark, root).t.drug_treatments), drugs.SELECTION_GENES)


def drug_resistance_evidence(spark: SparkSession, root: str) -> DataFrame:
    """All evidence on mutations in the targets of antiviral drugs, and whether it calls them resistant."""
    d = Derived(spark, root)
    return drugs.with_calls(d.drug_evidence, d.drug_calls)


def drug_resistance_calls(spark: SparkSession, root: str) -> DataFrame:
    """Mutations called resistant to a protease or polymerase inhibitor."""
    return Derived(spark, root).drug_calls


def drug_resistance_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per mutation called resistant to a drug, with its evidence side by side and the studies behind it."""
    d = Derived(spark, root)
    single = drugs.on_single_mutations(d.single_drug_folds, d.signatures, d.mutations)
    kinetics = drugs.on_single_mutations(d.drug_folds.where("kinetics").withColumn("gene", F.lit("_3CLpro")), d.signatures, d.mutations)
    studies = drugs.evidence_studies(single, kinetics, drugs.selections(d.t.drug_treatments), d.emergent_after_drug)
    return drugs.report(drugs.with_calls(d.drug_evidence, d.drug_calls), d.fitness, d.consensus_flags, studies, d.t.reference_residues)


def drug_fold_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Loss of each drug against each combination of mutations in its target gene."""
    d = Derived(spark, root)
    return drugs.folds_by_pattern(d.single_drug_folds, d.signatures)


def treatment_emergent_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Mutations that appeared in patients after they started a drug, and whether they sit where it binds."""
    t = Derived(spark, root).t
    return drugs.treatment_emergent(Derived(spark, root).emergent, drugs.drug_starts(t.drug_treatments), t.reference_residues)


def mutation_base_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bases that must change for each observed mutation, and the isolates that carry it."""
    d = Derived(spark, root)
    return codons.mutation_base_changes(d.mutations, d.t.reference_residues)


# -- data quality -------------------------------------------------------------------




def check_potency_values(spark: SparkSession, root: str) -> DataFrame:
    """Measurements whose potency is missing or not positive."""
    return quality.check_potency_values(Derived(spark, root).potency)


def check_limits_and_units(spark: SparkSession, root: str) -> DataFrame:
    """Potencies whose limits or unit do not fit their potency type."""
    return quality.check_limits_and_units(Derived(spark, root).potency)


def check_dose_order(spark: SparkSession, root: str) -> DataFrame:
    """Doses not strictly later than every lower-numbered dose of the subject."""
    return quality.check_dose_order(Derived(spark, root).vaccinations)


def check_plasma_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Plasma collected before any infection or dose of its subject."""
    d = Derived(spark, root)
    return quality.check_plasma_timeline(d.plasma, d.infections, d.vaccinations)


def check_isolate_timeline(spark: SparkSession, root: str) -> DataFrame:
    """In-vivo samples collected before any infection of their subject."""
    d = Derived(spark, root)
    return quality.check_isolate_timeline(d.samples, d.infections)


def check_events_followed(spark: SparkSession, root: str) -> DataFrame:
    """Infections and doses with no later (or same-day) sample of their subject."""
    d = Derived(spark, root)
    return quality.check_events_followed(d.infections, d.vaccinations, d.plasma, d.samples)


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Enumerated columns of the cleaned tables outside their declared domains."""
    d = Derived(spark, root)
    return quality.check_domains(d.potency, d.mutations, d.plasma, d.infections, d.vaccinations, d.samples)


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    """Variant names starting with '_' and results without a treatment type."""
    d = Derived(spark, root).for_counts
    return quality.check_rows(d.t.variants, d.susc_results)


def check_isolates_declared(spark: SparkSession, root: str) -> DataFrame:
    """Measured isolates of a study in none of its pairs."""
    d = Derived(spark, root)
    return quality.check_isolates_declared(d.potency, d.t.ref_isolate_pairs)


def check_potency_types(spark: SparkSession, root: str) -> DataFrame:
    """Antibody measurements not IC* and plasma measurements not NT* or NC*."""
    d = Derived(spark, root)
    return quality.check_potency_types(d.potency, d.t.rx_antibodies, d.t.subject_plasma)


def _key_tables(d: Derived) -> dict:
    t = d.t
    return {
        "articles": (t.articles, ["ref_name"]),
        "isolates": (t.isolates, ["iso_name"]),
        "ref_isolate_pairs": (t.ref_isolate_pairs, ["ref_name", "control_iso_name", "iso_name"]),
        "rx_antibodies": (t.rx_antibodies, ["ref_name", "rx_name", "ab_name"]),
        "rx_potency": (d.potency, ["ref_name", "rx_name", "iso_name", "assay_name", "potency_type"]),
        "subject_plasma": (t.subject_plasma, ["ref_name", "rx_name"]),
        "subject_isolates": (
            t.subject_isolates,
            ["ref_name", "subject_name", "collection_date", "iso_source", "iso_culture"],
        ),
        "isolate_mutations": (d.mutations, ["iso_name", "gene", "position", "amino_acid"]),
    }


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key values that occur more than once."""
    return quality.check_keys(_key_tables(Derived(spark, root)))


def _foreign_refs(d: Derived) -> list:
    t = d.t
    subjects = clean.derive_subjects(d.plasma, d.samples)
    refs = []
    for name in ("ref_isolate_pairs", "rx_antibodies", "rx_potency", "subject_plasma",
                 "subject_infections", "subject_vaccines", "subject_isolates"):
        refs.append((name, t.get(name), ["ref_name"], t.articles, ["ref_name"]))
    refs += [
        ("rx_potency", d.potency, ["iso_name"], t.isolates, ["iso_name"]),
        ("ref_isolate_pairs", t.ref_isolate_pairs, ["control_iso_name"], t.isolates, ["iso_name"]),
        ("ref_isolate_pairs", t.ref_isolate_pairs, ["iso_name"], t.isolates, ["iso_name"]),
        ("isolate_mutations", t.isolate_mutations, ["iso_name"], t.isolates, ["iso_name"]),
        ("subject_isolates", t.subject_isolates, ["iso_name"], t.isolates, ["iso_name"]),
        ("isolates", t.isolates, ["var_name"], t.variants, ["var_name"]),
        ("subject_infections", d.infections, ["infected_var_name"], t.variants, ["var_name"]),
        ("rx_antibodies", t.rx_antibodies, ["ab_name"], t.antibodies, ["ab_name"]),
        ("rx_potency", d.potency, ["ref_name", "rx_name"], d.treatments, ["ref_name", "rx_name"]),
        ("subject_infections", t.subject_infections, ["ref_name", "subject_name"], subjects,
         ["ref_name", "subject_name"]),
        ("subject_vaccines", t.subject_vaccines, ["ref_name", "subject_name"], subjects,
         ["ref_name", "subject_name"]),
    ]
    return refs


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parent rows, skipping null parts."""
    return quality.check_foreign_keys(_foreign_refs(Derived(spark, root)))


def check_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Measurements that reached no linked or cohort result."""
    d = Derived(spark, root)
    return quality.check_coverage(
        susceptibility.uncovered_measurements(d.potency, d.all_results, d.unlinked)
    )


def warn_signature_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Signatures shared by isolates of several variant names."""
    d = Derived(spark, root)
    return quality.warn_signature_conflicts(d.pair_signatures, d.t.isolates)


def warn_unused_plasma(spark: SparkSession, root: str) -> DataFrame:
    """Per study, plasma samples used in no measurement."""
    d = Derived(spark, root)
    return quality.warn_unused_plasma(d.t.subject_plasma, d.potency)


def screened_tables(d: Derived) -> dict[str, DataFrame]:
    """The cleaned tables that have schema rules."""
    return {
        "rx_potency": d.potency, "isolate_mutations": d.mutations, "subject_infections": d.infections,
        "subject_vaccines": d.vaccinations, "subject_isolates": d.samples, "rx_fold": d.reported,
    }


def screen_study_tables(spark: SparkSession, root: str) -> DataFrame:
    """How many rows break each schema rule; fit rows and others are written apart.

    ``<new folder>/<table>/fit=true`` holds the rows that keep every rule, ``fit=false``
    the others with the rules that they break.
    """
    out, counts = new_output_dir(spark, "screened"), []
    for name, rows in screened_tables(Derived(spark, root)).items():
        screened = screening.screen(rows, screening.RULES[name])
        # partitionBy would sort all rows that a task reads, and a small file holds very many
        for fit in ("true", "false"):
            screened.where(f"fit = {fit}").drop("fit").write.parquet(f"{out}/{name}/fit={fit}")
        written = spark.read.schema("broken_rules array<string>, fit boolean").parquet(f"{out}/{name}")
        counts.append(screening.count_broken(written, name, screening.RULES[name]))
    return reduce(DataFrame.unionByName, counts)


def run_checks(d: Derived) -> DataFrame:
    """Every key, domain, row, timeline and coverage rule, all violations together."""
    return quality.union_all([
        quality.check_keys(_key_tables(d)),
        quality.check_foreign_keys(_foreign_refs(d)),
        quality.check_potency_values(d.potency),
        quality.check_limits_and_units(d.potency),
        quality.check_dose_order(d.vaccinations),
        quality.check_plasma_timeline(d.plasma, d.infections, d.vaccinations),
        quality.check_isolate_timeline(d.samples, d.infections),
        quality.check_events_followed(d.infections, d.vaccinations, d.plasma, d.samples),
        quality.check_rows(d.t.variants, d.susc_results),
        quality.check_domains(d.potency, d.mutations, d.plasma, d.infections, d.vaccinations, d.samples),
        quality.check_isolates_declared(d.potency, d.t.ref_isolate_pairs),
        quality.check_potency_types(d.potency, d.t.rx_antibodies, d.t.subject_plasma),
        quality.check_coverage(susceptibility.uncovered_measurements(d.potency, d.all_results, d.unlinked)),
        quality.warn_signature_conflicts(d.pair_signatures, d.t.isolates),
        quality.warn_unused_plasma(d.t.subject_plasma, d.potency),
        screening.screening_violations({k: v for k, v in screened_tables(d).items() if k != "rx_potency"}, ("filled", "row")),
    ])


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key, domain, row, timeline and coverage rule, all violations together."""
    return run_checks(Derived(spark, root))


# -- experiment counts ----------------------------------------------------------------

def experiments_by_study(spark: SparkSession, root: str) -> DataFrame:
    """Per study: results, samples and experiments, fan-out counted once."""
    return summary.experiments_by_study(Derived(spark, root).active_linked)


def experiments_by_treatment_type(spark: SparkSession, root: str) -> DataFrame:
    """Per treatment type and in total: studies and experiments."""
    return summary.experiments_by_treatment_type(Derived(spark, root).active_linked)


def experiments_by_antibody(spark: SparkSession, root: str) -> DataFrame:
    """Per member antibody: studies and experiments of antibody results."""
    d = Derived(spark, root)
    return summary.experiments_by_antibody(d.active_linked, d.t.rx_antibodies)


def experiments_by_variant(spark: SparkSession, root: str) -> DataFrame:
    """Per target variant: studies and experiments."""
    d = Derived(spark, root)
    return summary.experiments_by_variant(d.active_linked, d.t.isolates)


def unique_weight_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per study: sample counts over distinct (treatment, count) pairs."""
    return summary.unique_weight_sum(Derived(spark, root).potency)


# -- views ------------------------------------------------------------------------------

def merged_spike_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of adjacent spike deletions merged into one range per isolate."""
    return views.merged_spike_deletions(Derived(spark, root).mutations)


def combo_spike_isolates(spark: SparkSession, root: str) -> DataFrame:
    """Isolates with several spike mutations, with their pattern and count."""
    return views.combo_spike_isolates(Derived(spark, root).mutations)


def single_spike_isolates(spark: SparkSession, root: str) -> DataFrame:
    """Isolates with exactly one spike mutation, 614G and 683G excluded."""
    return views.single_spike_isolates(Derived(spark, root).mutations)


def variant_isolate_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Spike patterns of isolates that have a variant, 614G and 683G kept."""
    d = Derived(spark, root)
    return views.variant_isolate_patterns(d.t.isolates, d.mutations)


def isolate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Isolates classed wild type or not by their variant's flag."""
    d = Derived(spark, root)
    return views.isolate_classes(d.t.isolates, d.t.variants)


def wildtype_infected_plasma(spark: SparkSession, root: str) -> DataFrame:
    """Convalescent plasma whose infecting variant is unknown or wild type."""
    d = Derived(spark, root)
    return views.wildtype_infected_plasma(d.cp, d.t.variants)


def antibody_pair_view(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of distinct member antibodies within a cocktail."""
    d = Derived(spark, root)
    return views.antibody_pair_view(d.t.rx_antibodies, d.t.antibodies)


def susc_results_view(spark: SparkSession, root: str) -> DataFrame:
    """Linked results plus cohort results expanded to their target-side members."""
    d = Derived(spark, root)
    return views.susc_results_view(d.susc_results, d.unlinked)


def aggregated_vs_individual_results(spark: SparkSession, root: str) -> DataFrame:
    """Results flagged by whether their treatment and pair pool several samples."""
    d = Derived(spark, root)
    return views.flag_aggregated(views.susc_results_view(d.susc_results, d.unlinked))


def susc_results_50_wt(spark: SparkSession, root: str) -> DataFrame:
    """50% potency results against wild-type controls with treatment kind attributes."""
    d = Derived(spark, root)
    view = views.susc_results_view(d.susc_results, d.unlinked)
    classes = views.isolate_classes(d.t.isolates, d.t.variants)
    return views.results_50_wt(view, classes, d.treatment_kinds)


def analyst_views(d: Derived) -> dict[str, DataFrame]:
    """Every view of this section and of the lineage section by name, over one derived database."""
    residues = _landed(d.spark, d.root, "reference_residues")
    results = views.susc_results_view(d.susc_results, d.unlinked)
    return {
        "merged_spike_deletions": views.merged_spike_deletions(d.mutations),
        "combo_spike_isolates": views.combo_spike_isolates(d.mutations),
        "single_spike_isolates": views.single_spike_isolates(d.mutations),
        "variant_isolate_patterns": views.variant_isolate_patterns(d.t.isolates, d.mutations),
        "isolate_classes": views.isolate_classes(d.t.isolates, d.t.variants),
        "wildtype_infected_plasma": views.wildtype_infected_plasma(d.cp, d.t.variants),
        "antibody_pair_view": views.antibody_pair_view(d.t.rx_antibodies, d.t.antibodies),
        "susc_results_view": results,
        "aggregated_vs_individual_results": views.flag_aggregated(results),
        "susc_results_50_wt": views.results_50_wt(results, views.isolate_classes(d.t.isolates, d.t.variants), d.treatment_kinds),
        "mutations_with_domain": views.mutations_with_domain(d.mutations, residues),
        "plasma_infecting_variants": views.plasma_infecting_variants(d.cp, d.vp, d.t.variants),
        "variant_family_results": views.variant_family_results(d.active_linked, d.t.isolates, d.t.variants, FAMILY, SUBLINEAGE),
    }


# -- summary lattice and facets ----------------------------------------------------

def summary_lattice(spark: SparkSession, root: str) -> DataFrame:
    """All 70 grouping sets of the results with study, subject, sample and experiment counts."""
    return Derived(spark, root).lattice


def lattice_by_potency(spark: SparkSession, root: str) -> DataFrame:
    """Result counts by potency type and unit, with vaccine dosage and timing, for fourteen grouping sets."""
    return Derived(spark, root).potency_lattice.select(*potency_sets.GROUP, "num_studies", "num_samples", "num_experiments")


#: The columns that tell the groups of each dimension of the summary lattice apart.
GROUP_COLUMNS = {
    "rx_type": ["rx_type"], "antibody": ["antibody_names"], "antibody:any": ["antibody_names"], "antibody:indiv": ["antibody_names"], "vaccine": ["vaccine_name"],
    "infected_variant": ["infected_var_name"], "variant": ["var_name"], "isolate_agg": ["iso_aggkey"], "isolate": ["control_iso_name", "iso_name"], "position": ["position"],
}


def summary_grouping_set(
    spark: SparkSession, root: str, article: bool = False, treatment: str | None = "antibody:indiv", virus: str | None = "variant"
) -> DataFrame:
    """One grouping set of the summary lattice alone, with the columns of its dimensions."""
    columns = [*(["ref_name"] if article else []), *GROUP_COLUMNS.get(treatment, []), *GROUP_COLUMNS.get(virus, [])]
    found = Derived(spark, root).for_counts.grouping_set(article, treatment, virus)
    return found.select("aggregate_by", *columns, "num_studies", "num_samples", "num_experiments")


def isolate_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """The spike-signature slice of the lattice: one row per signature with display, variant, type.

    Every signature of a measured pair is a group of that slice, so the slice is
    read straight from the signature dimension without building the lattice.
    """
    d = Derived(spark, root)
    return d.signature_dim.select(
        F.lit("S").alias("gene"), "iso_aggkey", "iso_agg_display", "var_name", "iso_type"
    )


def facet_filters(spark: SparkSession, root: str) -> DataFrame:
    """Observed filter combinations of the 32 filter shapes."""
    return Derived(spark, root).facet_filters


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of nine facets per restriction; the filter combinations name their three restrictions."""
    return Derived(spark, root).facet_counts


def facet_document_export(spark: SparkSession, root: str) -> DataFrame:
    """Facet lists and documents written under one new shared folder; returns the documents.

    ``<folder>/lists`` holds (facet, qkey, fragment, list) once per distinct
    list, ``<folder>/documents`` holds (path, params, document) per
    combination, each document naming its nine lists by fragment path.
    """
    from ..session import new_output_dir

    d = Derived(spark, root)
    lists = facets.facet_lists(d.facet_counts)
    out = new_output_dir(spark, "facet_documents")
    facets.facet_fragments(lists).write.mode("errorifexists").parquet(f"{out}/lists")
    facets.facet_documents(d.facet_filters).write.mode("errorifexists").parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


# -- sources, builds and releases -------------------------------------------------------

def snapshot_export(spark: SparkSession, root: str, redacted=("genbank_accn", "sra_accn")) -> DataFrame:
    """Isolates as landed, one row per iso_name, accession columns redacted; written and read back."""
    snap = export.snapshot(Derived(spark, root).t.isolates, ["iso_name"], redacted)
    return _write_and_read(spark, snap, "isolates_snapshot")


def last_update_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The newest modification time among the study table files."""
    return export.last_update(spark, [table_path(root, n) for n in STUDY_TABLES])


def read_study_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows rejected by the declared types, per study table."""
    return export.read_counts(spark, root)


def normalize_study_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned copies of all study tables plus derived treatments and subjects (manifest)."""
    return build.normalize(spark, root).manifest()


def build_derived_database(spark: SparkSession, root: str) -> DataFrame:
    """The whole derived database and its check results, stage by stage (manifest)."""
    b, _ = build.derive_database(spark, root)
    return b.manifest()


def rebuild_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A build stopped after five stages and resumed; the manifest marks read-back stages."""
    return build.resume_after_stop(spark, root, stop_after=5)


def release_export(spark: SparkSession, root: str) -> DataFrame:
    """Full edition with all views, slim, resistance-only and variants editions, accession columns redacted (manifest)."""
    return build.release(spark, root)


def slim_extract(spark: SparkSession, root: str) -> DataFrame:
    """The slim edition: referenced articles and antibodies, spike mutations only (manifest)."""
    d = Derived(spark, root)
    tables = {name: d.t.get(name) for name in STUDY_TABLES}
    tables["isolate_mutations"] = d.mutations
    tables["invivo_selection_results"] = d.emergent
    slim = export.slim_tables(tables, d.susc_results, d.t.rx_antibodies, d.emergent)
    return export.write_tables(spark, slim, "slim")


def resistance_extract(spark: SparkSession, root: str) -> DataFrame:
    """The resistance-only edition: calls, evidence, residues, antibodies, compounds and cited articles (manifest)."""
    d = Derived(spark, root)
    ev = spike_evidence(d)
    tabs = export.resistance_tables(d.t.articles, d.t.antibodies, d.spike_calls, ev["attributes"], ev["articles"], d.t.reference_residues, d.t.drug_treatments)
    return export.write_tables(spark, tabs, "resistance")


def resolve_lineages(spark: SparkSession, root: str) -> DataFrame:
    """Each variant's lineage with added and removed mutations, or unresolved."""
    variants = Derived(spark, root).t.variants
    return lineages.resolve_lineages(variants, lineages.synonyms(variants, _landed(spark, root, "lineages")))


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _consensus(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return Derived(spark, root).consensus


def expand_lineage_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Single mutations of each lineage of the feed, in canonical genes."""
    return lineages.expand_lineage_mutations(_landed(spark, root, "lineages"))


def build_variant_consensus(spark: SparkSession, root: str) -> DataFrame:
    """Consensus mutations of each variant, and whether it has one; a variant without any has a single row."""
    consensus, available = _consensus(spark, root)
    return available.join(consensus, "var_name", "left")


def variant_consensus_flags(spark: SparkSession, root: str) -> DataFrame:
    """Called mutations found in the consensus of a variant or in the binding pocket of a drug."""
    return Derived(spark, root).consensus_flags


def variants_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The variants edition: consensus mutations and reference residues."""
    mutation = ["gene", "position", "amino_acid"]
    return {
        "variant_consensus": _consensus(spark, root)[0].select("var_name", *mutation),
        "ref_amino_acid": _landed(spark, root, "reference_residues").select(*mutation),
    }


def variants_extract(spark: SparkSession, root: str) -> DataFrame:
    """Variants edition of the release: consensus mutations and reference residues, written on their own."""
    tables = variants_tables(spark, root)
    mutation = ["gene", "position", "amino_acid"]
    consensus = tables["variant_consensus"].selectExpr("'variant_consensus' AS table_name", "var_name", *mutation)
    residues = tables["ref_amino_acid"].selectExpr("'ref_amino_acid' AS table_name", "CAST(NULL AS string) AS var_name", *mutation)
    return _write_and_read(spark, consensus.unionByName(residues), "variants_edition")


def check_variants(spark: SparkSession, root: str) -> DataFrame:
    """Variants that are measured but must not be, or that lack their consensus."""
    t = Derived(spark, root).t
    return quality.check_variants(t.isolates, t.variants, t.rx_potency, _landed(spark, root, "rx_fold"), _consensus(spark, root)[0])


def clean_reported_folds(spark: SparkSession, root: str) -> DataFrame:
    """Fold changes reported by authors, cleaned and written to a new location."""
    return _write_and_read(spark, clean.clean_reported_folds(_landed(spark, root, "rx_fold")), "reported_folds")


def mutations_with_domain(spark: SparkSession, root: str) -> DataFrame:
    """Each isolate's mutations with reference residue, readable name and spike domain."""
    return views.mutations_with_domain(Derived(spark, root).mutations, _landed(spark, root, "reference_residues"))


def plasma_infecting_variants(spark: SparkSession, root: str) -> DataFrame:
    """The variant behind each plasma sample."""
    d = Derived(spark, root)
    return views.plasma_infecting_variants(d.cp, d.vp, d.t.variants)


def variant_family_results(spark: SparkSession, root: str, family: str = FAMILY, sublineage: str = SUBLINEAGE) -> DataFrame:
    """Half-maximal results measured against a control of one variant family."""
    d = Derived(spark, root)
    return views.variant_family_results(d.active_linked, d.t.isolates, d.t.variants, family, sublineage)


def median_fitness(spark: SparkSession, root: str) -> DataFrame:
    """Median enzyme-kinetics fold per _3CLpro mutation (FITNESS evidence)."""
    return Derived(spark, root).fitness
