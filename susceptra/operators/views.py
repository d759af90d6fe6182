"""Analyst views: isolate mutation patterns, isolate classes and result slices.

Views are lazy DataFrames; each is a projection, a per-isolate aggregation or a
join on full keys over the derived tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aggregates import exact_median_1dp, weighted_geomean
from .signatures import INCREMENT, distinct_mutations, merged_deletions

# Spike mutations that most isolates carry and the pattern views leave out.
COMMON_SPIKE_MUTATIONS = ((614, "G"), (683, "G"))
SPIKE_DOMAINS = (("NTD", 1, 305), ("RBD", 306, 534), ("CTD", 535, 686), ("S2", 687, 1273))


def mutations_with_domain(mutations: DataFrame, residues: DataFrame) -> DataFrame:
    """Each isolate's distinct mutations with the reference residue, a readable name and the spike domain."""
    domain = F.lit("")
    for name, first, last in SPIKE_DOMAINS:
        domain = F.when((F.col("gene") == "S") & F.col("position").between(first, last), name).otherwise(domain)
    ref = residues.select("gene", "position", F.col("amino_acid").alias("ref"))
    return mutations.select("iso_name", "gene", "position", "amino_acid").distinct().join(ref, ["gene", "position"]).select(
        "iso_name", "gene", "position", "amino_acid", "ref",
        F.when(F.col("amino_acid") == "del", "∆").otherwise(F.col("amino_acid")).alias("display_amino_acid"),
        F.concat("ref", F.col("position").cast("string"), "amino_acid").alias("single_mut_name"),
        domain.alias("domain"),
    )


def plasma_details(cp: DataFrame, vp: DataFrame, variants: DataFrame) -> DataFrame:
    """Per plasma treatment its type, infecting variant with wild-type flag, vaccine, dosage and timing.

    Timing is months since the infection of convalescent and since the latest dose of vaccinated donors.
    """
    key = ["ref_name", "rx_name"]
    conv = cp.select(*key, F.lit("conv-plasma").alias("rx_type"), "infected_var_name", "timing")
    vacc = vp.select(*key, F.lit("vacc-plasma").alias("rx_type"), "infected_var_name", "vaccine_name", "dosage", "timing")
    wild = variants.select(F.col("var_name").alias("infected_var_name"), F.col("as_wildtype").alias("infected_as_wildtype"))
    both = conv.unionByName(vacc, allowMissingColumns=True).groupBy(*key, "rx_type").agg(
        F.min("infected_var_name").alias("infected_var_name"), *(F.max(c).alias(c) for c in ("vaccine_name", "dosage", "timing"))
    ).join(wild, "infected_var_name", "left")
    return both.select(*key, "rx_type", "infected_var_name", "infected_as_wildtype", "vaccine_name", "dosage", "timing")


def plasma_infecting_variants(cp: DataFrame, vp: DataFrame, variants: DataFrame) -> DataFrame:
    """Convalescent and vaccinee plasma with the infecting variant and whether it counts as wild type."""
    return plasma_details(cp, vp, variants).select("ref_name", "rx_name", "rx_type", "infected_var_name", "infected_as_wildtype")


TREATMENT_DETAILS = ["antibody_names", "infected_var_name", "infected_as_wildtype", "vaccine_name", "dosage", "timing"]


def treatment_details(cocktails: DataFrame, plasma: DataFrame) -> DataFrame:
    """One row per antibody or plasma treatment: ref_name, rx_name, rx_type and TREATMENT_DETAILS."""
    antibody = cocktails.select("ref_name", "rx_name", F.lit("antibody").alias("rx_type"), "antibody_names")
    return antibody.unionByName(plasma, allowMissingColumns=True).select("ref_name", "rx_name", "rx_type", *TREATMENT_DETAILS)


def with_treatment_details(results: DataFrame, cocktails: DataFrame, plasma: DataFrame, classes: DataFrame) -> DataFrame:
    """results with what was tested and the variants of both isolates, row for row; unknown details are null.

    Antibody and plasma treatments are one table of details, so results are joined once whatever their type.
    """
    details = treatment_details(cocktails, plasma)
    control = classes.select(F.col("iso_name").alias("control_iso_name"), F.col("var_name").alias("control_var_name"), F.col("is_wildtype").alias("control_is_wildtype"))
    found = results.join(details, ["ref_name", "rx_name", "rx_type"], "left").join(control, "control_iso_name", "left")
    found = found.join(classes.select("iso_name", "var_name"), "iso_name", "left")
    return found.select(*results.columns, *TREATMENT_DETAILS, "control_var_name", "control_is_wildtype", "var_name")


def variant_susceptibility(detailed: DataFrame) -> DataFrame:
    """Per treatment and target variant: studies, results and median fold against wild type, at half-maximal potency."""
    treatment = (
        F.when(F.col("rx_type") == "antibody", F.col("antibody_names")).when(F.col("rx_type") == "conv-plasma", F.col("infected_var_name"))
        .when(F.col("rx_type") == "vacc-plasma", F.col("vaccine_name"))
    )
    rows = detailed.where(F.col("potency_type").isin("IC50", "NT50") & F.col("control_is_wildtype")).withColumn("treatment", treatment)
    return rows.where("treatment <> '' and var_name <> ''").groupBy("rx_type", "treatment", "var_name").agg(
        F.count_distinct("ref_name").alias("num_studies"), F.count("*").alias("num_results"), exact_median_1dp("fold").alias("median_fold"),
    )


def neutralizing_titers(potency: DataFrame, plasma: DataFrame, isolates: DataFrame) -> DataFrame:
    """Geometric mean NT50 per variant, by the donors' infection, vaccine, dosage and months since."""
    rows = potency.where("potency_type = 'NT50' and potency > 0").join(plasma, ["ref_name", "rx_name"])
    rows = rows.join(isolates.where("var_name <> ''").select("iso_name", "var_name"), "iso_name")
    return rows.groupBy("rx_type", "infected_var_name", "vaccine_name", "dosage", "timing", "var_name").agg(
        F.count_distinct("ref_name").alias("num_studies"), F.count("*").alias("num_titers"), F.sum("cumulative_count").cast("bigint").alias("num_samples"),
        F.count_if(F.col("potency") <= F.col("potency_lower_limit")).alias("num_at_limit"), weighted_geomean("potency", "cumulative_count").alias("geomean_titer"),
    )


def variant_family_results(
    results: DataFrame, isolates: DataFrame, variants: DataFrame, family: str, sublineage: str
) -> DataFrame:
    """Half-maximal results whose control's variant is of a family, marking controls of one sublineage."""
    known = isolates.join(variants.select("var_name"), "var_name", "left_semi").where(
        F.lower("var_name").startswith(family.lower())
    )
    control = known.select(F.col("iso_name").alias("control_iso_name"), F.col("var_name").alias("control_var_name"))
    return results.where(F.col("potency_type").isin("IC50", "NT50")).join(control, "control_iso_name").select(
        "ref_name", "rx_name", "rx_type", "control_iso_name", "iso_name", "potency_type", "control_assay_name",
        "assay_name", "fold_cmp", "fold", "control_var_name", (F.col("control_var_name") == sublineage).alias("in_sublineage"),
    )


def _spike_items(mutations: DataFrame, exclude: tuple = ()) -> DataFrame:
    """Spike substitutions and merged deletion runs of each isolate, with a label."""
    muts = distinct_mutations(mutations).where(F.col("gene") == "S")
    for pos, aa in exclude:
        muts = muts.where(~((F.col("position") == pos) & (F.col("amino_acid") == aa)))
    position = F.col("position").cast("string")
    last = F.when(F.col("position_end") > F.col("position"), F.concat(F.lit("-"), F.col("position_end").cast("string"))).otherwise(F.lit(""))
    label = F.when(F.col("amino_acid") == "del", F.concat(position, last, F.lit(INCREMENT))).otherwise(F.concat(position, "amino_acid"))
    return merged_deletions(muts).withColumn("label", label)


def merged_spike_deletions(mutations: DataFrame) -> DataFrame:
    """One row per run of consecutive spike deletions of an isolate."""
    return _spike_items(mutations).where("amino_acid = 'del'").select(
        "iso_name", "position", "position_end",
        (F.col("position_end") - F.col("position")).cast("int").alias("pos_range_length"),
        "label",
    )


def _patterns(items: DataFrame) -> DataFrame:
    return items.groupBy("iso_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("position", "label"))), lambda s: s["label"]), "+"
        ).alias("pattern"),
        F.count(F.lit(1)).cast("int").alias("num_mutations"),
        F.min("position").alias("position"),
        F.min("label").alias("label"),
    )


def combo_spike_isolates(mutations: DataFrame) -> DataFrame:
    return _patterns(_spike_items(mutations, COMMON_SPIKE_MUTATIONS)).where(F.col("num_mutations") >= 2).select(
        "iso_name", "pattern", "num_mutations"
    )


def single_spike_isolates(mutations: DataFrame) -> DataFrame:
    return _patterns(_spike_items(mutations, COMMON_SPIKE_MUTATIONS)).where(F.col("num_mutations") == 1).select(
        "iso_name", "position", "label"
    )


def variant_isolate_patterns(isolates: DataFrame, mutations: DataFrame) -> DataFrame:
    p = _patterns(_spike_items(mutations))
    iso = isolates.where(F.col("var_name").isNotNull()).select("iso_name", "var_name")
    return iso.join(p, "iso_name").select("iso_name", "var_name", "pattern")


def isolate_classes(isolates: DataFrame, variants: DataFrame) -> DataFrame:
    """is_wildtype by the variant's flag; no variant means not wild type."""
    # variants is a fixed reference table.
    v = F.broadcast(variants.select("var_name", "as_wildtype", F.lit(True).alias("_known")))
    j = isolates.select("iso_name", "var_name").join(v, "var_name", "left")
    is_wt = F.when(F.col("var_name").isNull(), F.lit(False)).when(
        F.col("_known").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.col("as_wildtype"))
    return j.select("iso_name", "var_name", is_wt.alias("is_wildtype"))


def wildtype_infected_plasma(cp: DataFrame, variants: DataFrame) -> DataFrame:
    wt = F.broadcast(variants.where(F.col("as_wildtype") == F.lit(True)).select("var_name", F.lit(True).alias("_wt")))
    j = cp.join(wt, cp.infected_var_name == wt.var_name, "left")
    return j.where(F.col("infected_var_name").isNull() | F.col("_wt").isNotNull()).select(
        "ref_name", "rx_name", "infected_var_name"
    )


def antibody_pair_view(rx_antibodies: DataFrame, antibodies: DataFrame) -> DataFrame:
    """Unordered pairs of distinct member antibodies of each treatment.

    A treatment's members are bounded by the antibody catalog, so the pairs per
    treatment are a handful.
    """
    members = rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct()
    attrs = F.broadcast(antibodies.select("ab_name", "availability", "institute"))
    m = members.join(attrs, "ab_name", "left")
    a = m.select("ref_name", "rx_name", F.col("ab_name").alias("ab_name_a"),
                 F.col("availability").alias("av_a"), F.col("institute").alias("in_a"))
    b = m.select("ref_name", "rx_name", F.col("ab_name").alias("ab_name_b"),
                 F.col("availability").alias("av_b"), F.col("institute").alias("in_b"))
    j = a.join(b, ["ref_name", "rx_name"]).where(F.col("ab_name_a") < F.col("ab_name_b"))
    return j.select(
        "ref_name", "rx_name", "ab_name_a", "ab_name_b",
        F.when(F.col("av_a") == F.col("av_b"), F.col("av_a")).alias("availability"),
        F.when(F.col("in_a") == F.col("in_b"), F.col("in_a")).alias("institute"),
    )


VIEW_COLUMNS = [
    "ref_name", "rx_name", "rx_group", "control_iso_name", "iso_name", "section", "fold_cmp", "fold",
    "potency_type", "control_potency", "potency", "potency_unit", "resistance_level", "ineffective",
    "control_cumulative_count", "cumulative_count", "control_assay_name", "assay_name", "date_added",
]


VIEW_PAIR = ["ref_name", "rx_name", "iso_name", "control_iso_name"]


def susc_results_view(results: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Linked rows plus cohort rows expanded to their target-side members.

    Rows are dealt out by treatment and pair, where repeats are found and
    :func:`flag_aggregated` looks, so they are shuffled once for both.
    """
    linked = results.where(F.col("rx_name").isNotNull()).select(*VIEW_COLUMNS)
    cohort = results.where(F.col("rx_name").isNull()).drop("rx_name", "potency", "cumulative_count")
    u = unlinked.select(
        "ref_name", "rx_group", "iso_name", "assay_name", "potency_type", "rx_name",
        F.col("potency").alias("potency"), F.col("cumulative_count").cast("bigint").alias("cumulative_count"),
    )
    expanded = cohort.join(u, ["ref_name", "rx_group", "iso_name", "assay_name", "potency_type"]).select(*VIEW_COLUMNS)
    return linked.unionByName(expanded).repartition(*VIEW_PAIR).distinct()


def flag_aggregated(view: DataFrame) -> DataFrame:
    """Adds ``aggregated``: some row of the same treatment and pair pools several samples."""
    pooled = F.bool_or(F.col("cumulative_count") > 1).over(Window.partitionBy(*VIEW_PAIR))
    return view.withColumn("aggregated", F.coalesce(pooled, F.lit(False)))


def results_50_wt(view: DataFrame, classes: DataFrame, kinds: DataFrame) -> DataFrame:
    """50% potency rows whose control isolate is wild type, with the kind and details of their treatment."""
    wt = classes.where(F.col("is_wildtype") == F.lit(True)).select(F.col("iso_name").alias("control_iso_name"))
    r = view.where(F.col("potency_type").isin("IC50", "NT50")).join(wt, "control_iso_name", "left_semi")
    return r.join(kinds, ["ref_name", "rx_name"], "left")
