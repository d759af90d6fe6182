"""Resistance evidence and calls, driven by a per-gene profile.

Evidence is a long table ``(gene, position, amino_acid, col_name, col_value)``:
numeric inside the plan, text only on output.  Each kind of evidence is one
grouped aggregation over already-derived tables, so the whole layer is a few
shuffles on the mutation key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import exact_median_1dp
from .signatures import MUT, distinct_mutations

EVIDENCE_COLUMNS = ["gene", "position", "amino_acid", "col_name", "col_value"]


@dataclass(frozen=True)
class ResistanceProfile:
    """Which agents and thresholds call resistance for one gene."""

    gene: str
    panel_abbreviations: tuple[str, ...] = ()
    panel_names: tuple[str, ...] = ()
    fold_threshold: float = 5.0
    invitro_min: int | None = None
    invitro_inclusive: bool = False
    invivo_min: int | None = None
    invivo_needs_treatment: bool = False
    prevalence_study: str | None = None
    agent_type: str = "antibody"
    extra: dict = field(default_factory=dict)


# Panel of approved monoclonal antibodies: abbreviations, then full names.
SPIKE_PROFILE = ResistanceProfile(
    gene="S",
    panel_abbreviations=(
        "BAM", "ETE", "CAS", "IMD", "CIL", "TIX", "SOT", "BEB", "REG", "AMU", "ROM", "ADI",
    ),
    panel_names=("C135", "C144"),
    fold_threshold=5.0,
    prevalence_study="Martin21",
    agent_type="antibody",
)
# Main-protease inhibitors and polymerase inhibitors.
PROTEASE_PROFILE = ResistanceProfile(
    gene="_3CLpro", panel_abbreviations=("NTV", "ENS"), fold_threshold=2.5,
    invitro_min=1, invitro_inclusive=False, invivo_min=1, invivo_needs_treatment=True,
    prevalence_study="MproPrevalence", agent_type="compound",
)
POLYMERASE_PROFILE = ResistanceProfile(
    gene="RdRP", panel_abbreviations=("RDV", "MOL"), fold_threshold=2.5,
    invitro_min=1, invitro_inclusive=True, invivo_min=1, invivo_needs_treatment=True,
    prevalence_study="Martin21", agent_type="compound",
)

DRUG_PROFILES = (PROTEASE_PROFILE, POLYMERASE_PROFILE)


def antibody_panel(antibodies: DataFrame, profile: ResistanceProfile = SPIKE_PROFILE) -> DataFrame:
    """(ab_name, label) of panel antibodies; the label is the abbreviation, else the name."""
    cond = F.col("abbreviation_name").isin(*profile.panel_abbreviations) | F.col("ab_name").isin(
        *profile.panel_names
    )
    return antibodies.where(cond).select(
        "ab_name", F.coalesce("abbreviation_name", "ab_name").alias("label")
    )


def single_agent_results(
    results: DataFrame,
    members: DataFrame,
    panel: DataFrame,
    signatures: DataFrame,
    gene: str,
    rx_type: str | None = "antibody",
) -> DataFrame:
    """Results of one-member panel treatments whose target has one countable mutation in ``gene``."""
    r = results if rx_type is None else results.where(F.col("rx_type") == F.lit(rx_type))
    single = members.where(F.col("num_members") == 1).select("ref_name", "rx_name", "ab_name")
    # The panel is a handful of catalog rows.
    r = r.join(single, ["ref_name", "rx_name"]).join(F.broadcast(panel), "ab_name")
    one_mut = signatures.where((F.col("gene") == F.lit(gene)) & (F.col("num_mutations") == 1)).select(
        "iso_name"
    )
    return r.join(one_mut, "iso_name", "left_semi")


def median_fold(
    single_results: DataFrame, mutations: DataFrame, gene: str, prefix: str = "FOLD:"
) -> DataFrame:
    """Median fold per raw mutation of the target and panel agent, as evidence rows."""
    target_muts = distinct_mutations(mutations).where(F.col("gene") == F.lit(gene))
    joined = single_results.select("iso_name", "label", "fold").join(target_muts, "iso_name")
    med = joined.groupBy(*MUT, "label").agg(exact_median_1dp("fold").alias("median"))
    return med.where(F.col("median").isNotNull()).select(
        *MUT,
        F.concat(F.lit(prefix), F.col("label")).alias("col_name"),
        F.col("median").cast("string").alias("col_value"),
    )


def fold_articles(single_results: DataFrame, mutations: DataFrame, gene: str) -> DataFrame:
    target_muts = distinct_mutations(mutations).where(F.col("gene") == F.lit(gene))
    return single_results.where(F.col("fold").isNotNull()).select("iso_name", "ref_name").distinct().join(
        target_muts, "iso_name"
    ).select(*MUT, "ref_name", F.lit("FOLD").alias("col_type")).distinct()


def invivo_counts(emergent: DataFrame, gene: str) -> DataFrame:
    """Summed in-vivo emergence counts per mutation (stop codons skipped)."""
    e = emergent.where((F.col("gene") == F.lit(gene)) & (F.col("amino_acid") != F.lit("stop")))
    return e.groupBy(*MUT).agg(F.sum("count").alias("n")).select(
        *MUT, F.lit("INVIVO").alias("col_name"), F.col("n").cast("bigint").cast("string").alias("col_value")
    )


def invivo_articles(emergent: DataFrame, gene: str) -> DataFrame:
    e = emergent.where((F.col("gene") == F.lit(gene)) & (F.col("amino_acid") != F.lit("stop")))
    return e.select(*MUT, "ref_name", F.lit("INVIVO").alias("col_type")).distinct()


def invitro_counts(selection: DataFrame, genes: Sequence[str]) -> DataFrame:
    """Number of in-vitro selection rows per mutation of some genes (stop codons skipped)."""
    s = selection.where(F.col("gene").isin(*genes) & (F.col("amino_acid") != F.lit("stop")))
    return s.groupBy(*MUT).agg(F.count(F.lit(1)).alias("n")).select(
        *MUT, F.lit("INVITRO").alias("col_name"), F.col("n").cast("string").alias("col_value")
    )


def max_escape(dms: DataFrame, members: DataFrame, panel: DataFrame, gene: str = "S",
               min_score: float = 0.1) -> DataFrame:
    """Largest escape score of at least ``min_score`` per mutation and single panel antibody."""
    single = members.where(F.col("num_members") == 1).select("ref_name", "rx_name", "ab_name")
    d = dms.where((F.col("gene") == F.lit(gene)) & (F.col("escape_score") >= F.lit(min_score)))
    d = d.join(single, ["ref_name", "rx_name"]).join(F.broadcast(panel), "ab_name")
    return d.groupBy(*MUT, "label").agg(F.max("escape_score").alias("m")).select(
        *MUT,
        F.concat(F.lit("DMS:"), F.col("label")).alias("col_name"),
        F.col("m").cast("decimal(10,3)").cast("string").alias("col_value"),
    )


def call_resistance(evidence: DataFrame, ignored: DataFrame, profile: ResistanceProfile) -> DataFrame:
    """Apply the profile's thresholds to evidence rows; ignored mutations are removed."""
    name, value = F.col("col_name"), F.col("col_value")
    num = value.try_cast("decimal(20,7)")
    cond = name.startswith("FOLD:") & (num >= F.lit(profile.fold_threshold))
    if profile.gene == "S":
        cond = cond | name.startswith("DMS:")
    if profile.invitro_min is not None:
        cmpv = (num >= profile.invitro_min) if profile.invitro_inclusive else (num > profile.invitro_min)
        cond = cond | ((name == F.lit("INVITRO")) & cmpv)
    if profile.invivo_min is not None:
        cond = cond | ((name == F.lit("INVIVO")) & (num > profile.invivo_min))
    calls = evidence.where((F.col("gene") == F.lit(profile.gene)) & F.coalesce(cond, F.lit(False)))
    return calls.select(*MUT).distinct().join(F.broadcast(ignored), MUT, "left_anti")


def pocket_flags(calls: DataFrame, pockets: DataFrame, profile: ResistanceProfile = PROTEASE_PROFILE) -> DataFrame:
    """POCKET:<drug> = 1 where a called position of the gene is in a panel drug's binding pocket."""
    near = pockets.where((F.col("gene") == profile.gene) & F.col("abbreviation_name").isin(*profile.panel_abbreviations))
    return calls.join(near.select("gene", "position", "drug_name"), ["gene", "position"]).select(
        *MUT, F.concat(F.lit("POCKET:"), F.col("drug_name")).alias("col_name"), F.lit("1").alias("col_value")
    ).distinct()


def publish(evidence: DataFrame, calls: DataFrame) -> DataFrame:
    """Restrict evidence (attributes or articles) to called mutations."""
    return evidence.join(calls.select(*MUT), MUT, "left_semi")


def median_fitness(kinetics: DataFrame, signatures: DataFrame, mutations: DataFrame, gene: str = "_3CLpro") -> DataFrame:
    """``FITNESS``: median fold of enzyme-kinetics results per mutation, any agent.

    Only targets with one countable mutation in ``gene`` count, and each raw
    mutation of such a target in ``gene`` gets the median.
    """
    one_mut = signatures.where((F.col("gene") == F.lit(gene)) & (F.col("num_mutations") == 1)).select("iso_name")
    target_muts = distinct_mutations(mutations).where(F.col("gene") == F.lit(gene))
    med = kinetics.join(one_mut, "iso_name", "left_semi").select("iso_name", "fold").join(target_muts, "iso_name").groupBy(*MUT).agg(
        exact_median_1dp("fold").alias("median")
    )
    return med.where(F.col("median").isNotNull()).select(
        *MUT, F.lit("FITNESS").alias("col_name"), F.col("median").cast("string").alias("col_value")
    )
