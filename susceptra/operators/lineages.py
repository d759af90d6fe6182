"""Variant names resolved to lineages, and each variant's consensus mutations.

A variant is known by its name, its name after the first '/' (a label like
``Alpha/B.1.1.7``) or a synonym.  The first of these that reads as a lineage
name, optionally followed by ``/<mutations added>`` and `` w/o <mutations
removed>`` (``+``-joined spike mutations),
gives its lineage.  The consensus is the lineage's mutations plus the added
minus the removed, with one rule for ORF8 residue 84: a variant that mentions
that position drops ``84L``, one that does not gains ``84S``.

Everything is per variant or per lineage, which the catalog bounds.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from susceptra.operators.clean import canonical_gene_position

# Lineages that need no consensus feed (the root lineage).
ROOT_LINEAGES = ("A",)
MUT_STRUCT = "array<struct<gene:string,position:int,amino_acid:string>>"


def parse_mutation_list(text: Column) -> Column:
    """``E484K+H69del`` as an array of spike (gene, position, amino_acid); null text gives none."""
    def parse(m: Column) -> Column:
        position = F.regexp_extract(m, "[0-9]+", 0)
        return F.struct(
            F.lit("S").alias("gene"), position.cast("int").alias("position"),
            F.split_part(m, position, F.lit(-1)).alias("amino_acid"),
        )

    return F.coalesce(F.transform(F.split(text, r"\+"), parse), F.array().cast(MUT_STRUCT))


def _is_mutation_list(text: Column) -> Column:
    """Whether every part is a reference letter, a position and what stands there instead."""
    def sound(m: Column) -> Column:
        digits = F.regexp_extract(m, "[0-9]+", 0)
        instead = F.split_part(m, digits, F.lit(-1))
        return (
            (digits != F.lit("")) & F.split_part(m, digits, F.lit(1)).rlike("^[A-Z]$")
            & (instead.isin("ins", "del", "stop") | instead.rlike("^[A-Z]$"))
        )

    return text.isNull() | F.forall(F.split(text, r"\+"), sound)


def read_lineage(name: Column) -> Column:
    """(lineage, added, removed) of a name like ``B.1/E484K w/o H69del``, or null if it reads otherwise.

    The removed mutations are split off first, then the added ones; what is left
    must be capital letters and numbers between dots.
    """
    halves = F.split(name, " w/o ", 2)
    head = F.split(halves[0], "/", 2)
    added, removed = F.try_element_at(head, F.lit(2)), F.try_element_at(halves, F.lit(2))
    steps = F.split(head[0], r"\.")
    lineage = steps[0].rlike("^[A-Z]+$") & F.forall(F.slice(steps, 2, F.size(steps)), lambda s: s.rlike("^[0-9]+$"))
    return F.when(
        lineage & _is_mutation_list(added) & _is_mutation_list(removed),
        F.struct(head[0].alias("lineage"), added.alias("added"), removed.alias("removed")),
    )


def expand_lineage_mutations(lineages: DataFrame) -> DataFrame:
    """(lineage, gene, position, amino_acid) of a lineage feed: one row per deleted position, in canonical genes.

    Entries without a gene, a position or a residue give nothing, nor does a range
    that ends before it starts.
    """
    each = lineages.select("lineage", F.explode("mutations").alias("m")).select("lineage", "m.*")
    last = F.coalesce("codon_end", "codon_num")
    deleted = each.where("type = 'deletion'").where(last >= F.col("codon_num")).select(
        "lineage", "gene", F.explode(F.sequence("codon_num", last)).alias("position"), F.lit("del").alias("amino_acid")
    )
    others = each.where("type is null or type <> 'deletion'").where("alt_aa <> ''").select(
        "lineage", "gene", F.col("codon_num").alias("position"),
        F.when(F.col("alt_aa") == F.lit("*"), F.lit("stop")).otherwise(F.col("alt_aa")).alias("amino_acid"),
    )
    rows = deleted.unionByName(others).where("gene is not null and position is not null")
    gene, position = canonical_gene_position(F.col("gene"), F.col("position"))
    return rows.select("lineage", gene.alias("gene"), position.cast("int").alias("position"), "amino_acid").distinct()


def synonyms(variants: DataFrame, lineages: DataFrame) -> DataFrame:
    """(var_name, synonym, seq): the names that the feed lists under a variant's exact name, in its order."""
    listed = lineages.select(F.col("lineage").alias("var_name"), F.posexplode("synonyms").alias("seq", "synonym"))
    return variants.select("var_name").join(listed, "var_name")


def variant_consensus(variants: DataFrame, lineages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Consensus mutations of every variant by a lineage feed, and whether each variant has one."""
    return build_consensus(resolve_lineages(variants, synonyms(variants, lineages)), expand_lineage_mutations(lineages))


def resolve_lineages(variants: DataFrame, synonyms: DataFrame | None = None) -> DataFrame:
    """Per variant: the lineage, added and removed mutations, or ``resolved`` false.

    ``synonyms`` (var_name, synonym, seq) is optional; a variant's synonyms are
    tried in ``seq`` order after its own two names.
    """
    own = variants.select(
        "var_name",
        F.explode(F.array(
            F.struct(F.lit(0).alias("rank"), F.col("var_name").alias("name")),
            F.struct(F.lit(1).alias("rank"), F.element_at(F.split("var_name", "/", 2), -1).alias("name")),
        )).alias("c"),
    ).select("var_name", "c.rank", "c.name")
    candidates = own
    if synonyms is not None:
        candidates = candidates.unionByName(synonyms.select(
            "var_name", (F.col("seq") + 2).alias("rank"), F.col("synonym").alias("name")
        ))
    resolved = candidates.withColumn("read", read_lineage(F.col("name"))).where("read is not null").groupBy(
        "var_name"
    ).agg(F.min_by("read", "rank").alias("read"))
    return variants.select("var_name", "consensus_availability").join(resolved, "var_name", "left").select(
        "var_name",
        "read.lineage",
        parse_mutation_list(F.col("read.added")).alias("added"),
        parse_mutation_list(F.col("read.removed")).alias("removed"),
        F.col("read").isNotNull().alias("resolved"),
        "consensus_availability",
    )


def build_consensus(
    resolved: DataFrame, lineage_mutations: DataFrame, roots: Iterable[str] = ROOT_LINEAGES
) -> tuple[DataFrame, DataFrame]:
    """(consensus rows, availability) of every variant.

    ``lineage_mutations``: lineage, gene, position, amino_acid.  A resolved
    variant whose lineage has no mutations in the feed gets no consensus and
    is marked unavailable, except a root lineage variant, which gets ORF8 84S
    only.  Unresolved variants keep their own availability (false when unset).
    """
    roots = list(roots)
    mut = ["gene", "position", "amino_acid"]
    fed = lineage_mutations.select("lineage").distinct().withColumn("_fed", F.lit(True))
    r = resolved.where("resolved").join(fed, "lineage", "left")
    base = r.where("_fed").select("var_name", "lineage").join(lineage_mutations, "lineage").select("var_name", *mut)
    with_fed = r.where("_fed")
    added = with_fed.select("var_name", F.explode("added").alias("m")).select("var_name", "m.*")
    removed = with_fed.select("var_name", F.explode("removed").alias("m")).select("var_name", "m.*")
    muts = base.unionByName(added).distinct().join(removed, ["var_name", *mut], "left_anti")
    per_var = Window.partitionBy("var_name")
    at84 = (F.col("gene") == F.lit("ORF8")) & (F.col("position") == F.lit(84))
    muts = muts.withColumn("_has84", F.max(at84).over(per_var))
    kept = muts.where(~(F.col("_has84") & at84 & (F.col("amino_acid") == F.lit("L")))).drop("_has84")
    without84 = muts.groupBy("var_name").agg(F.max(at84).alias("_has84")).where(~F.col("_has84"))
    orf8 = F.lit("ORF8").alias("gene"), F.lit(84).alias("position"), F.lit("S").alias("amino_acid")
    gained = with_fed.select("var_name").join(without84, "var_name", "left_semi").unionByName(
        with_fed.join(muts.select("var_name").distinct(), "var_name", "left_anti").select("var_name")
    ).select("var_name", *orf8)
    root_rows = r.where(F.col("_fed").isNull() & F.col("var_name").isin(*roots)).select("var_name", *orf8)
    consensus = kept.unionByName(gained).unionByName(root_rows).distinct()
    availability = resolved.join(fed, "lineage", "left").select(
        "var_name",
        F.when(~F.col("resolved"), F.coalesce(F.col("consensus_availability"), F.lit(False)))
        .when(F.col("_fed").isNull() & ~F.col("var_name").isin(*roots), F.lit(False))
        .otherwise(F.lit(True)).alias("consensus_availability"),
    )
    return consensus, availability


def consensus_flags(calls: DataFrame, consensus: DataFrame, named: DataFrame) -> DataFrame:
    """``VARCONS`` = 1 for each called mutation in the consensus of a named variant; named: var_name."""
    mutation = ["gene", "position", "amino_acid"]
    known = consensus.join(named.select("var_name"), "var_name", "left_semi").select(*mutation).distinct()
    return calls.select(*mutation).distinct().join(known, mutation).select(*mutation, F.lit("VARCONS").alias("col_name"), F.lit("1").alias("col_value"))
