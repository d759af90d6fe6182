"""Conforming landed study tables: defaults for blanks, parsed flags, gene aliases.

Every function here is a projection (plus a distinct for the derived lists), so
it runs inside one whole-stage-codegen span right after the Parquet scan and
never shuffles.  Cleaning is idempotent: applying it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import default_blank, empty_to_null, is_blank

DEFAULT_POTENCY_TYPE = "NT50"
UNKNOWN_VARIANT = "Unknown variant"
PENDING_SOURCE = "Pending"

# ORF1a / ORF1ab polyprotein: (last position, protein, offset subtracted).
ORF1A_RANGES: tuple[tuple[int | None, str, int], ...] = (
    (180, "nsp1", 0),
    (818, "nsp2", 180),
    (2763, "PLpro", 818),
    (3263, "nsp4", 2763),
    (3569, "_3CLpro", 3263),
    (3859, "nsp6", 3569),
    (3942, "nsp7", 3859),
    (4140, "nsp8", 3942),
    (4253, "nsp9", 4140),
    (4392, "nsp10", 4253),
    (None, "RdRP", 4392),
)
# ORF1b: the first range shifts forward by 9 positions.
ORF1B_RANGES: tuple[tuple[int | None, str, int], ...] = (
    (923, "RdRP", -9),
    (1524, "nsp13", 923),
    (2051, "nsp14", 1524),
    (2397, "nsp15", 2051),
    (None, "nsp16", 2397),
)
# Gene name aliases, compared in lower case, and the canonical gene they name.
GENE_ALIASES: dict[str, str] = {
    "nsp3": "PLpro",
    "nsp5": "_3CLpro", "3clpro": "_3CLpro", "3cl": "_3CLpro", "mpro": "_3CLpro",
    "mainpro": "_3CLpro",
    "nsp11": "RdRP",
    "nsp12": "nsp12",
    "s": "S", "spike": "S", "ns2": "S", "orf2": "S", "gp02": "S",
    "ns3": "ORF3", "orf3": "ORF3", "gp03": "ORF3",
    "e": "E", "ns4": "E", "orf4": "E", "gp04": "E",
    "m": "M", "ns5": "M", "orf5": "M", "gp05": "M",
    "ns6": "ORF6", "orf6": "ORF6", "gp06": "ORF6",
    "ns7a": "ORF7a", "orf7a": "ORF7a", "gp07": "ORF7a",
    "ns7b": "ORF7b", "orf7b": "ORF7b", "gp08": "ORF7b",
    "ns8": "ORF8", "orf8": "ORF8", "gp09": "ORF8",
    "n": "N", "ns9": "N", "orf9": "N", "gp10": "N",
    "ns10": "ORF10", "orf10": "ORF10", "gp11": "ORF10",
}
POLYPROTEINS: dict[str, tuple[tuple[int | None, str, int], ...]] = {
    "orf1a": ORF1A_RANGES,
    "orf1ab": ORF1A_RANGES,
    "orf1b": ORF1B_RANGES,
}


def _range_case(pos: Column, ranges, pick_gene: bool) -> Column:
    expr = None
    for upper, gene, offset in ranges:
        value = F.lit(gene) if pick_gene else (pos - F.lit(offset))
        if upper is None:
            expr = value if expr is None else expr.otherwise(value)
        else:
            cond = pos <= F.lit(upper)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def canonical_gene_position(
    gene: Column,
    position: Column,
    aliases: dict[str, str] | None = None,
    polyproteins: dict[str, tuple] | None = None,
) -> tuple[Column, Column]:
    """Map a gene alias and polyprotein coordinate to (canonical gene, position).

    Written as one CASE expression over a fixed lookup, so it needs no join.
    Unknown names pass through; other ``nsp*`` names are lower-cased.
    """
    aliases = GENE_ALIASES if aliases is None else aliases
    polyproteins = POLYPROTEINS if polyproteins is None else polyproteins
    g = F.lower(gene)
    new_gene = None
    new_pos = None
    for name, ranges in polyproteins.items():
        cg = g == F.lit(name)
        gexpr = _range_case(position, ranges, True)
        pexpr = _range_case(position, ranges, False)
        new_gene = F.when(cg, gexpr) if new_gene is None else new_gene.when(cg, gexpr)
        new_pos = F.when(cg, pexpr) if new_pos is None else new_pos.when(cg, pexpr)
    alias_map = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    looked_up = F.try_element_at(alias_map, g)
    new_gene = (
        new_gene.when(looked_up.isNotNull(), looked_up)
        .when(g.startswith("nsp"), g)
        .otherwise(gene)
    )
    new_pos = new_pos.otherwise(position)
    return new_gene, new_pos


def recode_residue(aa: Column) -> Column:
    """'-' is a deletion, anything with '_' an insertion, '*' a stop."""
    return (
        F.when(aa == F.lit("-"), F.lit("del"))
        .when(aa.contains("_"), F.lit("ins"))
        .when(aa == F.lit("*"), F.lit("stop"))
        .otherwise(aa)
    )


def canonical_mutations(rows: DataFrame, aliases=None, polyproteins=None) -> DataFrame:
    """rows with canonical genes, shifted positions and recoded residues; incomplete mutations stay as typed."""
    gene, pos, aa = F.col("gene"), F.col("position"), F.col("amino_acid")
    complete = gene.isNotNull() & pos.isNotNull() & aa.isNotNull()
    new_gene, new_pos = canonical_gene_position(gene, pos, aliases, polyproteins)
    return rows.withColumns({
        "gene": F.when(complete, new_gene).otherwise(gene),
        "position": F.when(complete, new_pos).otherwise(pos).cast("int"),
        "amino_acid": F.when(complete, recode_residue(aa)).otherwise(aa),
    })


def clean_mutations(mutations: DataFrame, aliases=None, polyproteins=None) -> DataFrame:
    """Canonical genes, shifted positions and recoded residues, row for row."""
    return canonical_mutations(mutations, aliases, polyproteins).select(
        "iso_name", "gene", "position", "amino_acid", F.col("count").cast("int").alias("count"), F.col("total").cast("int").alias("total")
    )


def clean_potency(potency: DataFrame) -> DataFrame:
    """Default blank potency type to NT50 and a null count to 1; blank section to null."""
    return potency.select(
        "ref_name",
        "rx_name",
        "iso_name",
        F.when(is_blank("section"), F.lit(None).cast("string"))
        .otherwise(F.col("section"))
        .alias("section"),
        "assay_name",
        default_blank("potency_type", DEFAULT_POTENCY_TYPE).alias("potency_type"),
        F.col("potency").cast("decimal(10,3)").alias("potency"),
        F.coalesce(F.col("cumulative_count"), F.lit(1)).cast("int").alias("cumulative_count"),
        F.col("potency_upper_limit").cast("decimal(10,3)").alias("potency_upper_limit"),
        F.col("potency_lower_limit").cast("decimal(10,3)").alias("potency_lower_limit"),
        "potency_unit",
        "date_added",
    )


RUN_ACCESSION_PREFIXES = ("CRR", "ERR", "SRR", "SAMN")


def clean_reported_folds(folds: DataFrame) -> DataFrame:
    """Fold changes reported by authors, with the blanks that have a default filled in.  Cleaning twice changes nothing."""
    def or_null(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(""))

    kind = F.coalesce(or_null("potency_type"), F.lit("0"))
    return folds.withColumns({
        "fold_cmp": F.when(F.col("fold").isNotNull(), F.coalesce(or_null("fold_cmp"), F.lit("="))),
        "control_iso_name": F.coalesce(or_null("control_iso_name"), F.lit("Control")),
        "cumulative_count": F.coalesce("cumulative_count", F.lit(1)),
        "potency_type": F.when(kind.isin("0", "50"), "IC50").when(kind == "90", "IC90").otherwise(kind),
        **{c: or_null(c) for c in ("resistance_level", "ineffective", "assay_name")},
    })


def _text_flag(c: str, true_text: str | None = None, false_text: str | None = None) -> Column:
    v = F.col(c)
    if true_text is not None:
        return F.coalesce(v == F.lit(true_text), F.lit(False))
    return ~F.coalesce(v == F.lit(false_text), F.lit(False))


def clean_isolates(isolates: DataFrame) -> DataFrame:
    """Parse text flags, strip the GISAID prefix and move run accessions to ``sra_accn``."""
    gb = F.col("genbank_accn")
    if isolates.schema["site_directed"].dataType.simpleString() == "boolean":
        site = F.coalesce(F.col("site_directed"), F.lit(False))
        expandable = F.coalesce(F.col("expandable"), F.lit(True))
    else:
        site = _text_flag("site_directed", true_text="TRUE")
        expandable = _text_flag("expandable", false_text="FALSE")
    is_run = F.lit(False)
    for prefix in RUN_ACCESSION_PREFIXES:
        is_run = is_run | gb.startswith(prefix)
    is_run = F.coalesce(is_run, F.lit(False))
    gisaid = F.regexp_replace(F.col("gisaid_id").cast("string"), r"^EPI_ISL_", "")
    return isolates.select(
        "iso_name",
        "var_name",
        site.alias("site_directed"),
        gisaid.try_cast("bigint").alias("gisaid_id"),
        F.when(is_run, F.lit(None).cast("string")).otherwise(gb).alias("genbank_accn"),
        F.when(is_run, gb).otherwise(F.col("sra_accn")).alias("sra_accn"),
        expandable.alias("expandable"),
    )


def clean_plasma(plasma: DataFrame) -> DataFrame:
    """Subject defaults to the treatment name, comparator to '='; empty text to null."""
    return plasma.select(
        "ref_name",
        default_blank("subject_name", F.col("rx_name")).alias("subject_name"),
        "rx_name",
        default_blank("collection_date_cmp", "=").alias("collection_date_cmp"),
        "collection_date",
        empty_to_null("location").alias("location"),
        empty_to_null("cumulative_group").alias("cumulative_group"),
        empty_to_null("section").alias("section"),
    )


def clean_infections(infections: DataFrame) -> DataFrame:
    """Unknown-variant default, '=' comparator default, empty text to null."""
    return infections.select(
        "ref_name",
        "subject_name",
        default_blank("infection_date_cmp", "=").alias("infection_date_cmp"),
        "infection_date",
        default_blank("infected_var_name", UNKNOWN_VARIANT).alias("infected_var_name"),
        empty_to_null("location").alias("location"),
        empty_to_null("immune_status").alias("immune_status"),
        empty_to_null("severity").alias("severity"),
        empty_to_null("section").alias("section"),
    )


def clean_vaccinations(vaccines: DataFrame) -> DataFrame:
    """'=' comparator default; empty location and section to null."""
    return vaccines.select(
        "ref_name",
        "subject_name",
        default_blank("vaccination_date_cmp", "=").alias("vaccination_date_cmp"),
        "vaccination_date",
        "vaccine_name",
        F.col("dosage").cast("int").alias("dosage"),
        empty_to_null("location").alias("location"),
        empty_to_null("section").alias("section"),
    )


def clean_subject_isolates(samples: DataFrame) -> DataFrame:
    """Source defaults to Pending, culture flag to false, comparator to '='."""
    if samples.schema["iso_culture"].dataType.simpleString() == "boolean":
        culture = F.coalesce(F.col("iso_culture"), F.lit(False))
    else:
        culture = _text_flag("iso_culture", true_text="TRUE")
    return samples.select(
        "ref_name",
        "subject_name",
        default_blank("collection_date_cmp", "=").alias("collection_date_cmp"),
        "collection_date",
        "iso_name",
        default_blank("iso_source", PENDING_SOURCE).alias("iso_source"),
        culture.alias("iso_culture"),
        empty_to_null("location").alias("location"),
        empty_to_null("section").alias("section"),
    )


def derive_treatments(*sources: DataFrame) -> DataFrame:
    """Distinct (ref_name, rx_name) over the given treatment sources."""
    out = None
    for src in sources:
        part = src.select("ref_name", "rx_name")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def derive_subjects(plasma_clean: DataFrame, samples: DataFrame) -> DataFrame:
    """Subjects with a plasma or isolate sample, with default attributes."""
    subjects = (
        plasma_clean.select("ref_name", "subject_name")
        .unionByName(samples.select("ref_name", "subject_name"))
        .where(F.col("ref_name").isNotNull() & F.col("subject_name").isNotNull())
        .distinct()
    )
    return subjects.select(
        "ref_name",
        "subject_name",
        F.lit("Human").alias("subject_species"),
        F.lit(None).cast("decimal(4,0)").alias("birth_year"),
        F.lit(1).alias("num_subjects"),
    )


CLEAN_POTENCY_SQL = """
SELECT ref_name, rx_name, iso_name, NULLIF(section, '') AS section, assay_name,
       CASE WHEN potency_type IS NULL OR potency_type = '' THEN 'NT50' ELSE potency_type END
         AS potency_type,
       potency, COALESCE(cumulative_count, 1) AS cumulative_count,
       potency_upper_limit, potency_lower_limit, potency_unit, date_added
FROM rx_potency
"""

CLEAN_ISOLATES_SQL = """
SELECT iso_name, var_name,
       COALESCE(site_directed = 'TRUE', FALSE) AS site_directed,
       TRY_CAST(regexp_replace(gisaid_id, '^EPI_ISL_', '') AS BIGINT) AS gisaid_id,
       CASE WHEN genbank_accn LIKE 'CRR%' OR genbank_accn LIKE 'ERR%'
              OR genbank_accn LIKE 'SRR%' OR genbank_accn LIKE 'SAMN%'
            THEN NULL ELSE genbank_accn END AS genbank_accn,
       CASE WHEN genbank_accn LIKE 'CRR%' OR genbank_accn LIKE 'ERR%'
              OR genbank_accn LIKE 'SRR%' OR genbank_accn LIKE 'SAMN%'
            THEN genbank_accn ELSE sra_accn END AS sra_accn,
       NOT COALESCE(expandable = 'FALSE', FALSE) AS expandable
FROM isolates
"""

CLEAN_PLASMA_SQL = """
SELECT ref_name,
       CASE WHEN subject_name IS NULL OR subject_name = '' THEN rx_name ELSE subject_name END
         AS subject_name,
       rx_name,
       CASE WHEN collection_date_cmp IS NULL OR collection_date_cmp = '' THEN '='
            ELSE collection_date_cmp END AS collection_date_cmp,
       collection_date, NULLIF(location, '') AS location,
       NULLIF(cumulative_group, '') AS cumulative_group, NULLIF(section, '') AS section
FROM subject_plasma
"""

CLEAN_INFECTIONS_SQL = """
SELECT ref_name, subject_name,
       CASE WHEN infection_date_cmp IS NULL OR infection_date_cmp = '' THEN '='
            ELSE infection_date_cmp END AS infection_date_cmp,
       infection_date,
       CASE WHEN infected_var_name IS NULL OR infected_var_name = '' THEN 'Unknown variant'
            ELSE infected_var_name END AS infected_var_name,
       NULLIF(location, '') AS location, NULLIF(immune_status, '') AS immune_status,
       NULLIF(severity, '') AS severity, NULLIF(section, '') AS section
FROM subject_infections
"""

CLEAN_VACCINATIONS_SQL = """
SELECT ref_name, subject_name,
       CASE WHEN vaccination_date_cmp IS NULL OR vaccination_date_cmp = '' THEN '='
            ELSE vaccination_date_cmp END AS vaccination_date_cmp,
       vaccination_date, vaccine_name, dosage,
       NULLIF(location, '') AS location, NULLIF(section, '') AS section
FROM subject_vaccines
"""

CLEAN_SUBJECT_ISOLATES_SQL = """
SELECT ref_name, subject_name,
       CASE WHEN collection_date_cmp IS NULL OR collection_date_cmp = '' THEN '='
            ELSE collection_date_cmp END AS collection_date_cmp,
       collection_date, iso_name,
       CASE WHEN iso_source IS NULL OR iso_source = '' THEN 'Pending' ELSE iso_source END
         AS iso_source,
       COALESCE(iso_culture = 'TRUE', FALSE) AS iso_culture,
       NULLIF(location, '') AS location, NULLIF(section, '') AS section
FROM subject_isolates
"""

DERIVE_TREATMENTS_SQL = """
SELECT ref_name, rx_name FROM rx_antibodies
UNION
SELECT ref_name, rx_name FROM subject_plasma
"""

DERIVE_SUBJECTS_SQL = """
SELECT DISTINCT ref_name, subject_name, 'Human' AS subject_species,
       CAST(NULL AS DECIMAL(4,0)) AS birth_year, 1 AS num_subjects
FROM (
  SELECT ref_name,
         CASE WHEN subject_name IS NULL OR subject_name = '' THEN rx_name ELSE subject_name END
           AS subject_name
  FROM subject_plasma
  UNION ALL
  SELECT ref_name, subject_name FROM subject_isolates
) s
WHERE ref_name IS NOT NULL AND subject_name IS NOT NULL
"""


# SQL fragments (DuckDB) for the cleaned tables, shared by the reference SQL statements.
CLEANED_CTES = """
pot AS (
  SELECT ref_name, rx_name, iso_name, NULLIF(section, '') AS section, assay_name,
         CASE WHEN potency_type IS NULL OR potency_type = '' THEN 'NT50' ELSE potency_type END
           AS potency_type,
         potency, COALESCE(cumulative_count, 1) AS cumulative_count,
         potency_upper_limit, potency_lower_limit, potency_unit, date_added
  FROM rx_potency
),
pl AS (
  SELECT DISTINCT ref_name,
         CASE WHEN subject_name IS NULL OR subject_name = '' THEN rx_name ELSE subject_name END
           AS subject_name,
         rx_name, collection_date, NULLIF(location, '') AS location,
         NULLIF(cumulative_group, '') AS cumulative_group
  FROM subject_plasma
),
inf AS (
  SELECT ref_name, subject_name, infection_date,
         CASE WHEN infected_var_name IS NULL OR infected_var_name = '' THEN 'Unknown variant'
              ELSE infected_var_name END AS infected_var_name,
         NULLIF(immune_status, '') AS immune_status, NULLIF(severity, '') AS severity
  FROM subject_infections
),
vac AS (
  SELECT ref_name, subject_name, vaccination_date, vaccine_name, dosage
  FROM subject_vaccines WHERE vaccination_date IS NOT NULL
)
"""


def flag_ace2_contacts(binding: DataFrame, contacts: DataFrame) -> DataFrame:
    """Binding-scan rows with blank scores nulled and ``ace2_contact`` set by position.

    ``contacts`` lists positions with a contact flag; a position counts when its
    flag reads as true (``TRUE``, ``true``, ``yes``, ``1``).  The flagged
    positions lie within one protein, so the list is bounded by its length.
    """
    flag = F.lower(F.trim(F.col("ace2_contact").cast("string"))).isin("true", "yes", "1")
    positions = contacts.where(flag).select("position").distinct().withColumn("_contact", F.lit(True))
    blank_null = [
        F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.col(c).cast("string")).alias(c)
        for c in ("ace2_binding", "expression")
    ]
    keep = [c for c in binding.columns if c not in ("ace2_binding", "expression", "ace2_contact")]
    return binding.join(F.broadcast(positions), "position", "left").select(
        *keep, *blank_null, F.coalesce(F.col("_contact"), F.lit(False)).alias("ace2_contact")
    )
