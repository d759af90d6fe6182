"""Sequence feeds turned into mutation rows.

Two feeds land per-sequence mutation lists:

* sequence metadata with a substitution list per accession, like
  ``(Spike_D614G,NSP5_P132H,Spike_ins214EPE)``;
* per-position amino-acid calls of a sequence, optionally with the percentage
  of reads behind each call (deep sequencing) or several calls at a position
  (mixtures).

Both are exploded and filtered with built-in expressions (``split``,
``explode``, ``regexp_extract``, windows), so the work is spread over the
sequences; nothing is collected.  Malformed tokens and unknown gene names are
kept in a rejects table instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Gene names used in substitution lists and the canonical gene each stands for.
SUBSTITUTION_GENES = {
    "NSP1": "nsp1", "NSP2": "nsp2", "NSP3": "PLpro", "NSP4": "nsp4", "NSP5": "_3CLpro",
    "NSP6": "nsp6", "NSP7": "nsp7", "NSP8": "nsp8", "NSP9": "nsp9", "NSP10": "nsp10",
    "NSP11": "RdRP", "NSP12": "RdRP", "NSP13": "nsp13", "NSP14": "nsp14", "NSP15": "nsp15",
    "NSP16": "nsp16", "Spike": "S", "NS3": "ORF3a", "E": "E", "M": "M", "NS6": "ORF6",
    "NS7a": "ORF7a", "NS7b": "ORF7b", "NS8": "ORF8", "N": "N", "NS10": "ORF10",
}
# Canonical genes in genome order, for ordering mutation lists.
GENE_ORDER = [
    "nsp1", "nsp2", "PLpro", "nsp4", "_3CLpro", "nsp6", "nsp7", "nsp8", "nsp9",
    "nsp10", "RdRP", "nsp13", "nsp14", "nsp15", "nsp16", "S", "ORF3a", "E", "M", "ORF6",
    "ORF7a", "ORF7b", "ORF8", "N", "ORF10",
]
MIXTURE_PERCENT = 20


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])[key]


def gene_rank(gene: Column) -> Column:
    """Position of a canonical gene in genome order (null when unknown)."""
    return _lookup({g: i for i, g in enumerate(GENE_ORDER)}, gene)


def explode_substitutions(
    metadata: DataFrame,
    accession: str = "accession",
    substitutions: str = "substitutions",
    genes: Iterable[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One row per (accession, gene, position, amino_acid), and the rejected tokens.

    A token reads ``<gene>_<ref><position><alt>``; a reference of ``ins`` marks an
    insertion.  Without a gene filter all genes are kept.  ``gene_rank`` orders a
    sequence's mutations by genome position when written.
    """
    inner = F.regexp_replace(F.trim(F.col(substitutions)), r"^[()]+|[()]+$", "")
    tokens = metadata.select(
        F.col(accession).alias("accession"), F.explode(F.split(inner, ",")).alias("token")
    ).where(F.col("token") != F.lit(""))
    change = F.substring_index("token", "_", -1)
    position = F.regexp_extract(change, "[0-9]+", 0)
    ref, alt = F.split_part(change, position, F.lit(1)), F.split_part(change, position, F.lit(-1))
    sound = F.col("token").contains("_") & ref.rlike("^[A-Za-z]+$") & alt.rlike("^[A-Za-z]+$")
    parsed = tokens.select(
        "accession", "token",
        F.substring_index("token", "_", 1).alias("feed_gene"),
        ref.alias("ref"), F.when(sound, position).otherwise(F.lit("")).alias("pos"), alt.alias("alt"),
    ).withColumn("gene", _lookup(SUBSTITUTION_GENES, F.col("feed_gene")))
    ok = (F.col("pos") != F.lit("")) & F.col("gene").isNotNull()
    rejects = parsed.where(~ok).select(
        "accession", "token",
        F.when(F.col("pos") == F.lit(""), F.lit("malformed token")).otherwise(F.lit("unknown gene")).alias("reason"),
    )
    good = parsed.where(ok).select(
        "accession",
        "gene",
        F.col("pos").cast("int").alias("position"),
        F.when(F.col("ref") == F.lit("ins"), F.lit("ins")).otherwise(F.col("alt")).alias("amino_acid"),
    ).withColumn("gene_rank", gene_rank(F.col("gene")))
    if genes:
        good = good.where(F.col("gene").isin(list(genes)))
    return good, rejects


def resolve_mixtures(calls: DataFrame, threshold: float = MIXTURE_PERCENT) -> DataFrame:
    """Keep the real mutation calls of each sequence.

    ``calls`` has ``source`` (the landed file), ``iso_name``, ``gene``,
    ``position``, ``ref_aa``, ``mut_aa`` and ``percent`` (null when the file has
    no read percentages).  Calls equal to the reference or ``X`` are dropped.
    Where a file has percentages, calls above ``threshold`` percent stay;
    otherwise a position left with several calls is dropped as a mixture.
    Counts are unknown and null.
    """
    # one flag per file, aggregated map-side: a huge file never sits in one task
    per_file = calls.groupBy("source").agg(F.max(F.col("percent").isNotNull()).alias("_pct"))
    real = calls.where((F.col("ref_aa") != F.col("mut_aa")) & (F.col("mut_aa") != F.lit("X")))
    at_pos = F.count(F.lit(1)).over(Window.partitionBy("source", "iso_name", "gene", "position"))
    flagged = real.select("*", at_pos.alias("_n")).join(per_file, "source")
    kept = flagged.where(
        F.when(F.col("_pct"), F.col("percent") > F.lit(threshold)).otherwise(F.col("_n") == 1)
    )
    return kept.select(
        "iso_name", "gene", F.col("position").cast("int").alias("position"),
        F.col("mut_aa").alias("amino_acid"),
        F.lit(None).cast("int").alias("count"), F.lit(None).cast("int").alias("total"),
    )


def _report_parts(reports: DataFrame) -> DataFrame:
    """Name, accession and date of each reported sequence.

    Deep-sequencing reports name a sequence ``<run>.codfreq...``: the run is both
    the isolate name and its run accession.  Other reports name it
    ``<isolate>|<accession>|<date>``.
    """
    name = F.col("sequence_name")
    piped = F.split(name, r"\|")
    return reports.select(
        "*",
        F.when(F.col("ngs"), F.split(name, r"\.codfreq")[0]).otherwise(piped[0]).alias("iso_name"),
        F.when(~F.col("ngs"), F.regexp_replace(F.try_element_at(piped, F.lit(2)), "^EPI_ISL_", "")).alias("gisaid_id"),
        F.when(~F.col("ngs"), F.try_element_at(piped, F.lit(3))).alias("reported_date"),
    )


def isolates_from_report(reports: DataFrame, variants: DataFrame) -> DataFrame:
    """Isolate rows of reported sequences, flagging lineages missing from the variants table.

    ``reports``: report, ngs (deep-sequencing report), sequence_name, lineage.
    """
    parts = _report_parts(reports)
    known = variants.select(F.col("var_name").alias("lineage"), F.lit(True).alias("lineage_known"))
    return parts.join(known, "lineage", "left").select(
        "iso_name",
        F.col("lineage").alias("var_name"),
        F.lit("FALSE").alias("site_directed"),
        "gisaid_id",
        F.lit(None).cast("string").alias("genbank_accn"),
        F.when(F.col("ngs"), F.col("iso_name")).alias("sra_accn"),
        F.lit("TRUE").alias("expandable"),
        F.coalesce("lineage_known", F.lit(False)).alias("lineage_known"),
    )


def seed_timelines(reports: DataFrame, ref_name: Column | str) -> tuple[DataFrame, DataFrame]:
    """(samples, infections): one nasopharyngeal sample per sequence with its lineage as a
    placeholder subject, and one infection per subject, dated before its first sample ('<')."""
    study = F.col(ref_name) if isinstance(ref_name, str) and ref_name in reports.columns else (
        ref_name if isinstance(ref_name, Column) else F.lit(ref_name))
    samples = _report_parts(reports).select(
        study.alias("ref_name"),
        F.col("lineage").alias("subject_name"),
        F.lit("=").alias("collection_date_cmp"),
        F.to_date("reported_date").alias("collection_date"),
        "iso_name", F.lit("NP").alias("iso_source"), F.lit("FALSE").alias("iso_culture"),
    )
    infections = samples.groupBy("ref_name", "subject_name").agg(F.min("collection_date").alias("infection_date"))
    return samples, infections.select(
        "ref_name", "subject_name", F.lit("<").alias("infection_date_cmp"), "infection_date",
        F.col("subject_name").alias("infected_var_name"),
    )


# Sample isolation sources as written in sample attributes, and the source code each means.
ISOLATION_SOURCES = {
    "nasopharyngeal": "NP",
    "nasopharyngeal swab": "NP",
    "endotracheal aspirate": "ETA",
    "bronchoalveolar lavage": "BAL",
    "oropharyngeal": "OP",
    "oropharyngeal swab": "OP",
    "plasma": "Plasma",
    "saliva": "Saliva",
    "stool": "Stool",
}


def sample_attributes(attrs: DataFrame) -> DataFrame:
    """(accession, attributes map) from long (accession, tag, value, seq) rows.

    A tag given twice for one accession keeps its last value (by ``seq``); rows
    without a tag or value are skipped.  Grouping is per accession, so a group
    is one sample's tags.
    """
    kept = attrs.where(~(F.col("tag").isNull() | F.col("value").isNull()))
    last = kept.groupBy("accession", "tag").agg(F.max_by("value", "seq").alias("value"))
    return last.groupBy("accession").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("attributes")
    )


def enrich_isolates(
    isolates: DataFrame,
    mutations: DataFrame,
    samples: DataFrame,
    attributes: DataFrame,
    rename: bool = False,
) -> dict[str, DataFrame]:
    """Overwrite sample date, source and location from the attributes of each isolate's accession.

    Isolates are matched by ``genbank_accn`` (run before run accessions move
    to ``sra_accn``).  A present attribute overwrites; a missing or empty one
    leaves the value.  Sources are read through :data:`ISOLATION_SOURCES`
    (ignoring case), unknown ones kept as written.  With ``rename`` the
    isolate takes the attributes' ``isolate`` name in all three tables.
    """
    by_iso = isolates.where(F.col("genbank_accn").isNotNull() & (F.col("genbank_accn") != F.lit(""))).join(
        attributes.withColumnRenamed("accession", "genbank_accn"), "genbank_accn"
    ).select("iso_name", "attributes")

    def attr(name: str) -> Column:
        v = F.col("attributes")[name]
        return F.when(v != F.lit(""), v)

    src = attr("isolation_source")
    source = F.coalesce(_lookup(ISOLATION_SOURCES, F.lower(src)), src)
    new_name = attr("isolate") if rename else F.lit(None).cast("string")
    s = samples.join(by_iso, "iso_name", "left")
    out_samples = s.select(*[
        F.coalesce(attr("collection_date").try_cast(samples.schema[c].dataType) if c == "collection_date"
                   else (source if c == "iso_source" else attr("geo_loc_name")), F.col(c)).alias(c)
        if c in ("collection_date", "iso_source", "location") else
        (F.coalesce(new_name, F.col(c)).alias(c) if c == "iso_name" else F.col(c))
        for c in samples.columns
    ])
    renames = by_iso.select("iso_name", new_name.alias("_new")).where(F.col("_new").isNotNull())

    def renamed(df: DataFrame) -> DataFrame:
        j = df.join(renames, "iso_name", "left")
        return j.select(*[F.coalesce("_new", F.col(c)).alias(c) if c == "iso_name" else F.col(c)
                          for c in df.columns])

    return {
        "isolates": renamed(isolates) if rename else isolates,
        "isolate_mutations": renamed(mutations) if rename else mutations,
        "subject_isolates": out_samples,
    }


# Gene labels of prevalence pages and the canonical gene each stands for.
PREVALENCE_GENES = {
    "ORF1ab/nsp1": "nsp1", "ORF1ab/nsp2": "nsp2", "ORF1ab/nsp3": "PLpro", "ORF1ab/nsp4": "nsp4",
    "ORF1ab/nsp5A-B": "_3CLpro", "ORF1ab/nsp6": "nsp6", "ORF1ab/nsp7": "nsp7", "ORF1ab/nsp8": "nsp8",
    "ORF1ab/nsp9": "nsp9", "ORF1ab/nsp10": "nsp10", "ORF1ab/nsp12": "RdRP", "ORF1ab/nsp13": "nsp13",
    "ORF1ab/nsp14A2-B": "nsp14", "ORF1ab/nsp15A1-B": "nsp15", "ORF1ab/nsp16": "nsp16", "S": "S",
    "ORF3a": "ORF3a", "E": "E", "M": "M", "ORF6": "ORF6", "ORF7a": "ORF7a", "ORF7b": "ORF7b",
    "ORF8": "ORF8", "N": "N", "ORF10": "ORF10",
}


def _cells(html: Column, tag: str) -> Column:
    """Text of each ``<tag>`` element, inner markup removed."""
    found = F.regexp_extract_all(html, F.lit(rf"(?s)<{tag}\b[^>]*>(.*?)</{tag}>"), F.lit(1))
    return F.transform(found, lambda c: F.regexp_replace(c, "<[^>]+>", ""))


def table_rows_from_pages(pages: DataFrame, table_id: str = "mutTable", html: str = "html") -> DataFrame:
    """One record (header -> cell text) per body row of a page's table, with the page's update date.

    The date is read from ``Updated: dd/mm/yyyy``.  A row with more cells than
    the header keeps the first ones, as zipping header and cells would.
    """
    table = F.regexp_extract(F.col(html), rf'(?s)<table\b[^>]*id="{table_id}"[^>]*>(.*?)</table>', 1)
    head = F.regexp_extract(table, r"(?s)<thead\b[^>]*>(.*?)</thead>", 1)
    body = F.regexp_extract(table, r"(?s)<tbody\b[^>]*>(.*?)</tbody>", 1)
    parsed = pages.select(
        "page_id",
        F.to_date(F.regexp_extract(F.col(html), r"Updated: (\d{2}/\d{2}/\d{4})", 1), "dd/MM/yyyy").alias("updated"),
        _cells(head, "td").alias("header"),
        F.regexp_extract_all(body, F.lit(r"(?s)<tr\b[^>]*>(.*?)</tr>"), F.lit(1)).alias("rows"),
    )
    rows = parsed.select("page_id", "updated", "header", F.posexplode("rows").alias("row_no", "row"))
    cells = _cells(F.col("row"), "td")
    n = F.least(F.size("header"), F.size(cells))
    return rows.select(
        "page_id", "row_no", "updated",
        F.map_from_arrays(F.slice("header", 1, n), F.slice(cells, 1, n)).alias("record"),
    )


def rollup_prevalence(rows: DataFrame, label: str = "Singer20") -> DataFrame:
    """Counts and proportions summed per mutation, stamped with the first row's update date.

    Rows of unknown genes are skipped; the residue is the mutation label's last
    character.  ``proportion`` keeps six decimals.
    """
    r = rows.select(
        "page_id", "row_no", "updated",
        _lookup(PREVALENCE_GENES, F.col("record")["ORF"]).alias("gene"),
        F.col("record")["CodonNum"].cast("int").alias("position"),
        F.substring(F.col("record")["Mutation"], -1, 1).alias("amino_acid"),
        F.col("record")["Count"].cast("bigint").alias("count"),
        F.col("record")["Proportion"].cast("double").alias("proportion"),
    ).where(F.col("gene").isNotNull())
    return r.groupBy("gene", "position", "amino_acid").agg(
        F.sum("count").alias("count"),
        F.sum("proportion").alias("_p"),
        F.min_by("updated", F.struct("page_id", "row_no")).alias("date_updated"),
    ).select(
        F.lit(label).alias("ref_name"), "gene", "position", "amino_acid", "count",
        F.format_string("%.6f", F.col("_p")).alias("proportion"),
        "date_updated", gene_rank(F.col("gene")).alias("gene_rank"),
    )


#: What a record of a sequence archive holds, as far as it is read.
PACKAGE_SCHEMA = (
    "RUN_SET struct<RUN: array<struct<_accession: string>>>, "
    "SAMPLE array<struct<SAMPLE_ATTRIBUTES: struct<SAMPLE_ATTRIBUTE: array<struct<TAG: string, VALUE: string>>>>>"
)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """The nested sample records of XML files; large files are read in parts."""
    return spark.read.schema(PACKAGE_SCHEMA).xml(path, rowTag="EXPERIMENT_PACKAGE", ignoreSurroundingSpaces=False)


def sample_records(packages: DataFrame) -> DataFrame:
    """One row per package: run accession, isolate, collection date, source and location.

    The first sample counts, and of attributes with one tag the last.
    """
    attributes = F.col("SAMPLE")[0]["SAMPLE_ATTRIBUTES"]["SAMPLE_ATTRIBUTE"]

    def last(tag: str) -> Column:
        return F.try_element_at(F.filter(attributes, lambda a: a["TAG"] == tag), F.lit(-1))["VALUE"]

    source = last("isolation_source")
    return packages.select(
        F.col("RUN_SET.RUN")[0]["_accession"].alias("run_accn"), last("isolate").alias("iso_name"), last("collection_date").try_cast("date").alias("collection_date"),
        F.coalesce(_lookup(ISOLATION_SOURCES, F.lower(source)), source).alias("iso_source"), last("geo_loc_name").alias("location"),
    )
