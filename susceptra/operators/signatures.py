"""Mutation signatures, display strings and antibody treatment labels.

Arrays are only ever collected per isolate-and-gene or per treatment, which are
bounded by the size of one genome or one cocktail, never per study.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ..functions.tasks import deal_out

MUT = ["gene", "position", "amino_acid"]
PAIR_GENES = ("S", "_3CLpro", "RdRP")
DELTA = "Δ"  # Greek capital delta, used in isolate display strings
INCREMENT = "∆"  # increment sign, used in the analyst views' labels

IGNORED_SCHEMA = StructType([
    StructField("gene", StringType()), StructField("position", IntegerType()),
    StructField("amino_acid", StringType()),
])
RANGES_SCHEMA = StructType([
    StructField("gene", StringType()), StructField("position_start", IntegerType()),
    StructField("position_end", IntegerType()),
])


def mutation_list(spark: SparkSession, rows=None) -> DataFrame:
    """A small (gene, position, amino_acid) parameter table, empty by default."""
    return spark.createDataFrame(list(rows or []), IGNORED_SCHEMA)


def range_list(spark: SparkSession, rows=None) -> DataFrame:
    """A small (gene, position_start, position_end) parameter table, empty by default."""
    return spark.createDataFrame(list(rows or []), RANGES_SCHEMA)


#: Mutations that a task takes.
TASK_MUTATIONS = 1_000_000


def distinct_mutations(mutations: DataFrame) -> DataFrame:
    """Complete, distinct (iso_name, gene, position, amino_acid) of cleaned mutations.

    Mutations are dealt out by isolate first.  A small file holds so many of them that
    the task reading it could not look for repeats in bounded memory, and what is worked
    out per isolate afterwards finds its rows in one place.
    """
    return (
        deal_out(mutations, mutations.count() // TASK_MUTATIONS, "iso_name").where(
            F.col("gene").isNotNull() & F.col("position").isNotNull()
            & F.col("amino_acid").isNotNull()
        )
        .select("iso_name", *MUT)
        .distinct()
    )


def mutation_signature(mutations: DataFrame, ignored: DataFrame, ranges: DataFrame) -> DataFrame:
    """Canonical signature per (iso_name, gene): ``S:69-70del+501Y`` and its token count.

    A gene that keeps no mutation has neither.  ``ignored`` and ``ranges`` are curated
    parameter lists (a few rows), so they are broadcast.
    """
    m = distinct_mutations(mutations).join(F.broadcast(ignored.select(*MUT, F.lit(True).alias("is_ignored"))), MUT, "left").alias("m")
    r = F.broadcast(ranges).alias("r")
    in_range = (
        (F.col("m.gene") == F.col("r.gene"))
        & (F.col("m.amino_acid") == F.lit("del"))
        & F.col("m.position").between(F.col("r.position_start"), F.col("r.position_end"))
    )
    start, end = F.coalesce("r.position_start", "m.position"), F.col("r.position_end")
    text = F.concat(start.cast("string"), F.coalesce(F.concat(F.lit("-"), end.cast("string")), F.lit("")), F.col("m.amino_acid"))
    token = F.struct(start.alias("position"), F.col("m.amino_acid").alias("amino_acid"), text.alias("text"))
    toks = F.array_sort(F.collect_set(F.when(F.col("is_ignored").isNull(), token)))
    found = m.join(r, in_range, "left").groupBy("m.iso_name", "m.gene").agg(toks.alias("toks"))
    kept = F.size("toks") > 0
    return found.select(
        "iso_name",
        "gene",
        F.when(kept, F.concat(F.col("gene"), F.lit(":"), F.array_join(F.transform("toks", lambda t: t["text"]), "+"))).alias("iso_aggkey"),
        F.when(kept, F.size("toks")).cast("int").alias("num_mutations"),
    )


def isolate_pair_signatures(results: DataFrame, signatures: DataFrame, genes=PAIR_GENES) -> DataFrame:
    """Each distinct (control, target) pair of the results x genes, with the target's signature."""
    pairs = results.select("control_iso_name", "iso_name").distinct()
    gene_list = F.array(*[F.lit(g) for g in genes])
    crossed = pairs.select("control_iso_name", "iso_name", F.explode(gene_list).alias("gene"))
    return crossed.join(signatures, ["iso_name", "gene"], "left").select(
        "gene", "control_iso_name", "iso_name", "iso_aggkey", "num_mutations"
    )


def single_mutation_isolates(signatures: DataFrame, gene: str = "S") -> DataFrame:
    """Isolates whose signature in ``gene`` holds one token, with its position if not a deletion."""
    one = signatures.where((F.col("gene") == F.lit(gene)) & (F.col("num_mutations") == 1))
    token = F.regexp_extract("iso_aggkey", r":(.*)$", 1)
    pos = F.when(~token.endswith("del"),
                 F.regexp_extract(token, r"^(\d+)", 1).cast("int"))
    return one.select("iso_name", "iso_aggkey", pos.alias("position"))


def merged_deletions(mutations: DataFrame, key: str = "iso_name", *more: Column) -> DataFrame:
    """Distinct mutations of one gene with each run of consecutive deletions as one row.

    Gives key, amino_acid, position, position_end, size (the mutations of a run) and ``more`` aggregates.
    """
    order = Window.partitionBy(key, "amino_acid").orderBy("position")
    run = F.when(F.col("amino_acid") == "del", F.col("position") - F.row_number().over(order)).otherwise(F.col("position"))
    return mutations.withColumn("run", run).groupBy(key, "amino_acid", "run").agg(
        F.min("position").alias("position"), F.max("position").alias("position_end"), F.count("*").alias("size"), *more
    ).drop("run")


def _readable() -> Column:
    """The mutations of a group as merged by :func:`merged_deletions`: ``Δ69-70 + 501Y``."""
    position = F.col("position").cast("string")
    last = F.when(F.col("position_end") > F.col("position"), F.concat(F.lit("-"), F.col("position_end").cast("string"))).otherwise(F.lit(""))
    text = F.when(F.col("amino_acid") == "del", F.concat(F.lit(DELTA), position, last)).otherwise(F.concat(position, "amino_acid"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "amino_acid", text.alias("text")))), lambda t: t["text"]), " + ")


def mutation_display(isolates: DataFrame, mutations: DataFrame, gene: str = "S") -> DataFrame:
    """Readable spike mutation list per isolate: ``Δ69-70 + 501Y``; ``Wildtype`` when empty."""
    items = merged_deletions(distinct_mutations(mutations).where(F.col("gene") == F.lit(gene)))
    shown = items.groupBy("iso_name").agg(_readable().alias("display"))
    return isolates.select("iso_name").distinct().join(shown, "iso_name", "left").select(
        "iso_name", F.coalesce("display", F.lit("Wildtype")).alias("iso_display")
    )


def signature_dimension(
    pair_signatures: DataFrame,
    mutations: DataFrame,
    isolates: DataFrame,
    ignored: DataFrame,
    gene: str = "S",
) -> DataFrame:
    """Per signature of ``gene``: union of member mutations, display, a variant and a position.

    The display lists the union in position order (deletion runs merged); the
    variant is the least non-null variant name among members; ``position`` is
    ``gene:position`` when exactly one non-deletion mutation remains.
    """
    members = pair_signatures.where(
        (F.col("gene") == F.lit(gene)) & F.col("iso_aggkey").isNotNull()
    ).select("iso_aggkey", "iso_name").distinct()
    muts = distinct_mutations(mutations).where(F.col("gene") == F.lit(gene)).join(
        F.broadcast(ignored), MUT, "left_anti"
    )
    # one row per isolate, so that mutations are not multiplied
    named = isolates.groupBy("iso_name").agg(F.min("var_name").alias("var_name"))
    union = members.join(named, "iso_name", "left").join(muts, "iso_name").groupBy("iso_aggkey", "position", "amino_acid").agg(F.min("var_name").alias("var_name"))
    out = merged_deletions(union.repartition("iso_aggkey"), "iso_aggkey", F.min("var_name").alias("var_name")).groupBy("iso_aggkey").agg(
        _readable().alias("iso_agg_display"),
        F.min("var_name").alias("var_name"),
        F.sum("size").cast("int").alias("num_mutations"),
        F.min("position").alias("_pos"),
        F.max(F.col("amino_acid") == F.lit("del")).alias("_has_del"),
    )
    return out.select(
        "iso_aggkey",
        "iso_agg_display",
        "var_name",
        "num_mutations",
        F.when(
            (F.col("num_mutations") == 1) & ~F.col("_has_del"),
            F.concat(F.lit(gene + ":"), F.col("_pos").cast("string")),
        ).alias("position"),
        F.when(F.col("num_mutations") == 1, F.lit("indiv-mut")).otherwise(F.lit("combo-muts")).alias("iso_type"),
    )


def _csv_name(name):
    escaped = F.replace(F.replace(name, F.lit('"'), F.lit('""')), F.lit("\n"), F.lit("\\n"))
    return F.when(escaped.contains(","), F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(escaped)


def cocktail_names(rx_antibodies: DataFrame, antibodies: DataFrame) -> DataFrame:
    """Display name, sort order and visibility of each antibody treatment."""
    members = rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct()
    # antibodies is a fixed catalog table; broadcasting it is bounded.
    ab = F.broadcast(antibodies.select("ab_name", "priority", "visibility"))
    joined = members.join(ab, "ab_name")
    return joined.groupBy("ref_name", "rx_name").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("priority", "ab_name"))),
                lambda s: _csv_name(s["ab_name"]),
            ),
            ",",
        ).alias("antibody_names"),
        (F.max("priority") * 10 + F.count(F.lit(1))).cast("int").alias("antibody_order"),
        F.coalesce(F.bool_and("visibility"), F.lit(False)).alias("visible"),
        F.count(F.lit(1)).cast("int").alias("num_antibodies"),
    )


def cocktail_any_labels(rx_antibodies: DataFrame, names: DataFrame) -> DataFrame:
    """Each treatment with its own label and those of all cocktails that share an antibody with it.

    A cocktail has at least two known members, so labels of single antibodies are not
    passed on.  Labels are first reduced to distinct (antibody, label); that table is
    bounded by the antibody catalog's cocktails, so the join on the (hot) antibody
    name does not pair treatments with each other.
    """
    key = ["ref_name", "rx_name"]
    members = rx_antibodies.select(*key, "ab_name").distinct()
    cocktails = names.where("num_antibodies > 1").select(*key, "antibody_names")
    by_antibody = members.join(cocktails, key).select("ab_name", "antibody_names").distinct()
    shared = members.join(by_antibody, "ab_name").select(*key, "antibody_names")
    return names.select(*key, "antibody_names").unionByName(shared).distinct()


def antibody_members(rx_antibodies: DataFrame) -> DataFrame:
    """Distinct members and the member count of each antibody treatment."""
    members = rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct()
    counts = members.groupBy("ref_name", "rx_name").agg(F.count(F.lit(1)).alias("num_members"))
    return members.join(counts, ["ref_name", "rx_name"])
