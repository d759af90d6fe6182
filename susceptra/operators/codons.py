"""Codons of the reference genome: cut from ranges, translated, and compared with observed residues.

The genetic code is a fixed table, so every question about a codon is a join with a
small lookup that is worked out from that table once.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .signatures import MUT, distinct_mutations

BASES = "TCAG"
#: The standard genetic code, codons in the order of BASES; '*' is a stop.
RESIDUES = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
#: The bases that each ambiguous letter stands for; a gap stands for any base.
AMBIGUOUS = {
    "W": "AT", "S": "CG", "M": "AC", "K": "GT", "R": "AG", "Y": "CT",
    "B": "CGT", "D": "AGT", "H": "ACT", "V": "ACG", "N": "ACGT", "-": "ACGT",
}


def genetic_code() -> dict[str, str]:
    return dict(zip(map("".join, product(BASES, repeat=3)), RESIDUES))


def base_changes(spark: SparkSession) -> DataFrame:
    """(codon, amino_acid, min_bp_changes, max_bp_changes) from each plain codon to the codons of each residue."""
    code, rows = genetic_code(), []
    for codon in code:
        for residue in sorted(set(RESIDUES)):
            changes = [sum(a != b for a, b in zip(codon, other)) for other, found in code.items() if found == residue]
            rows.append((codon, "stop" if residue == "*" else residue, min(changes), max(changes)))
    return spark.createDataFrame(rows, "codon string, amino_acid string, min_bp_changes int, max_bp_changes int")


def mutation_base_changes(mutations: DataFrame, residues: DataFrame) -> DataFrame:
    """How far each observed mutation is from the reference codon, and how many isolates carry it."""
    known = [*sorted(set(RESIDUES) - {"*"}), "stop"]
    counted = distinct_mutations(mutations).where(F.col("amino_acid").isin(*known)).groupBy(*MUT).agg(F.count("*").alias("num_isolates"))
    codons = residues.select("gene", "position", "codon").dropDuplicates(["gene", "position"])
    changes = F.broadcast(base_changes(residues.sparkSession))
    return counted.join(codons, ["gene", "position"]).join(changes, ["codon", "amino_acid"], "left").select(
        *MUT, "codon", "min_bp_changes", "max_bp_changes", "num_isolates"
    )


def extract_codons(sequences: DataFrame, ranges: DataFrame) -> DataFrame:
    """(gene, position, codon) of each gene's ranges, joined in order and cut into threes.

    sequences: genome, bases.  ranges: genome, gene, part, first, last (places from 1,
    both included).  A codon may lie across two ranges, and two ranges may share a
    base where translation slips back.  Bases left over at the end are no codon.
    """
    part = F.substr("bases", F.col("first"), F.col("last") - F.col("first") + 1)
    spliced = ranges.join(sequences, "genome").groupBy("genome", "gene").agg(F.array_sort(F.collect_list(F.struct("part", part.alias("bases")))).alias("parts"))
    spliced = spliced.select("gene", F.array_join(F.transform("parts", lambda p: p["bases"]), "").alias("bases"))
    threes = spliced.where(F.length("bases") >= 3).select("gene", "bases", F.explode(F.sequence(F.lit(1), F.expr("int(length(bases) div 3)"))).alias("position"))
    return threes.select("gene", "position", F.substr("bases", F.col("position") * 3 - 2, F.lit(3)).alias("codon"))


def translations(spark: SparkSession) -> DataFrame:
    """(codon, residues): every residue that a codon may encode, in order, for all plain and ambiguous codons."""
    code, letters = genetic_code(), {b: b for b in BASES} | AMBIGUOUS
    rows = [("".join(c), "".join(sorted({code["".join(p)] for p in product(*(letters[x] for x in c))}))) for c in product(letters, repeat=3)]
    return spark.createDataFrame(rows, "codon string, residues string")


def translate(codons: DataFrame) -> DataFrame:
    """codons with residues, null for a codon with an unknown letter."""
    return codons.join(F.broadcast(translations(codons.sparkSession)), "codon", "left")


def mismatches(codons: DataFrame, expected: DataFrame) -> DataFrame:
    """Places where the codons of a gene and its expected protein disagree.

    kind: 'different' if the expected residue is none that the codon may encode,
    'ambiguous' if it is one of several, 'unreadable' for an unknown letter, and
    'missing' if only one side has the place.
    """
    wanted = expected.select("gene", "position", F.col("amino_acid").alias("expected")).dropDuplicates(["gene", "position"])
    both = translate(codons).join(wanted, ["gene", "position"], "full")
    kind = (
        F.when(F.col("codon").isNull() | F.col("expected").isNull(), "missing").when(F.col("residues").isNull(), "unreadable")
        .when(~F.contains("residues", F.when(F.col("expected") == "stop", "*").otherwise(F.col("expected"))), "different")
        .when(F.length("residues") > 1, "ambiguous")
    )
    return both.select("gene", "position", "codon", "residues", "expected", kind.alias("kind")).where("kind is not null")
