"""Experiment counts and the multi-dimensional summary lattice.

Counts undo join fan-out with :func:`unique_sum`: a sample count is added once
per distinct (study, treatment group, count) and an experiment count once per
distinct (result key, count).  All measures are distinct + sum or count-distinct
aggregations, which Spark combines map-side, so large groups (the grand total,
the hot study) never land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import unique_sum

RESULT_KEY = [
    "ref_name", "rx_group", "control_iso_name", "iso_name", "potency_type",
    "control_assay_name", "assay_name",
]


def with_count(results: DataFrame) -> DataFrame:
    """Results with ``n`` = cumulative count, null read as 1."""
    return results.withColumn("n", F.coalesce(F.col("cumulative_count"), F.lit(1)).cast("bigint"))


def experiments_by(results: DataFrame, by: list[str], with_samples: bool = False,
                   with_results: bool = False, with_studies: bool = True) -> DataFrame:
    """Per ``by``: studies, samples and experiments over result rows."""
    r = with_count(results)
    exp = unique_sum(r, by, RESULT_KEY, "n", "num_experiments")
    aggs = []
    if with_results:
        aggs.append(F.count(F.lit(1)).alias("num_results"))
    if with_studies:
        aggs.append(F.count_distinct("ref_name").alias("num_studies"))
    out = r.groupBy(*by).agg(*aggs) if aggs else r.select(*by).distinct()
    if with_samples:
        samples = unique_sum(r, by, ["ref_name", "rx_group"], "n", "num_samples")
        out = out.join(samples, by, "left") if by else out.crossJoin(samples)
    null_safe = [out[c].eqNullSafe(exp[c]) for c in by]
    out = out.join(exp, null_safe, "left").select(out["*"], exp["num_experiments"]) if by else out.crossJoin(exp)
    return out


def experiments_by_study(results: DataFrame) -> DataFrame:
    return experiments_by(results, ["ref_name"], with_samples=True, with_results=True, with_studies=False).select(
        "ref_name", "num_results", "num_samples", "num_experiments"
    )


def experiments_by_treatment_type(results: DataFrame) -> DataFrame:
    """Studies and experiments per treatment type and over all types.

    Results are shuffled once, by result key; each then counts for its type and for the total.
    """
    total = F.struct(F.lit(None).cast("string").alias("rx_type"), F.lit(True).alias("is_total"))
    counted = F.explode(F.array(F.struct("rx_type", F.lit(False).alias("is_total")), total)).alias("c")
    dealt = with_count(results).select("rx_type", *RESULT_KEY, "n").repartition(*RESULT_KEY)
    once = dealt.select(counted, *RESULT_KEY, "n").select("c.*", *RESULT_KEY, "n").distinct()
    return once.groupBy("rx_type", "is_total").agg(F.count_distinct("ref_name").alias("num_studies"), F.sum("n").alias("num_experiments"))


def experiments_by_antibody(results: DataFrame, rx_antibodies: DataFrame) -> DataFrame:
    members = rx_antibodies.select("ref_name", "rx_name", "ab_name").distinct()
    ab = results.where(F.col("rx_type") == F.lit("antibody")).join(members, ["ref_name", "rx_name"])
    return experiments_by(ab, ["ab_name"]).select("ab_name", "num_studies", "num_experiments")


def experiments_by_variant(results: DataFrame, isolates: DataFrame) -> DataFrame:
    v = results.join(isolates.select("iso_name", "var_name"), "iso_name").where(F.col("var_name").isNotNull())
    return experiments_by(v, ["var_name"]).select("var_name", "num_studies", "num_experiments")


def unique_weight_sum(potency: DataFrame) -> DataFrame:
    """Per study: sum of counts over distinct (treatment, count)."""
    return unique_sum(potency, ["ref_name"], ["rx_name"], "cumulative_count", "num_samples").select(
        "ref_name", F.col("num_samples").cast("bigint").alias("num_samples")
    )
