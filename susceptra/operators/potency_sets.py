"""Counts of results by potency type and unit, with vaccine dosage and timing, for a declared list of grouping sets.

The sets are no product of dimensions, so they are listed and every result is spread
over those that it has values for.  A pooled result has one row per different value of
its members; counting distinct results before summing takes that fan-out back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns of each dimension, in the order in which a set's name lists them.
DIMENSIONS = {
    "article": ["ref_name"], "infected_variant": ["infected_var_name"], "vaccine": ["vaccine_name"], "antibody": ["antibody_names"],
    "variant": ["var_name"], "isolate_agg": ["iso_aggkey"], "isolate": ["control_iso_name", "iso_name"], "vaccine_dosage": ["dosage"], "timing": ["timing"],
}
#: Dimensions without which a result is left out of a set.
REQUIRED = {"infected_variant", "vaccine", "antibody", "variant", "isolate_agg"}
PLASMA_SETS = [
    {"article", "infected_variant", "isolate"}, {"article", "vaccine", "isolate"},
    {"infected_variant", "variant"}, {"infected_variant", "isolate_agg"},
    {"vaccine", "vaccine_dosage", "variant"}, {"vaccine", "vaccine_dosage", "isolate_agg"},
]
SETS = [*PLASMA_SETS, *(s | {"timing"} for s in PLASMA_SETS), {"antibody", "variant"}, {"antibody", "isolate_agg"}]
GROUP = ["aggregate_by", *(c for columns in DIMENSIONS.values() for c in columns), "potency_type", "potency_unit"]


def measured_members(results: DataFrame, unlinked: DataFrame) -> DataFrame:
    """results (with a row id) with the treatment and unit of each measurement behind the target; linked results have one."""
    pooled = results.where("rx_name is null").drop("rx_name", "potency_unit")
    side = ["ref_name", "rx_group", "iso_name", "potency_type", "assay_name"]
    members = unlinked.select(*side, "rx_name", "potency_unit").distinct()
    return results.where("rx_name is not null").unionByName(pooled.join(members, side))


def count_sets(rows: DataFrame) -> DataFrame:
    """Studies, samples and experiments per set and group.

    rows: id of the result, study, rx_group, n (its samples), potency_type,
    potency_unit and the columns of DIMENSIONS.
    """
    spread = []
    for chosen in SETS:
        name = ",".join([*(d for d in DIMENSIONS if d in chosen), "potency_type", "potency_unit"])
        values = [(F.col(c) if d in chosen else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for d, columns in DIMENSIONS.items() for c in columns]
        complete = F.lit(True)
        for dimension in REQUIRED & chosen:
            complete &= F.col(DIMENSIONS[dimension][0]).isNotNull()
        spread.append(F.when(complete, F.struct(F.lit(name).alias("aggregate_by"), *values)))
    each = rows.select("id", "study", "rx_group", "n", "potency_type", "potency_unit", F.explode(F.array_compact(F.array(*spread))).alias("s"))
    results = each.select("s.*", "potency_type", "potency_unit", "id", "study", "rx_group", "n").distinct()
    samples = results.groupBy(*GROUP, "study", "rx_group", "n").agg(F.sum("n").alias("experiments"))
    return samples.groupBy(*GROUP).agg(
        F.count_distinct("study").alias("num_studies"), F.sum("n").alias("num_samples"), F.sum("experiments").alias("num_experiments")
    )
