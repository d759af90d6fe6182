"""Aggregates written as native Spark aggregations (partial, map-side combined)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_sum(
    df: DataFrame, by: Sequence[str], key: Sequence[str], weight: str, alias: str
) -> DataFrame:
    """Sum ``weight`` over distinct ``(by, key, weight)`` rows, per ``by``.

    This undoes the fan-out of earlier joins: a key seen many times with one
    weight counts once, a key seen with two weights adds both.  All-null weights
    give null.  Written as distinct + sum, both of which combine map-side.
    """
    return (
        df.select(*dict.fromkeys([*by, *key, weight]))
        .distinct()
        .groupBy(*by)
        .agg(F.sum(weight).alias(alias))
    )


def weighted_geomean(value: str | Column, weight: str | Column) -> Column:
    """``exp(sum(w * ln x) / sum(w))``; null unless the weights sum above 0."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    total_w = F.sum(w)
    return F.when(
        total_w > 0,
        F.exp(F.sum(w.cast("double") * F.ln(v.cast("double"))) / total_w),
    )


def exact_median_1dp(value: str | Column) -> Column:
    """Exact interpolated median rounded half up to one decimal.

    The double median is first fixed to six decimals, so 2.3 and 2.4 give 2.4
    rather than the 2.3499999999999996 that the double carries.
    """
    v = F.col(value) if isinstance(value, str) else value
    med = F.percentile(v.cast("double"), F.lit(0.5))
    return med.cast("decimal(20,6)").cast("decimal(10,1)")


def ordered_join(items: Column, sep: str) -> Column:
    """Join an array of structs (sort fields first, text last) in sort order."""
    return F.array_join(F.transform(F.array_sort(items), lambda s: s["text"]), sep)
