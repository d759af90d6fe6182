"""Fitness evidence on hand-built enzyme-kinetics results."""

from __future__ import annotations

from decimal import Decimal

from susceptra.operators import resistance


def test_fitness_is_median_over_single_mutation_targets(spark):
    results = spark.createDataFrame([
        ("i1", Decimal("2.3")), ("i2", Decimal("2.4")), ("i1", None),
        ("i3", Decimal("9.0")),   # two mutations: not counted
    ], "iso_name string, fold decimal(10,1)")
    signatures = spark.createDataFrame([
        ("i1", "_3CLpro", 1), ("i2", "_3CLpro", 1), ("i3", "_3CLpro", 2),
    ], "iso_name string, gene string, num_mutations int")
    mutations = spark.createDataFrame([
        ("i1", "_3CLpro", 166, "V"), ("i2", "_3CLpro", 166, "V"), ("i3", "_3CLpro", 166, "V"),
        ("i3", "_3CLpro", 50, "L"), ("i1", "S", 501, "Y"),
    ], "iso_name string, gene string, position int, amino_acid string")
    rows = [tuple(r) for r in resistance.median_fitness(results, signatures, mutations).collect()]
    # the median of 2.3 and 2.4 is 2.35, which rounds half up to 2.4
    assert rows == [("_3CLpro", 166, "V", "FITNESS", "2.4")]
