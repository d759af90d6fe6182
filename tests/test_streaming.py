"""Newly landed potency files are cleaned once each, across runs."""

from __future__ import annotations

import os
import tempfile

from susceptra.operators import clean
from susceptra.sources.tables import read_table
from susceptra.streaming.landing import clean_potency_stream


def test_each_landed_file_is_cleaned_once(spark, small_root):
    base = tempfile.mkdtemp(prefix="landing-")
    landing, output, check = (os.path.join(base, p) for p in ("in", "out", "check"))
    potency = read_table(spark, small_root, "rx_potency")
    first, second = potency.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(landing, "batch1"))
    clean_potency_stream(spark, landing + "/*", output, check).awaitTermination()
    second.write.parquet(os.path.join(landing, "batch2"))
    clean_potency_stream(spark, landing + "/*", output, check).awaitTermination()
    # a run with nothing new adds nothing
    clean_potency_stream(spark, landing + "/*", output, check).awaitTermination()
    got = spark.read.parquet(output)
    want = clean.clean_potency(potency)
    assert got.count() == potency.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
