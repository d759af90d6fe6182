"""Typed reading with rejects, snapshots, the input stamp and the slim edition."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from susceptra.plans import jobs
from susceptra.sources.tables import STUDY_TABLES


def test_read_counts_cover_every_table(spark, small_root):
    counts = {r["table_name"]: r for r in jobs.read_study_tables(spark, small_root).collect()}
    assert set(counts) == set(STUDY_TABLES)
    for name, r in counts.items():
        assert r["row_count"] == spark.read.parquet(f"{small_root}/{name}.parquet").count()
        assert r["rejected_rows"] == 0


def test_snapshot_one_row_per_key_and_redacted(spark, odd_root):
    snap = jobs.snapshot_export(spark, odd_root)
    raw = spark.read.parquet(f"{odd_root}/isolates.parquet")
    assert snap.count() == raw.select("iso_name").distinct().count()
    assert snap.where((F.col("genbank_accn") != "***") | (F.col("sra_accn") != "***")).count() == 0
    kept = snap.drop("genbank_accn", "sra_accn").exceptAll(raw.drop("genbank_accn", "sra_accn"))
    assert kept.count() == 0


def test_slim_edition_prunes_in_order(spark, small_root):
    manifest = {r["table_name"]: r for r in jobs.slim_extract(spark, small_root).collect()}
    assert manifest["rx_potency"]["row_count"] == 0
    assert manifest["subject_plasma"]["row_count"] == 0
    mutations = spark.read.parquet(manifest["isolate_mutations"]["path"])
    assert mutations.where(F.col("gene") != "S").count() == 0
    articles = spark.read.parquet(manifest["articles"]["path"])
    results = jobs.susceptibility_results(spark, small_root).select("ref_name")
    invivo = jobs.emergent_mutations(spark, small_root).select("ref_name")
    assert articles.select("ref_name").exceptAll(results.unionByName(invivo).distinct()).count() == 0


def test_release_holds_views_and_variants_edition(spark, small_root):
    editions = {}
    for r in jobs.release_export(spark, small_root).collect():
        editions.setdefault(r["edition"], {})[r["table_name"]] = r
    assert set(editions) == {"full", "slim", "resistance", "variants"}
    assert set(editions["variants"]) == {"variant_consensus", "ref_amino_acid"}
    assert sum(r["row_count"] for r in editions["variants"].values()) == jobs.variants_extract(spark, small_root).count()
    views = {
        "merged_spike_deletions", "combo_spike_isolates", "single_spike_isolates", "variant_isolate_patterns",
        "isolate_classes", "wildtype_infected_plasma", "antibody_pair_view", "susc_results_view",
        "aggregated_vs_individual_results", "susc_results_50_wt", "mutations_with_domain",
        "plasma_infecting_variants", "variant_family_results",
    }
    assert views <= set(editions["full"]) and not views & set(editions["slim"])
    for view in (jobs.susc_results_view, jobs.isolate_classes, jobs.plasma_infecting_variants):
        written = spark.read.parquet(editions["full"][view.__name__]["path"])
        alone = view(spark, small_root)
        assert written.columns == alone.columns and written.count() == alone.count(), view.__name__
