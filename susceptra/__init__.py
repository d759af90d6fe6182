"""susceptra: a Spark-native build of antiviral susceptibility and resistance tables.

The package turns curated study tables (potency measurements, isolate pairs,
mutations, plasma donors and their timelines) into derived analysis tables:
censored fold changes, mutation signatures, resistance calls, a multi-dimensional
summary lattice, analyst views, data-quality reports and release extracts.

Layout:
    sources/    reading landed tables, writing snapshots and extracts
    functions/  reusable column expressions and aggregates
    operators/  DataFrame -> DataFrame transformations, one module per area
    plans/      jobs of (spark, root) that wire operators over a table folder
    streaming/  incremental landing of study files
"""

__version__ = "0.1.0"
