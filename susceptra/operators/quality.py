"""Data-quality rules.  Each returns violations as (rule, severity, table_name, row_key, detail).

Rules never abort: they report every violation so a validation run lists all
problems at once.  A rule whose test is null passes, as a SQL CHECK would.
Every rule is a scan plus grouped facts or semi/anti joins on full keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import join_key

VIOLATION_COLUMNS = ["rule", "severity", "table_name", "row_key", "detail"]
POTENCY_KEY = ["ref_name", "rx_name", "iso_name", "assay_name", "potency_type"]
CONCENTRATION_UNITS = ("ng/ml", "µM", "pM", "nM")


def violations(df: DataFrame, rule: str, severity: str, table: str, key: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        F.lit(table).alias("table_name"),
        key.alias("row_key"),
        detail.cast("string").alias("detail"),
    )


def check_potency_values(potency: DataFrame) -> DataFrame:
    """Potency missing or not positive; every offending row is reported."""
    bad = potency.where(F.col("potency").isNull() | (F.col("potency") <= 0))
    return violations(
        bad, "potency_positive", "error", "rx_potency", join_key(*POTENCY_KEY),
        F.concat(F.lit("potency="), F.coalesce(F.col("potency").cast("string"), F.lit("null"))),
    )


def check_limits_and_units(potency: DataFrame) -> DataFrame:
    """Detection limits and unit must fit the potency type's family."""
    t, unit = F.col("potency_type"), F.col("potency_unit")
    lo, hi = F.col("potency_lower_limit"), F.col("potency_upper_limit")

    def fails(test: Column) -> Column:
        return F.coalesce(test, F.lit(False))

    nt = t.startswith("NT") & (fails(lo.isNull()) | fails(unit.isNotNull()))
    conc = (t.startswith("IC") | t.startswith("EC") | t.startswith("RC")) & (
        fails(hi.isNull()) | fails(~unit.isin(*CONCENTRATION_UNITS))
    )
    nc = t.startswith("NC") & (fails(lo.isNull()) | fails(unit != F.lit("percent")))
    bad = potency.where(fails(nt) | fails(conc) | fails(nc))
    detail = F.concat_ws(
        " ",
        F.concat(F.lit("type="), t),
        F.concat(F.lit("lower="), F.coalesce(lo.cast("string"), F.lit("null"))),
        F.concat(F.lit("upper="), F.coalesce(hi.cast("string"), F.lit("null"))),
        F.concat(F.lit("unit="), F.coalesce(unit, F.lit("null"))),
    )
    return violations(bad, "limits_units", "error", "rx_potency", join_key(*POTENCY_KEY), detail)


def check_dose_order(vaccines: DataFrame) -> DataFrame:
    """A dose must be strictly later than every lower-numbered dose; two on one date fail."""
    subject = ["ref_name", "subject_name"]
    earlier = Window.partitionBy(*subject).orderBy("dosage").rangeBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(*subject, "vaccination_date")
    v = vaccines.select(
        *subject, "dosage", "vaccination_date",
        F.max("vaccination_date").over(earlier).alias("latest_earlier"),
        F.count(F.lit(1)).over(same_day).alias("same_day"),
    )
    bad = v.where(
        F.coalesce(F.col("latest_earlier") >= F.col("vaccination_date"), F.lit(False))
        | (F.col("same_day") > 1)
    )
    return violations(
        bad, "dose_order", "error", "subject_vaccines", join_key(*subject, "dosage"),
        F.concat(F.lit("date="), F.col("vaccination_date").cast("string")),
    )


def _first_event_dates(events: DataFrame, date_col: str) -> DataFrame:
    return (
        events.where(F.col(date_col).isNotNull())
        .groupBy("ref_name", "subject_name")
        .agg(F.min(date_col).alias("first_" + date_col))
    )


def check_plasma_timeline(plasma: DataFrame, infections: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Plasma collected before any infection or dose of its subject (same day passes)."""
    subject = ["ref_name", "subject_name"]
    p = plasma.select("ref_name", "subject_name", "rx_name", "collection_date").distinct()
    p = p.join(_first_event_dates(infections, "infection_date"), subject, "left").join(
        _first_event_dates(vaccines, "vaccination_date"), subject, "left"
    )
    ok = F.coalesce(F.col("first_infection_date") <= F.col("collection_date"), F.lit(False)) | F.coalesce(
        F.col("first_vaccination_date") <= F.col("collection_date"), F.lit(False)
    )
    bad = p.where(~ok)
    return violations(
        bad, "plasma_after_event", "error", "subject_plasma", join_key("ref_name", "rx_name"),
        F.concat(F.lit("collected="), F.col("collection_date").cast("string")),
    )


def check_isolate_timeline(samples: DataFrame, infections: DataFrame) -> DataFrame:
    """In-vivo samples collected before any infection of their subject."""
    s = samples.select("ref_name", "subject_name", "iso_name", "collection_date").distinct()
    s = s.join(_first_event_dates(infections, "infection_date"), ["ref_name", "subject_name"], "left")
    bad = s.where(~F.coalesce(F.col("first_infection_date") <= F.col("collection_date"), F.lit(False)))
    return violations(
        bad, "isolate_after_infection", "error", "subject_isolates", F.col("iso_name"),
        F.concat(F.lit("collected="), F.col("collection_date").cast("string")),
    )


def check_events_followed(
    infections: DataFrame, vaccines: DataFrame, plasma: DataFrame, samples: DataFrame
) -> DataFrame:
    """Infections and doses with no plasma or isolate sample of the subject on or after them.

    One latest-sample date per subject is joined to the events, so the test is a
    comparison, not a search.  An event without a date has nothing after it.
    """
    subject = ["ref_name", "subject_name"]
    last = (
        plasma.select(*subject, "collection_date")
        .unionByName(samples.select(*subject, "collection_date"))
        .groupBy(*subject)
        .agg(F.max("collection_date").alias("last_sample"))
    )
    parts = []
    for events, date_col, table, rule in (
        (infections, "infection_date", "subject_infections", "infection_followed_by_sample"),
        (vaccines, "vaccination_date", "subject_vaccines", "dose_followed_by_sample"),
    ):
        e = events.join(last, subject, "left")
        bad = e.where(~F.coalesce(F.col(date_col) <= F.col("last_sample"), F.lit(False)))
        parts.append(violations(
            bad, rule, "error", table, join_key("ref_name", "subject_name"),
            F.concat(F.lit(date_col + "="), F.coalesce(F.col(date_col).cast("string"), F.lit("null")),
                     F.lit(" last_sample="), F.coalesce(F.col("last_sample").cast("string"), F.lit("null"))),
        ))
    return parts[0].unionByName(parts[1])


def check_rows(variants: DataFrame, results: DataFrame) -> DataFrame:
    """Row rules: no variant name starts with '_', every result has a treatment type."""
    bad_var = variants.where(F.col("var_name").startswith("_"))
    untyped = results.where(F.col("rx_type").isNull())
    return violations(
        bad_var, "variant_name", "error", "variants", F.col("var_name"), F.lit("starts with '_'")
    ).unionByName(violations(
        untyped, "result_type", "error", "susc_results",
        join_key("ref_name", "rx_group", "control_iso_name", "iso_name", "potency_type",
                 "control_assay_name", "assay_name"),
        F.lit("rx_type is null"),
    ))


# Declared value domains of enumerated columns.
AMINO_ACIDS = (
    "A", "C", "D", "E", "F", "G", "H", "I", "K", "L", "M", "N", "P", "Q", "R", "S", "T", "V",
    "W", "Y", "X", "stop", "del", "ins",
)
COMPARATORS = ("=", ">", "<", "~")
SEVERITIES = ("Asymptomatic", "Mild", "Moderate", "Severe", "Hospitalized", "Non-Hospitalized")
IMMUNE_STATUSES = ("HIV", "Primary", "Medical", "Unknown", "None")
ISOLATE_SOURCES = (
    "NP", "ETA", "BAL", "OP", "LT", "AN", "CNTS", "Respiratory", "Plasma", "Saliva", "Stool",
    "Sputum", "Throat", "Urine", "Unknown", "Pending",
)
POTENCY_TYPES = (
    "NT50", "NT80", "NT90", "NT100", "IC50", "IC80", "IC90", "IC100", "EC50", "EC90", "RC50",
    "NC20", "NC", "Ki", "Kcat/Km",
)
POTENCY_UNITS = (
    "ng/ml", "µM", "pM", "nM", "percent", "IU/ml", "s⁻¹µM⁻¹", "s⁻¹M⁻¹", "min⁻¹µM⁻¹", "min⁻¹M⁻¹",
)


def check_domain(df: DataFrame, table: str, column: str, allowed: Sequence[str], key: Column) -> DataFrame:
    """Values of an enumerated column outside its domain; nulls pass."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
    return violations(
        bad, f"domain_{column}", "error", table, key,
        F.concat(F.lit(column + "="), F.col(column).cast("string")),
    )


def check_domains(
    potency: DataFrame, mutations: DataFrame, plasma: DataFrame, infections: DataFrame,
    vaccines: DataFrame, samples: DataFrame,
) -> DataFrame:
    """Every enumerated column of the cleaned tables against its declared domain."""
    subject = join_key("ref_name", "subject_name")
    parts = [
        check_domain(potency, "rx_potency", "potency_type", POTENCY_TYPES, join_key(*POTENCY_KEY)),
        check_domain(potency, "rx_potency", "potency_unit", POTENCY_UNITS, join_key(*POTENCY_KEY)),
        check_domain(mutations, "isolate_mutations", "amino_acid", AMINO_ACIDS,
                     join_key("iso_name", "gene", "position")),
        check_domain(plasma, "subject_plasma", "collection_date_cmp", COMPARATORS, join_key("ref_name", "rx_name")),
        check_domain(infections, "subject_infections", "infection_date_cmp", COMPARATORS, subject),
        check_domain(infections, "subject_infections", "severity", SEVERITIES, subject),
        check_domain(infections, "subject_infections", "immune_status", IMMUNE_STATUSES, subject),
        check_domain(vaccines, "subject_vaccines", "vaccination_date_cmp", COMPARATORS, subject),
        check_domain(samples, "subject_isolates", "collection_date_cmp", COMPARATORS, F.col("iso_name")),
        check_domain(samples, "subject_isolates", "iso_source", ISOLATE_SOURCES, F.col("iso_name")),
    ]
    return union_all(parts)


def check_isolates_declared(potency: DataFrame, pairs: DataFrame, unpaired: DataFrame | None = None) -> DataFrame:
    """Measured isolates of a study that are in none of its pairs and not declared unpaired."""
    measured = potency.select("ref_name", "iso_name").distinct()
    declared = pairs.select("ref_name", F.col("control_iso_name").alias("iso_name")).unionByName(
        pairs.select("ref_name", "iso_name")
    )
    if unpaired is not None:
        declared = declared.unionByName(unpaired.select("ref_name", "iso_name"))
    bad = measured.join(declared.distinct(), ["ref_name", "iso_name"], "left_anti")
    return violations(
        bad, "isolate_declared", "error", "rx_potency", join_key("ref_name", "iso_name"),
        F.lit("not in any pair of the study"),
    )


def check_potency_types(potency: DataFrame, rx_antibodies: DataFrame, plasma: DataFrame) -> DataFrame:
    """Antibodies must use IC* types; plasma must use NT* or NC* types."""
    types = potency.select("ref_name", "rx_name", "potency_type").distinct()
    t = F.col("potency_type")
    ab = types.join(rx_antibodies.select("ref_name", "rx_name").distinct(), ["ref_name", "rx_name"], "left_semi").where(
        ~F.coalesce(t.startswith("IC"), F.lit(False))
    ).withColumn("detail", F.lit("antibody measurement not IC*"))
    pl = types.join(plasma.select("ref_name", "rx_name").distinct(), ["ref_name", "rx_name"], "left_semi").where(
        ~F.coalesce(t.startswith("NT") | t.startswith("NC"), F.lit(False))
    ).withColumn("detail", F.lit("plasma measurement not NT* or NC*"))
    bad = ab.unionByName(pl).groupBy("ref_name", "rx_name", "potency_type").agg(
        F.array_join(F.array_sort(F.collect_set("detail")), "; ").alias("detail")
    )
    return violations(
        bad, "potency_type_kind", "error", "rx_potency",
        join_key("ref_name", "rx_name", "potency_type"), F.col("detail"),
    )


def check_keys(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Primary-key values that occur more than once, one row per value."""
    out = None
    for name, (df, key) in tables.items():
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        v = violations(dup, "primary_key", "error", name, join_key(*key),
                       F.concat(F.lit("count="), F.col("n").cast("string")))
        out = v if out is None else out.unionByName(v)
    return out


def check_foreign_keys(refs: Sequence[tuple[str, DataFrame, Sequence[str], DataFrame, Sequence[str]]]) -> DataFrame:
    """References to missing parent rows; a reference with a null part is skipped.

    ``refs`` lists (table name, child, child columns, parent, parent columns).
    """
    out = None
    for name, child, ccols, parent, pcols in refs:
        c = child.select(*[F.col(a).alias(f"k{i}") for i, a in enumerate(ccols)])
        for i in range(len(ccols)):
            c = c.where(F.col(f"k{i}").isNotNull())
        p = parent.select(*[F.col(b).alias(f"k{i}") for i, b in enumerate(pcols)]).distinct()
        keys = [f"k{i}" for i in range(len(ccols))]
        missing = c.distinct().join(p, keys, "left_anti")
        target = "(" + ", ".join(pcols) + ")"
        v = violations(
            missing, "foreign_key", "error", name, join_key(*keys),
            F.lit(f"{', '.join(ccols)} -> missing {target}"),
        )
        out = v if out is None else out.unionByName(v)
    return out


def check_coverage(uncovered: DataFrame) -> DataFrame:
    return violations(
        uncovered, "coverage", "error", "rx_potency", join_key("ref_name", "rx_name", "iso_name"),
        F.lit("no linked or cohort result"),
    )


def warn_signature_conflicts(pair_signatures: DataFrame, isolates: DataFrame) -> DataFrame:
    """A non-null signature shared by isolates of several variant names (null is a name)."""
    s = pair_signatures.where(F.col("iso_aggkey").isNotNull()).select("gene", "iso_aggkey", "iso_name").distinct()
    s = s.join(isolates.select("iso_name", "var_name"), "iso_name", "left")
    name = F.coalesce(F.col("var_name"), F.lit("null"))
    g = s.groupBy("gene", "iso_aggkey").agg(
        F.count_distinct(name).alias("n"), F.array_sort(F.collect_set(name)).alias("names")
    ).where(F.col("n") > 1)
    return violations(
        g, "signature_conflict", "warning", "isolate_pairs", join_key("gene", "iso_aggkey"),
        F.array_join("names", ", "),
    )


def warn_unused_plasma(plasma: DataFrame, potency: DataFrame) -> DataFrame:
    """Plasma samples of a study used in no measurement."""
    p = plasma.select("ref_name", "rx_name").distinct()
    unused = p.join(potency.select("ref_name", "rx_name").distinct(), ["ref_name", "rx_name"], "left_anti")
    return violations(
        unused, "unused_plasma", "warning", "subject_plasma", join_key("ref_name", "rx_name"),
        F.lit("no measurement"),
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = None
    for p in parts:
        p = p.select(*VIOLATION_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


# Variants that name an infection but never a measured isolate.
INFECTION_ONLY_VARIANTS = ("B.1.177.75", "B.1.160", "D.2", "L452R variants", "Unknown variant")
# The variant that is its own reference and has no consensus of its own.
REFERENCE_VARIANT = "B"


def check_variants(
    isolates: DataFrame, variants: DataFrame, potency: DataFrame, folds: DataFrame, consensus: DataFrame
) -> DataFrame:
    """Measured isolates of infection-only variants, and variants marked as having a consensus that have none."""
    measured = potency.select("iso_name").union(folds.select("iso_name")).union(folds.select("control_iso_name"))
    wrong = isolates.where(F.col("var_name").isin(*INFECTION_ONLY_VARIANTS)).join(measured, "iso_name", "left_semi")
    marked = variants.where(F.col("consensus_availability") & (F.col("var_name") != REFERENCE_VARIANT))
    missing = marked.join(consensus.select("var_name"), "var_name", "left_anti")
    return violations(
        wrong, "infection_only_variant", "error", "isolates", F.col("iso_name"),
        F.concat(F.lit("measured isolate of "), F.col("var_name")),
    ).unionByName(violations(
        missing, "consensus_missing", "error", "variants", F.col("var_name"), F.lit("marked as having a consensus, but has none"),
    ))
