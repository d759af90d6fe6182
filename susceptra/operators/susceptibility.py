"""Susceptibility results: censored fold changes between paired isolates.

Plan shape.  All that decides on a fold lies within one study, so measurements
are shuffled once, by study, together with what is looked up for them (declared
pairs, barred controls, treatment types).  Windows and groups over finer keys then
run where the rows are; joins on those keys would shuffle every measurement again.
A study with more measurements than a task should take is dealt out by treatment.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.aggregates import weighted_geomean
from ..functions.columns import is_titer, round_decimal, safe_ratio
from ..functions.tasks import deal_out

MEASURE = ["ref_name", "rx_name", "iso_name", "potency_type"]
RESULT_KEY = [
    "ref_name", "rx_name", "control_iso_name", "iso_name", "potency_type",
    "control_assay_name", "assay_name",
]
SUSC_COLUMNS = [
    "ref_name", "rx_name", "rx_group", "rx_type", "control_iso_name", "iso_name",
    "section", "fold_cmp", "fold", "potency_type", "control_potency", "potency",
    "potency_unit", "resistance_level", "ineffective", "control_cumulative_count",
    "cumulative_count", "control_assay_name", "assay_name", "date_added",
]


def _prefixed(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in keep])


def assay_sets(potency: DataFrame) -> DataFrame:
    """Assays each (study, treatment, isolate, type) was measured with, any unit."""
    return potency.groupBy(*MEASURE).agg(F.collect_set("assay_name").alias("assays"))


def assays_compatible(c_assay: Column, t_assay: Column, c_set: Column, t_set: Column) -> Column:
    """Equal assays when either side was also measured with the other's assay.

    Without assay metadata every virus type matches, so otherwise any pair passes.
    """
    strict = F.array_contains(t_set, c_assay) | F.array_contains(c_set, t_assay)
    return (c_assay == t_assay) | ~F.coalesce(strict, F.lit(False))


def censoring(potency_type: Column, c_pot, c_lo, c_hi, t_pot, t_lo, t_hi) -> tuple[Column, Column]:
    """(fold_cmp, ineffective) from both sides' detection limits."""
    titer = is_titer(potency_type)
    c_cens = F.when(titer, c_pot <= c_lo).otherwise(c_pot >= c_hi)
    t_cens = F.when(titer, t_pot <= t_lo).otherwise(t_pot >= t_hi)
    cmp = (
        F.when(c_cens & t_cens, F.lit("="))
        .when(~c_cens & t_cens, F.lit(">"))
        .when(c_cens & ~t_cens, F.lit("<"))
        .otherwise(F.lit("="))
    )
    ineffective = (
        F.when(c_cens & t_cens, F.lit("both"))
        .when(~c_cens & t_cens, F.lit("experimental"))
        .when(c_cens & ~t_cens, F.lit("control"))
    )
    return cmp, ineffective


def fold_change(potency_type: Column, control: Column, target: Column) -> Column:
    """Titers: control / target; concentrations: target / control; to one decimal."""
    ratio = F.when(is_titer(potency_type), safe_ratio(control, target)).otherwise(
        safe_ratio(target, control)
    )
    return round_decimal(ratio, 10, 1)


def wildtype_isolates(isolates: DataFrame, variants: DataFrame) -> DataFrame:
    """(iso_name, var_name, is_wt) with is_wt true only for a wild-type variant."""
    wt = variants.where(F.col("as_wildtype") == F.lit(True)).select(
        "var_name", F.lit(True).alias("is_wt")
    )
    # variants is a fixed, small reference table: broadcasting it is bounded.
    return isolates.select("iso_name", "var_name").join(F.broadcast(wt), "var_name", "left").select(
        "iso_name", "var_name", F.coalesce("is_wt", F.lit(False)).alias("is_wt")
    )


def plasma_infections(cp: DataFrame, vp: DataFrame) -> DataFrame:
    """(ref_name, rx_name, infected_var_name) of every classified plasma treatment."""
    return cp.select("ref_name", "rx_name", "infected_var_name").unionByName(
        vp.select("ref_name", "rx_name", "infected_var_name")
    )


#: Measurements that a task takes; studies with more are dealt out in shares.
SHARE_ROWS = 200_000
SHARE = ["ref_name", "share"]


def _by_study(potency: DataFrame, tables: list[DataFrame], share_rows: int) -> DataFrame:
    """The rows of all tables dealt out by study, columns that a table lacks being null.

    Within a large study, rows go to the share of their treatment; those without a
    treatment hold for the whole study and go to each share.
    """
    size = F.ceil(F.count(F.lit(1)) / F.lit(share_rows)).cast("int")
    # at most one study for every share_rows measurements is listed, so this stays small
    large = F.broadcast(potency.groupBy("ref_name").agg(size.alias("shares")).where("shares > 1"))
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    own = F.array(F.pmod(F.hash("rx_name"), "shares"))
    shares = F.when(F.col("shares").isNull(), F.array(F.lit(0))).when(F.col("rx_name").isNull(), F.sequence(F.lit(0), F.col("shares") - 1)).otherwise(own)
    dealt = rows.join(large, "ref_name", "left").select(*rows.columns, F.explode(shares).alias("share"))
    return deal_out(dealt, potency.count() // share_rows, *SHARE)


def _known(column: str, *key: str) -> Column:
    """The value that a looked-up row gives to all rows with its key in its share."""
    return F.first(column, ignorenulls=True).over(Window.partitionBy(*SHARE, *key))


def preferred_controls(potency: DataFrame, plasma_inf: DataFrame, iso_wt: DataFrame, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Per plasma (study, treatment, isolate): is the isolate a preferred control?

    Preferred means wild type or the plasma's infecting variant.  ``has_preferred``
    tells whether the treatment measured any preferred isolate at all.
    """
    key = ["ref_name", "rx_name", "iso_name"]
    measured = potency.select(*key, F.lit(True).alias("measured")).dropna()
    isolates = measured.select("ref_name", "iso_name").distinct().join(iso_wt, "iso_name").select("ref_name", "iso_name", F.struct("var_name", "is_wt").alias("variant"))
    plasma = plasma_inf.dropna(subset=key[:2]).groupBy(*key[:2]).agg(F.collect_set("infected_var_name").alias("infected"))
    rows = _by_study(potency, [measured, isolates, plasma], share_rows)
    rows = rows.withColumn("variant", _known("variant", "iso_name")).where("measured or infected is not null")
    rows = rows.withColumn("infected", _known("infected", "rx_name")).where("measured and infected is not null")
    preferred = F.coalesce(F.col("variant.is_wt"), F.lit(False)) | F.coalesce(F.array_contains("infected", F.col("variant.var_name")), F.lit(False))
    flags = rows.groupBy(*SHARE, *key[1:]).agg(F.bool_or(preferred).alias("preferred"))
    any_preferred = F.bool_or("preferred").over(Window.partitionBy(*SHARE, "rx_name"))
    return flags.select(*key, "preferred", any_preferred.alias("has_preferred"))


def _eligible(preferred: Column, has_preferred: Column) -> Column:
    """Non-plasma rows (no flags) pass; plasma passes on a preferred control or none tested."""
    return preferred.isNull() | preferred | ~has_preferred


#: What is told of a control, and the result columns that need it.
CONTROL_FACTS = {
    "potency": {"fold_cmp", "fold", "ineffective", "control_potency"},
    "potency_lower_limit": {"fold_cmp", "ineffective"},
    "potency_upper_limit": {"fold_cmp", "ineffective"},
    "cumulative_count": {"control_cumulative_count"},
    "date_added": {"date_added"},
}


def linked_results(
    potency: DataFrame, pairs: DataFrame, preferred: DataFrame, types: DataFrame | None = None, share_rows: int = SHARE_ROWS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Fold results of declared pairs measured by the same treatment (all susc columns).

    ``potency`` is the cleaned potency table, ``preferred`` the output of
    :func:`preferred_controls`.  One row per result key; repeated measurement
    keys keep the least row by value.  With ``types``, the output of
    :func:`treatment_types`, results have their rx_type.  With ``columns``, results
    have only these besides their key, and measurements are shuffled without what
    only other columns need.
    """
    wanted = set(SUSC_COLUMNS if columns is None else columns)
    facts = [fact for fact, users in CONTROL_FACTS.items() if users & wanted]
    own = [c for c in ("section", "cumulative_count", "potency") if c in wanted and c not in facts]
    # what changes from row to row stands last, so that shuffled rows compress better
    measured = potency.dropna(subset=MEASURE).select(*MEASURE, "assay_name", "potency_unit", *own, *reversed(facts), F.lit(True).alias("measured"))
    # an isolate takes part once for each of its controls, and once as a control itself
    part = F.explode(F.array(
        F.struct("iso_name", F.struct("control_iso_name", F.lit(False).alias("is_control")).alias("part")),
        F.struct(F.col("control_iso_name").alias("iso_name"), F.struct("control_iso_name", F.lit(True).alias("is_control")).alias("part")),
    )).alias("p")
    declared = pairs.dropna().select("ref_name", part).groupBy("ref_name", "p.iso_name").agg(F.collect_set("p.part").alias("parts"))
    barred = preferred.dropna(subset=MEASURE[:3]).where(~_eligible(F.col("preferred"), F.col("has_preferred"))).select(*MEASURE[:3], F.lit(True).alias("barred"))
    kinds = [] if types is None else [types.dropna()]

    rows = _by_study(potency, [measured, declared, barred, *kinds], share_rows).sortWithinPartitions(*SHARE, "iso_name", "rx_name", "potency_type")
    rows = rows.withColumns({
        "assays": F.collect_set("assay_name").over(Window.partitionBy(*SHARE, "iso_name", "rx_name", "potency_type")),
        "barred": F.bool_or("barred").over(Window.partitionBy(*SHARE, "iso_name", "rx_name")),
        "parts": _known("parts", "iso_name"),
    }).where("measured and parts is not null" if types is None else "measured and parts is not null or rx_type is not null")
    rows = rows.withColumn("part", F.explode_outer("parts")).select("*", "part.*").where("not coalesce(is_control and barred, false)").drop("part", "parts", "barred")

    # a window takes missing units as equal
    same = ["rx_name", "control_iso_name", "potency_type", "potency_unit"]
    controls = F.collect_set(F.when(F.col("is_control"), F.struct("assay_name", "assays", *facts))).over(Window.partitionBy(*SHARE, *same))
    rows = rows.sortWithinPartitions(*SHARE, *same).withColumn("controls", controls)
    if types is not None:
        rows = rows.withColumn("rx_type", _known("rx_type", "rx_name"))
    rows = rows.where("measured and not is_control").withColumn("c", F.explode("controls")).where(
        assays_compatible(F.col("c.assay_name"), F.col("assay_name"), F.col("c.assays"), F.col("assays"))
    )
    ptype = F.col("potency_type")
    cmp, ineffective = censoring(
        ptype,
        F.col("c.potency"), F.col("c.potency_lower_limit"), F.col("c.potency_upper_limit"),
        F.col("potency"), F.col("potency_lower_limit"), F.col("potency_upper_limit"),
    )
    # of repeated keys the least row stays; what few ask for stands last, so that all columns wanted choose the same
    found = {
        "rx_group": F.col("rx_name"),
        **({} if types is None else {"rx_type": F.col("rx_type")}),
        "fold_cmp": cmp,
        "fold": fold_change(ptype, F.col("c.potency"), F.col("potency")),
        "ineffective": ineffective,
        "cumulative_count": F.col("cumulative_count").cast("bigint"),
        "control_cumulative_count": F.col("c.cumulative_count").cast("bigint"),
        "control_potency": F.col("c.potency"),
        "potency": F.col("potency"),
        "potency_unit": F.col("potency_unit"),
        "resistance_level": F.lit(None).cast("string"),
        "section": F.col("section"),
        "date_added": F.col("c.date_added"),
    }
    key = [*SHARE, "rx_name", "control_iso_name", "iso_name", "potency_type", F.col("c.assay_name").alias("control_assay_name"), "assay_name"]
    results = _one_per_key(rows.select(*key, *[value.alias(name) for name, value in found.items() if name in wanted]), ["share", *RESULT_KEY])
    return results.select(*[c for c in SUSC_COLUMNS if c in results.columns])


def _one_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key: the least by value, so reruns pick the same one."""
    rest = [c for c in rows.columns if c not in key]
    if not rest:
        return rows.groupBy(*key).agg(F.count("*").alias("_n")).select(*rows.columns)
    return (
        rows.groupBy(*key)
        .agg(F.min(F.struct(*rest)).alias("_r"))
        .select(*key, *[F.col("_r." + c).alias(c) for c in rest])
        .select(*rows.columns)
    )


def cohort_keys(cp: DataFrame, vp: DataFrame) -> DataFrame:
    """(ref_name, rx_name, rx_group) cohort keys of convalescent and vaccinee plasma."""
    def txt(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    def num(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("0"))

    cpk = cp.select(
        "ref_name", "rx_name",
        F.concat(F.lit("$$cp$$"), txt("infected_var_name"), F.lit("$$"), num("timing"),
                 F.lit("$$"), txt("severity"), F.lit("$$")).alias("rx_group"),
    )
    vpk = vp.select(
        "ref_name", "rx_name",
        F.concat(F.lit("$$vp$$"), txt("infected_var_name"), F.lit("$$"), txt("vaccine_name"),
                 F.lit("$$"), num("timing"), F.lit("$$"), num("dosage"),
                 F.lit("$$")).alias("rx_group"),
    )
    return cpk.unionByName(vpk)


def _pair_edges(pairs: DataFrame) -> DataFrame:
    """Both directions of each declared pair: (ref_name, iso_name, other_iso)."""
    fwd = pairs.select("ref_name", F.col("control_iso_name").alias("iso_name"),
                       F.col("iso_name").alias("other_iso"))
    back = pairs.select("ref_name", "iso_name", F.col("control_iso_name").alias("other_iso"))
    return fwd.unionByName(back).distinct()


UNLINKED_KEY = ["ref_name", "rx_name", "iso_name", "assay_name", "potency_type"]


def unlinked_measurements(
    potency: DataFrame, pairs: DataFrame, plasma: DataFrame, groups: DataFrame, share_rows: int = SHARE_ROWS
) -> DataFrame:
    """Plasma measurements with no paired isolate measured by the same treatment.

    Adds one pass of orphans: rows with a pair whose other isolate this treatment
    lacks but another treatment of the study has among the unlinked rows.
    """
    key = ["ref_name", "rx_name", "iso_name"]
    measured = potency.select(*key, F.lit(True).alias("measured")).dropna()
    plasma_rx = plasma.select("ref_name", "rx_name", F.lit(True).alias("plasma")).dropna().distinct()
    edges = _pair_edges(pairs).dropna().groupBy("ref_name", "iso_name").agg(F.collect_list("other_iso").alias("others"))
    rows = _by_study(potency, [measured, plasma_rx, edges], share_rows)
    rows = rows.withColumn("others", _known("others", "iso_name")).where("measured or plasma")
    rows = rows.withColumn("plasma", _known("plasma", "rx_name")).where("measured and plasma")
    rows = rows.groupBy(*SHARE, "rx_name", "iso_name").agg(F.first("others").alias("others")).withColumn("other_iso", F.explode_outer("others")).drop("others")

    # a treatment that measured both isolates of a pair has a row for each
    rows = rows.withColumns({"low": F.least("iso_name", "other_iso"), "high": F.greatest("iso_name", "other_iso")})
    pair = Window.partitionBy(*SHARE, "rx_name", "low", "high")
    both = F.col("other_iso").isNotNull() & ((F.min("iso_name").over(pair) != F.max("iso_name").over(pair)) | (F.col("iso_name") == F.col("other_iso")))
    rows = rows.withColumn("both", both)
    unlinked = rows.groupBy(*SHARE, "rx_name", "iso_name").agg(F.bool_or("both").alias("linked")).where("not linked").select(*key)

    holders = unlinked.groupBy("ref_name", F.col("iso_name").alias("other_iso")).agg(
        F.min("rx_name").alias("min_rx"), F.max("rx_name").alias("max_rx")
    )
    orphans = (
        rows.where("not both and other_iso is not null").select(*key, "other_iso").join(holders, ["ref_name", "other_iso"])
        .where((F.col("min_rx") != F.col("rx_name")) | (F.col("max_rx") != F.col("rx_name")))
        .select(*key)
    )
    ineffective = F.col("potency") <= F.col("potency_lower_limit")
    found = potency.join(unlinked.unionByName(orphans).distinct(), key, "left_semi").join(groups, key[:2], "left").select(
        *key[:2], "rx_group", "iso_name", "assay_name", "potency_type",
        "potency", "cumulative_count", ineffective.alias("ineffective"), "potency_unit", "section", "date_added",
    )
    return _one_per_key(found, UNLINKED_KEY)


def cohort_potency(unlinked: DataFrame) -> DataFrame:
    """Count-weighted geometric mean potency of each cohort at each isolate, assay and type.

    Every unlinked row of a cohort is a member once.  A member without a positive
    potency has no logarithm, so its cohort has no mean.  The unit is that of all
    members, or null if they differ.
    """
    w = F.col("cumulative_count")
    sound = F.count_if(F.coalesce(F.col("potency") <= 0, F.lit(True))) == 0
    unit = F.coalesce("potency_unit", F.lit(""))
    return unlinked.where(F.col("rx_group").isNotNull()).groupBy(*COHORT_SIDE).agg(
        round_decimal(F.when(sound, weighted_geomean("potency", w)), 10, 3).alias("potency"),
        F.sum(w).cast("bigint").alias("cumulative_count"),
        F.when(F.min(unit) == F.max(unit), F.max("potency_unit")).alias("potency_unit"),
    )


COHORT_SIDE = ["ref_name", "rx_group", "iso_name", "assay_name", "potency_type"]


def cohort_results(
    potency: DataFrame, pairs: DataFrame, unlinked: DataFrame, preferred: DataFrame
) -> DataFrame:
    """Fold results between pooled cohorts of unlinked plasma (all susc columns).

    Each side is first reduced to distinct (cohort, isolate, assay, type, member's
    assay set) with the latest control date or the target sections, so the pairing
    never multiplies cohort members against each other.  ``potency`` only tells
    with which assays a member was measured.
    """
    members = unlinked.where(F.col("rx_group").isNotNull()).join(assay_sets(potency), MEASURE)
    pref = preferred.select("ref_name", "rx_name", "iso_name", "preferred", "has_preferred")
    ctl_members = members.join(pref, ["ref_name", "rx_name", "iso_name"], "left").where(
        _eligible(F.col("preferred"), F.col("has_preferred"))
    )
    side_key = [*COHORT_SIDE, "assays"]
    ctl = ctl_members.groupBy(*side_key).agg(F.max("date_added").alias("date_added"))
    tgt = members.groupBy(*side_key).agg(F.collect_set("section").alias("sections"))
    ctl = _prefixed(ctl, "c_", side_key + ["date_added"])
    tgt = _prefixed(tgt, "t_", side_key + ["sections"]).join(
        pairs.select(
            F.col("ref_name").alias("t_ref_name"),
            F.col("iso_name").alias("t_iso_name"),
            "control_iso_name",
        ),
        ["t_ref_name", "t_iso_name"],
    )
    cond = [
        tgt.t_ref_name == ctl.c_ref_name,
        tgt.t_rx_group == ctl.c_rx_group,
        tgt.control_iso_name == ctl.c_iso_name,
        tgt.t_potency_type == ctl.c_potency_type,
    ]
    joined = tgt.join(ctl, cond).where(
        assays_compatible(F.col("c_assay_name"), F.col("t_assay_name"), F.col("c_assays"), F.col("t_assays"))
    )
    gkey = [
        F.col("t_ref_name").alias("ref_name"),
        F.col("t_rx_group").alias("rx_group"),
        F.col("control_iso_name"),
        F.col("t_iso_name").alias("iso_name"),
        F.col("t_potency_type").alias("potency_type"),
        F.col("c_assay_name").alias("control_assay_name"),
        F.col("t_assay_name").alias("assay_name"),
    ]
    grouped = joined.groupBy(*gkey).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("t_sections")))).alias("sections"),
        F.max("c_date_added").alias("date_added"),
    )
    acc = cohort_potency(unlinked)
    control = acc.drop("potency_unit").withColumnsRenamed({
        "iso_name": "control_iso_name", "assay_name": "control_assay_name",
        "potency": "control_potency", "cumulative_count": "control_cumulative_count",
    })
    out = grouped.join(
        control, ["ref_name", "rx_group", "potency_type", "control_iso_name", "control_assay_name"], "left"
    ).join(acc, COHORT_SIDE, "left")
    ptype = F.col("potency_type")
    return out.select(
        "ref_name",
        F.lit(None).cast("string").alias("rx_name"),
        "rx_group",
        F.when(F.col("rx_group").startswith("$$cp$$"), F.lit("conv-plasma"))
        .when(F.col("rx_group").startswith("$$vp$$"), F.lit("vacc-plasma"))
        .alias("rx_type"),
        "control_iso_name",
        "iso_name",
        F.when(F.size("sections") > 0, F.array_join("sections", "; ")).alias("section"),
        F.lit("=").alias("fold_cmp"),
        fold_change(ptype, F.col("control_potency"), F.col("potency")).alias("fold"),
        "potency_type",
        "control_potency",
        "potency",
        "potency_unit",
        F.lit(None).cast("string").alias("resistance_level"),
        F.lit(None).cast("string").alias("ineffective"),
        "control_cumulative_count",
        "cumulative_count",
        "control_assay_name",
        "assay_name",
        "date_added",
    )


def treatment_types(antibody_rx: DataFrame, cp: DataFrame, vp: DataFrame, treatments: DataFrame) -> DataFrame:
    """rx_type of each treatment by first match: antibody, conv-plasma, vacc-plasma."""
    ab = antibody_rx.select("ref_name", "rx_name").distinct().withColumn("is_ab", F.lit(True))
    c = cp.select("ref_name", "rx_name").distinct().withColumn("is_cp", F.lit(True))
    v = vp.select("ref_name", "rx_name").distinct().withColumn("is_vp", F.lit(True))
    t = treatments.join(ab, ["ref_name", "rx_name"], "left").join(
        c, ["ref_name", "rx_name"], "left"
    ).join(v, ["ref_name", "rx_name"], "left")
    return t.select(
        "ref_name",
        "rx_name",
        F.when(F.col("is_ab"), F.lit("antibody"))
        .when(F.col("is_cp"), F.lit("conv-plasma"))
        .when(F.col("is_vp"), F.lit("vacc-plasma"))
        .alias("rx_type"),
    )


def reported_results(reported: DataFrame, types: DataFrame, drug_treatments: DataFrame) -> DataFrame:
    """Folds as authors report them, as results without potencies.

    The first of these types counts: enzyme kinetics, antibody, compound, plasma.
    """
    compound = drug_treatments.select("ref_name", "rx_name", F.lit(True).alias("_compound")).distinct()
    kind = (
        F.when((F.col("potency_type") == "Kcat/Km") & (F.col("virus_type") == "enzyme"), "enzyme-kinetics")
        .when(F.col("rx_type") == "antibody", "antibody").when(F.col("_compound"), "compound").otherwise(F.col("rx_type"))
    )
    rows = reported.join(types, ["ref_name", "rx_name"], "left").join(compound, ["ref_name", "rx_name"], "left")
    count = F.col("cumulative_count").cast("bigint")
    return rows.withColumns({
        "rx_type": kind, "rx_group": F.col("rx_name"), "control_potency": F.lit(None).cast("decimal(10,3)"), "potency": F.lit(None).cast("decimal(10,3)"),
        "potency_unit": F.lit(None).cast("string"), "control_cumulative_count": count, "cumulative_count": count, "control_assay_name": F.col("assay_name"),
    }).select(*SUSC_COLUMNS)


def drop_inactive_antibodies(results: DataFrame) -> DataFrame:
    """Remove antibody rows that failed on the control or on both sides; nulls stay."""
    bad = (F.col("rx_type") == F.lit("antibody")) & F.col("ineffective").isin("both", "control")
    return results.where(~F.coalesce(bad, F.lit(False)))


def uncovered_measurements(
    potency: DataFrame, results: DataFrame, unlinked: DataFrame
) -> DataFrame:
    """(study, treatment, isolate) measurements that reached no linked or cohort result."""
    measured = potency.select("ref_name", "rx_name", "iso_name").distinct()
    linked = results.where(F.col("rx_name").isNotNull())
    by_rx = linked.select("ref_name", "rx_name", F.col("control_iso_name").alias("iso_name")).unionByName(
        linked.select("ref_name", "rx_name", "iso_name")
    )
    cohort = results.where(F.col("rx_name").isNull())
    by_group = cohort.select("ref_name", "rx_group", F.col("control_iso_name").alias("iso_name")).unionByName(
        cohort.select("ref_name", "rx_group", "iso_name")
    ).distinct()
    by_member = unlinked.select("ref_name", "rx_name", "rx_group", "iso_name").join(
        by_group, ["ref_name", "rx_group", "iso_name"], "left_semi"
    ).select("ref_name", "rx_name", "iso_name")
    covered = by_rx.unionByName(by_member).distinct()
    return measured.join(covered, ["ref_name", "rx_name", "iso_name"], "left_anti")
