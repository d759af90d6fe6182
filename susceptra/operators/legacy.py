"""Legacy subject event logs reshaped into the subject timeline tables.

Older studies recorded each subject as one event log: infections, sample
draws ("isolation"), isolates and vaccine doses, in file order, with a
severity written on infections.  These jobs route the log into the timeline
tables, attach plasma treatments by (study, subject, date), and turn
severities into episodes.

Every window is per subject, and a subject's log is bounded by the events of one
person, so no window holds a study or a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUBJECT = ["ref_name", "subject_name"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))


def is_infection() -> Column:
    return F.col("event") == F.lit("infection")


def is_plasma_draw() -> Column:
    return ((F.col("event") == F.lit("isolation")) & _blank("iso_name")) | F.col("event").endswith("dose isolation")


def is_isolate() -> Column:
    return (F.col("event") == F.lit("isolation")) & ~_blank("iso_name")


def is_dose() -> Column:
    return F.col("event").endswith("dose") & ~F.col("event").endswith("dose isolation")


def of_dose() -> Column:
    """A dose, or a sample drawn after one: any event that starts with an ordinal and 'dose'."""
    return F.coalesce(F.col("event").rlike(r"^\d+(st|nd|rd|th) dose\b"), F.lit(False))


def dose_number() -> Column:
    return F.expr(r"try_cast(regexp_extract(event, '^\\d+', 0) AS INT)")


def split_history(history: DataFrame, plasma_lists: DataFrame, isolates: DataFrame) -> dict[str, DataFrame]:
    """Route an event log into infections, plasma, isolates and doses, with unmatched reports.

    ``history``: ref_name, subject_name, seq (file order), event, event_date_cmp,
    event_date, iso_name, vaccine_name, location, severity.  ``plasma_lists``:
    ref_name, subject_name, rx_name, collection_date, cumulative_group.  A plasma
    draw takes the list entries of its (study, subject, date); when several draws
    share that key only the first in file order does, the others stay without a
    treatment and are reported, as are list entries no draw took.
    """
    var = isolates.where(~_blank("var_name")).select("iso_name", F.col("var_name").alias("_var"))
    inf = history.where(is_infection()).join(var, "iso_name", "left").select(
        *SUBJECT,
        F.col("event_date_cmp").alias("infection_date_cmp"),
        F.col("event_date").alias("infection_date"),
        F.coalesce(F.col("_var"), F.col("iso_name")).alias("infected_var_name"),
        "location",
        F.lit(None).cast("string").alias("section"),
    )
    draws = history.where(is_plasma_draw()).withColumn(
        "_first", F.row_number().over(Window.partitionBy(*SUBJECT, "event_date").orderBy("seq")) == 1
    )
    lists = plasma_lists.select(
        F.col("ref_name").alias("_l_ref"), F.col("subject_name").alias("_l_subject"),
        F.col("collection_date").alias("_l_date"), F.col("rx_name").alias("_l_rx"),
        F.col("cumulative_group").alias("_l_group"), F.lit(True).alias("_listed"),
    )
    joined = draws.join(
        lists, (F.col("ref_name") == F.col("_l_ref")) & (F.col("subject_name") == F.col("_l_subject"))
        & (F.col("event_date") == F.col("_l_date")) & F.col("_first"), "left",
    ).withColumnRenamed("_l_rx", "rx_name").withColumnRenamed("_l_group", "cumulative_group")
    plasma = joined.select(
        *SUBJECT, "rx_name",
        F.col("event_date_cmp").alias("collection_date_cmp"),
        F.col("event_date").alias("collection_date"),
        "location", "cumulative_group",
        F.lit(None).cast("string").alias("section"),
    )
    iso = history.where(is_isolate()).select(
        *SUBJECT,
        F.col("event_date_cmp").alias("collection_date_cmp"),
        F.col("event_date").alias("collection_date"),
        "iso_name",
        F.lit(None).cast("string").alias("iso_source"),
        F.lit(None).cast("string").alias("iso_culture"),
        "location",
        F.lit(None).cast("string").alias("section"),
    )
    doses = history.where(is_dose()).select(
        *SUBJECT,
        F.col("event_date_cmp").alias("vaccination_date_cmp"),
        F.col("event_date").alias("vaccination_date"),
        "vaccine_name",
        dose_number().alias("dosage"),
        "location",
        F.lit(None).cast("string").alias("section"),
    )
    unmatched_draws = joined.where(F.col("_listed").isNull()).select(
        *SUBJECT, "event_date", F.lit("plasma draw without a listed treatment").alias("problem")
    )
    taken = draws.where("_first").select(
        F.col("ref_name").alias("_l_ref"), F.col("subject_name").alias("_l_subject"),
        F.col("event_date").alias("_l_date"),
    )
    unmatched_lists = lists.join(taken, ["_l_ref", "_l_subject", "_l_date"], "left_anti").select(
        F.col("_l_ref").alias("ref_name"), F.col("_l_subject").alias("subject_name"),
        F.col("_l_date").alias("event_date"),
        F.concat(F.lit("listed treatment without a draw: "), F.col("_l_rx")).alias("problem"),
    )
    return {
        "subject_infections": inf,
        "subject_plasma": plasma,
        "subject_isolates": iso,
        "subject_vaccines": doses,
        "unmatched": unmatched_draws.unionByName(unmatched_lists),
    }


def tagged_parts(parts: dict[str, DataFrame]) -> DataFrame:
    """Several tables as one: table_name, and every column that any of them has."""
    out = None
    for name, part in parts.items():
        rows = part.withColumn("table_name", F.lit(name))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("table_name", *[c for c in out.columns if c != "table_name"])


def severity_episodes(history: DataFrame) -> DataFrame:
    """Episodes opened by infections with a severity, in file order per subject.

    An episode ends at the last sample draw, isolate or dose before the next
    episode of the subject opens; an infection without a severity neither
    opens nor closes one.  An episode with no later event has no end.
    """
    opens = is_infection() & ~_blank("severity")
    closes = is_plasma_draw() | is_isolate() | is_dose()
    w = Window.partitionBy(*SUBJECT).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = history.withColumn("episode", F.sum(F.when(opens, 1).otherwise(0)).over(w)).where(
        F.col("episode") > 0
    )
    return numbered.groupBy(*SUBJECT, "episode").agg(
        F.max_by(F.struct(F.col("event_date_cmp").alias("cmp"), F.col("event_date").alias("date"),
                          F.col("severity").alias("severity")), F.when(opens, F.col("seq"))).alias("start"),
        F.max_by(F.struct(F.col("event_date_cmp").alias("cmp"), F.col("event_date").alias("date")),
                 F.when(closes, F.col("seq"))).alias("end"),
    ).select(
        *SUBJECT, "episode",
        F.col("start.cmp").alias("start_date_cmp"), F.col("start.date").alias("start_date"),
        F.col("end.cmp").alias("end_date_cmp"), F.col("end.date").alias("end_date"),
        F.col("start.severity").alias("severity"),
    )


def assign_severity(infections: DataFrame, episodes: DataFrame) -> DataFrame:
    """Infections with the severity of the latest episode whose closed interval holds their date.

    Infections no episode covers keep their own severity.  Repeated identical
    infection rows are numbered first, so each keeps its own row.
    """
    cols = infections.columns
    e = episodes.select(*[F.col(c).alias("_e_" + c) for c in SUBJECT], "start_date", "end_date",
                        F.col("severity").alias("_sev"))
    i = infections.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*cols).orderBy(*[F.col(c) for c in SUBJECT]))
    )
    cond = (
        (i.ref_name == e._e_ref_name) & (i.subject_name == e._e_subject_name)
        & (i.infection_date >= e.start_date) & (i.infection_date <= e.end_date)
    )
    own = F.col("severity") if "severity" in cols else F.lit(None).cast("string")
    return i.join(e, cond, "left").groupBy(*cols, "_copy").agg(
        F.max_by("_sev", F.struct("start_date", "end_date")).alias("_found")
    ).select(*[c for c in cols if c != "severity"], F.coalesce(F.col("_found"), own).alias("severity"))


def merge_plasma_lists(cp_list: DataFrame, vp_list: DataFrame, patient_treatments: DataFrame) -> DataFrame:
    """Convalescent and vaccinee plasma lists as one list, with each treatment's donor.

    Lists carry ref_name, rx_name, collection_date and cumulative_group;
    ``patient_treatments`` maps (ref_name, rx_name) to patient_name.  A treatment
    without a donor keeps a null patient.
    """
    cols = ["ref_name", "rx_name", "collection_date", "cumulative_group"]
    donors = patient_treatments.groupBy("ref_name", "rx_name").agg(F.max("patient_name").alias("patient_name"))
    return cp_list.select(*cols).unionByName(vp_list.select(*cols)).join(
        donors, ["ref_name", "rx_name"], "left"
    ).select("ref_name", "rx_name", "patient_name", "collection_date", "cumulative_group")


def propagate_vaccine_names(
    history: DataFrame, vp_list: DataFrame, patient_treatments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Copy each patient's vaccine onto their dose events, and report what does not fit.

    A patient's vaccine comes from their vaccinee plasma rows.  Problems: a
    plasma row naming no vaccine, a treatment with no patient, a patient with
    several vaccine names (their doses stay unnamed), a dose with no known
    vaccine, and a patient with a vaccine but no dose event.
    """
    named = vp_list.where(~_blank("vaccine_name"))
    rx_patient = patient_treatments.select("ref_name", "rx_name", "patient_name").distinct()
    with_pt = named.join(rx_patient, ["ref_name", "rx_name"], "left")
    per_patient = with_pt.where(F.col("patient_name").isNotNull()).groupBy("ref_name", "patient_name").agg(
        F.array_sort(F.collect_set("vaccine_name")).alias("names")
    )
    lookup = per_patient.where(F.size("names") == 1).select(
        F.col("ref_name").alias("_ref"), F.col("patient_name").alias("_pt"), F.col("names")[0].alias("_vaccine")
    )
    is_dose_event = of_dose()
    h = history.join(
        lookup, (F.col("ref_name") == F.col("_ref")) & (F.col("subject_name") == F.col("_pt")) & is_dose_event, "left"
    )
    updated = h.select(
        *[F.when(is_dose_event, F.col("_vaccine")).otherwise(F.col(c)).alias(c) if c == "vaccine_name" else F.col(c)
          for c in history.columns]
    )

    def problem(df: DataFrame, pt: Column, text: Column) -> DataFrame:
        return df.select("ref_name", pt.alias("patient_name"), text.alias("problem"))

    doses = history.where(is_dose_event).select("ref_name", F.col("subject_name").alias("patient_name")).distinct()
    problems = [
        problem(vp_list.where(_blank("vaccine_name")), F.lit(None).cast("string"),
                F.concat(F.lit("no vaccine name for treatment "), F.col("rx_name"))),
        problem(with_pt.where(F.col("patient_name").isNull()), F.lit(None).cast("string"),
                F.concat(F.lit("no patient for treatment "), F.col("rx_name"))),
        problem(per_patient.where(F.size("names") > 1), F.col("patient_name"),
                F.concat(F.lit("several vaccine names: "), F.array_join("names", ", "))),
        problem(doses.join(lookup.select(F.col("_ref").alias("ref_name"), F.col("_pt").alias("patient_name")),
                           ["ref_name", "patient_name"], "left_anti"),
                F.col("patient_name"), F.lit("dose with no known vaccine")),
        problem(lookup.select(F.col("_ref").alias("ref_name"), F.col("_pt").alias("patient_name")).join(
            doses, ["ref_name", "patient_name"], "left_anti"), F.col("patient_name"),
            F.lit("vaccine known but no dose event")),
    ]
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return updated, out


def backfill_limits(potency: DataFrame, assays: DataFrame, groups: DataFrame) -> DataFrame:
    """Overwrite potency limits and unit from experiment groups.

    ``assays`` maps assay_name to virus_type; ``groups`` holds ref_name,
    virus_type, potency_type, potency_upper_limit, potency_lower_limit,
    potency_unit and ``seq`` (file order; a later row of one key wins).  A
    potency row whose (study, virus type of its assay, potency type) has a
    group takes all three values, nulls included; other rows are unchanged.
    """
    key = ["ref_name", "virus_type", "potency_type"]
    vals = ["potency_upper_limit", "potency_lower_limit", "potency_unit"]
    last = groups.groupBy(*key).agg(F.max_by(F.struct(*vals), "seq").alias("_g")).withColumn(
        "_matched", F.lit(True)
    )
    vt = assays.groupBy("assay_name").agg(F.max("virus_type").alias("virus_type"))
    # assays are a catalog of a few names, each with a large part of the measurements
    j = potency.join(F.broadcast(vt), "assay_name", "left").join(last, key, "left")
    return j.select(*[
        F.when(F.col("_matched"), F.col("_g." + c)).otherwise(F.col(c)).cast(potency.schema[c].dataType).alias(c)
        if c in vals else F.col(c)
        for c in potency.columns
    ])
