"""Subject timelines: as-of matching of plasma and in-vivo samples to earlier events.

Each subject's infections, plasma samples and doses are unioned into one event
stream and sorted once per subject (a window partitioned by the subject key).
Running "last non-null" values give the latest earlier infection or dose; one
sort per subject does what an anti self-join ("no later row exists") would, and
it never pairs every sample with every event.  On one date the order
is infection, sample, dose, so a same-day infection counts as "on or before"
while a same-day dose does not count as "strictly before".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import months_from_days

SUBJECT = ["ref_name", "subject_name"]
_KIND_INFECTION, _KIND_SAMPLE, _KIND_DOSE = 0, 1, 2


def _event_stream(plasma: DataFrame, infections: DataFrame, vaccines: DataFrame) -> DataFrame:
    """One row per event with a typed payload per kind, nulls elsewhere."""
    sample_t = "struct<rx_name:string,location:string,collection_date:date,cumulative_group:string>"
    inf_t = "struct<date:date,infected_var_name:string,severity:string>"
    dose_t = "struct<date:date,dosage:int,vaccine_name:string>"
    samples = plasma.select(
        *SUBJECT,
        F.col("collection_date").alias("event_date"),
        F.lit(_KIND_SAMPLE).alias("kind"),
        F.col("rx_name").alias("tiebreak"),
        F.struct("rx_name", "location", "collection_date", "cumulative_group").alias("sample"),
        F.lit(None).cast(inf_t).alias("infection"),
        F.lit(None).cast(dose_t).alias("dose"),
    )
    infs = infections.where(F.col("infection_date").isNotNull()).select(
        *SUBJECT,
        F.col("infection_date").alias("event_date"),
        F.lit(_KIND_INFECTION).alias("kind"),
        F.coalesce(F.col("infected_var_name"), F.lit("")).alias("tiebreak"),
        F.lit(None).cast(sample_t).alias("sample"),
        F.struct(
            F.col("infection_date").alias("date"), "infected_var_name", "severity"
        ).alias("infection"),
        F.lit(None).cast(dose_t).alias("dose"),
    )
    doses = vaccines.where(F.col("vaccination_date").isNotNull()).select(
        *SUBJECT,
        F.col("vaccination_date").alias("event_date"),
        F.lit(_KIND_DOSE).alias("kind"),
        F.coalesce(F.col("dosage").cast("string"), F.lit("")).alias("tiebreak"),
        F.lit(None).cast(sample_t).alias("sample"),
        F.lit(None).cast(inf_t).alias("infection"),
        F.struct(
            F.col("vaccination_date").alias("date"), "dosage", "vaccine_name"
        ).alias("dose"),
    )
    return samples.unionByName(infs).unionByName(doses)


def plasma_timelines(plasma: DataFrame, infections: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Per plasma sample: latest infection on or before, latest dose strictly before, regimen.

    Of infections on one date the variant with the smallest name counts.
    Inputs are the cleaned tables.  One row per (ref_name, rx_name).
    """
    events = _event_stream(plasma.distinct(), infections, vaccines)
    w = (
        Window.partitionBy(*SUBJECT)
        .orderBy("event_date", "kind", F.desc_nulls_first("infection.infected_var_name"), "infection", "dose", "sample")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tracked = events.select(
        *SUBJECT,
        "kind",
        "sample",
        F.last("infection", ignorenulls=True).over(w).alias("last_infection"),
        F.last("dose", ignorenulls=True).over(w).alias("last_dose"),
        F.collect_set("dose.vaccine_name").over(w).alias("dose_names"),
    )
    return tracked.where(F.col("kind") == _KIND_SAMPLE).select(
        *SUBJECT,
        F.col("sample.rx_name").alias("rx_name"),
        F.col("sample.location").alias("location"),
        F.col("sample.collection_date").alias("collection_date"),
        F.col("sample.cumulative_group").alias("cumulative_group"),
        "last_infection",
        "last_dose",
        F.when(F.size("dose_names") > 0, F.array_join(F.array_sort("dose_names"), " + "))
        .alias("regimen"),
    )


def convalescent_plasma(timelines: DataFrame) -> DataFrame:
    """Samples with an infection on or before collection and no earlier dose."""
    t = timelines.where(F.col("last_infection").isNotNull() & F.col("last_dose").isNull())
    return t.select(
        "ref_name",
        "rx_name",
        "subject_name",
        F.col("last_infection.infected_var_name").alias("infected_var_name"),
        "location",
        months_from_days(F.datediff("collection_date", "last_infection.date")).alias("timing"),
        F.col("last_infection.severity").alias("severity"),
        "collection_date",
        "cumulative_group",
    )


def vaccinee_plasma(timelines: DataFrame) -> DataFrame:
    """Samples with a dose strictly before collection: dosage, regimen, timing, infection."""
    t = timelines.where(F.col("last_dose").isNotNull())
    return t.select(
        "ref_name",
        "rx_name",
        "subject_name",
        F.col("last_infection.infected_var_name").alias("infected_var_name"),
        F.col("regimen").alias("vaccine_name"),
        "location",
        months_from_days(F.datediff("collection_date", "last_dose.date")).alias("timing"),
        F.col("last_dose.dosage").cast("decimal(2,0)").alias("dosage"),
        "collection_date",
        "cumulative_group",
    )


def vaccine_regimens(vp: DataFrame) -> DataFrame:
    """Distinct regimens reached by vaccinee plasma, with their sample counts."""
    return (
        vp.where(F.col("vaccine_name").isNotNull())
        .groupBy("vaccine_name")
        .agg(F.count(F.lit(1)).alias("num_samples"))
    )


def _comparable_date(date_col: str, cmp_col: str):
    d, c = F.col(date_col), F.col(cmp_col)
    return (
        F.when(c == F.lit("<"), F.date_sub(d, 1))
        .when(c == F.lit(">"), F.date_add(d, 1))
        .otherwise(d)
    )


def emergent_mutations(samples: DataFrame, mutations: DataFrame, infections: DataFrame) -> DataFrame:
    """Mutations first seen in a later sample of a patient, joined to each infection.

    A mutation is emergent when its earliest carrying sample (by comparator-shifted
    date) is later than the subject's first sample.  Both facts are per-group
    minima, so the work is two aggregations and two joins, with no pairing of
    samples against earlier samples.
    """
    s = samples.select(
        *SUBJECT,
        "iso_name",
        "collection_date",
        _comparable_date("collection_date", "collection_date_cmp").alias("cmp_date"),
    )
    first_sample = s.groupBy(*SUBJECT).agg(F.min("cmp_date").alias("first_date"))
    muts = mutations.where(
        F.col("gene").isNotNull() & F.col("position").isNotNull() & F.col("amino_acid").isNotNull()
    ).select("iso_name", "gene", "position", "amino_acid", "count", "total")
    carriers = s.join(muts, "iso_name").select(
        *SUBJECT,
        "gene",
        "position",
        "amino_acid",
        F.struct(
            "cmp_date",
            "collection_date",
            (-F.coalesce("count", F.lit(1))).alias("order"),  # of samples on one date the greatest count
            F.coalesce("count", F.lit(1)).alias("count"),
            F.coalesce("total", F.lit(1)).alias("total"),
        ).alias("seen"),
    )
    earliest = carriers.groupBy(*SUBJECT, "gene", "position", "amino_acid").agg(
        F.min("seen").alias("seen")
    )
    emergent = earliest.join(first_sample, SUBJECT).where(
        F.col("seen.cmp_date") > F.col("first_date")
    )
    inf = infections.select(
        *SUBJECT,
        "infected_var_name",
        F.struct(
            "infection_date", "immune_status", "severity"
        ).alias("inf"),
    )
    key = [*SUBJECT, "infected_var_name", "gene", "position", "amino_acid"]
    joined = emergent.join(inf, SUBJECT).groupBy(*key).agg(
        F.min(F.struct("seen", "inf")).alias("r")
    )
    return joined.select(
        *key,
        F.col("r.seen.count").alias("count"),
        F.col("r.seen.total").alias("total"),
        F.col("r.inf.infection_date").alias("infection_date"),
        F.col("r.seen.collection_date").alias("appearance_date"),
        F.col("r.inf.immune_status").alias("immune_status"),
        F.col("r.inf.severity").alias("severity"),
    )


def _plasma_sql() -> str:
    from .clean import CLEANED_CTES

    return "WITH " + CLEANED_CTES + """,
last_inf AS (
  SELECT p.ref_name, p.rx_name, i.infection_date, i.infected_var_name, i.severity,
         ROW_NUMBER() OVER (PARTITION BY p.ref_name, p.rx_name
                            ORDER BY i.infection_date DESC, i.infected_var_name NULLS LAST,
                                     i.severity DESC NULLS LAST) AS rn
  FROM pl p JOIN inf i ON i.ref_name = p.ref_name AND i.subject_name = p.subject_name
   AND i.infection_date <= p.collection_date
),
last_dose AS (
  SELECT p.ref_name, p.rx_name, v.vaccination_date, v.dosage,
         ROW_NUMBER() OVER (PARTITION BY p.ref_name, p.rx_name
                            ORDER BY v.vaccination_date DESC, v.dosage DESC NULLS LAST,
                                     v.vaccine_name DESC NULLS LAST) AS rn
  FROM pl p JOIN vac v ON v.ref_name = p.ref_name AND v.subject_name = p.subject_name
   AND v.vaccination_date < p.collection_date
),
regimen AS (
  SELECT p.ref_name, p.rx_name,
         string_agg(DISTINCT v.vaccine_name, ' + ' ORDER BY v.vaccine_name) AS vaccine_name
  FROM pl p JOIN vac v ON v.ref_name = p.ref_name AND v.subject_name = p.subject_name
   AND v.vaccination_date < p.collection_date
  GROUP BY p.ref_name, p.rx_name
)
"""


PLASMA_CTES = _plasma_sql()[len("WITH "):] + """,
cp AS (
  SELECT p.ref_name, p.rx_name, p.subject_name, li.infected_var_name, p.location,
         CAST(GREATEST((date_diff('day', li.infection_date, p.collection_date) + 15) // 30, 1)
              AS DECIMAL(4,0)) AS timing,
         li.severity, p.collection_date, p.cumulative_group
  FROM pl p JOIN last_inf li ON li.ref_name = p.ref_name AND li.rx_name = p.rx_name AND li.rn = 1
  WHERE NOT EXISTS (
    SELECT 1 FROM vac v WHERE v.ref_name = p.ref_name AND v.subject_name = p.subject_name
     AND v.vaccination_date < p.collection_date)
),
vp AS (
  SELECT p.ref_name, p.rx_name, p.subject_name, li.infected_var_name, r.vaccine_name, p.location,
         CAST(GREATEST((date_diff('day', ld.vaccination_date, p.collection_date) + 15) // 30, 1)
              AS DECIMAL(4,0)) AS timing,
         CAST(ld.dosage AS DECIMAL(2,0)) AS dosage, p.collection_date, p.cumulative_group
  FROM pl p
  JOIN last_dose ld ON ld.ref_name = p.ref_name AND ld.rx_name = p.rx_name AND ld.rn = 1
  LEFT JOIN regimen r ON r.ref_name = p.ref_name AND r.rx_name = p.rx_name
  LEFT JOIN last_inf li ON li.ref_name = p.ref_name AND li.rx_name = p.rx_name AND li.rn = 1
)
"""

CONVALESCENT_PLASMA_SQL = "WITH " + PLASMA_CTES + "SELECT * FROM cp"

VACCINEE_PLASMA_SQL = "WITH " + PLASMA_CTES + "SELECT * FROM vp"

VACCINE_REGIMENS_SQL = "WITH " + PLASMA_CTES + """
SELECT vaccine_name, COUNT(*) AS num_samples FROM vp
WHERE vaccine_name IS NOT NULL GROUP BY vaccine_name
"""


def after_treatment(emergent: DataFrame, treatments: DataFrame, panel: list[str]) -> DataFrame:
    """Emergent mutations of subjects who started a panel drug strictly before the mutation appeared.

    ``treatments``: ref_name, subject_name, agent, start_date (end dates are not
    used).  The earliest panel start per subject is computed once and compared,
    so no mutation is paired with every treatment.
    """
    first = (
        treatments.where(F.col("agent").isin(*panel) & F.col("start_date").isNotNull())
        .groupBy("ref_name", "subject_name")
        .agg(F.min("start_date").alias("_first_start"))
    )
    return emergent.join(first, ["ref_name", "subject_name"]).where(
        F.col("_first_start") < F.col("appearance_date")
    ).drop("_first_start")
