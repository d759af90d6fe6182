"""Doses of any number keep their number and get their subject's vaccine."""

import datetime as dt

from susceptra.operators import legacy

HISTORY = (
    "ref_name string, subject_name string, seq long, event string, event_date_cmp string, event_date date, "
    "iso_name string, vaccine_name string, location string, severity string"
)


def log(spark, events):
    # an invented log: one event a day
    rows = [("S", who, i, event, "=", dt.date(2022, 1, 1 + i), None, None, None, None) for i, (who, event) in enumerate(events)]
    return spark.createDataFrame(rows, HISTORY)


def test_dose_numbers_of_any_length(spark):
    history = log(spark, [("p", "4th dose"), ("p", "12th dose"), ("p", "dose"), ("p", "12th dose isolation")])
    lists = spark.createDataFrame([], "ref_name string, subject_name string, rx_name string, collection_date date, cumulative_group string")
    isolates = spark.createDataFrame([], "iso_name string, var_name string")
    parts = legacy.split_history(history, lists, isolates)
    assert [r.dosage for r in parts["subject_vaccines"].orderBy("vaccination_date").collect()] == [4, 12, None]
    together = legacy.tagged_parts(parts).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in together} == {"subject_vaccines": 3, "subject_plasma": 1, "unmatched": 1}


def test_every_dose_event_is_named_and_problems_are_reported(spark):
    events = [("p", "1st dose"), ("p", "4th dose"), ("p", "12th dose isolation"), ("p", "2nd dose saliva isolation"), ("p", "infection"), ("q", "4th dose")]
    plasma = spark.createDataFrame([("S", "rp", "VaxA"), ("S", "rq", "VaxA"), ("S", "rq", "VaxB")], "ref_name string, rx_name string, vaccine_name string")
    patients = spark.createDataFrame([("S", "rp", "p"), ("S", "rq", "q")], "ref_name string, rx_name string, patient_name string")
    updated, problems = legacy.propagate_vaccine_names(log(spark, events), plasma, patients)
    assert [r.vaccine_name for r in updated.orderBy("seq").collect()] == ["VaxA"] * 4 + [None, None]
    assert {(r.patient_name, r.problem) for r in problems.collect()} == {("q", "several vaccine names: VaxA, VaxB"), ("q", "dose with no known vaccine")}
