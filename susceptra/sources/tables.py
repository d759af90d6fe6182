"""Declared schemas of the landed study tables and a lazy table reader.

Tables are landed one Parquet file (or folder) per table under a root folder:
``<root>/<name>.parquet``.  The reader never collects anything; every table is a
lazy DataFrame so that column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of the landed study tables, in column order.
STUDY_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "articles": [
        ("ref_name", "string"), ("doi", "string"), ("url", "string"),
        ("first_author", "string"), ("year", "int"), ("date_added", "date"),
        ("date_updated", "date"),
    ],
    "antibodies": [
        ("ab_name", "string"), ("abbreviation_name", "string"),
        ("availability", "string"), ("mature_month", "decimal(4,1)"),
        ("institute", "string"), ("origin", "string"), ("priority", "int"),
        ("visibility", "boolean"), ("date_added", "date"),
    ],
    "variants": [
        ("var_name", "string"), ("as_wildtype", "boolean"),
        ("consensus_availability", "boolean"),
    ],
    "isolates": [
        ("iso_name", "string"), ("var_name", "string"), ("site_directed", "string"),
        ("gisaid_id", "string"), ("genbank_accn", "string"), ("sra_accn", "string"),
        ("expandable", "string"),
    ],
    "isolate_mutations": [
        ("iso_name", "string"), ("gene", "string"), ("position", "int"),
        ("amino_acid", "string"), ("count", "int"), ("total", "int"),
    ],
    "ref_isolate_pairs": [
        ("ref_name", "string"), ("control_iso_name", "string"), ("iso_name", "string"),
    ],
    "rx_antibodies": [
        ("ref_name", "string"), ("rx_name", "string"), ("ab_name", "string"),
    ],
    "rx_potency": [
        ("ref_name", "string"), ("rx_name", "string"), ("iso_name", "string"),
        ("section", "string"), ("assay_name", "string"), ("potency_type", "string"),
        ("potency", "decimal(10,3)"), ("cumulative_count", "int"),
        ("potency_upper_limit", "decimal(10,3)"),
        ("potency_lower_limit", "decimal(10,3)"), ("potency_unit", "string"),
        ("date_added", "date"),
    ],
    "subject_plasma": [
        ("ref_name", "string"), ("subject_name", "string"), ("rx_name", "string"),
        ("collection_date_cmp", "string"), ("collection_date", "date"),
        ("location", "string"), ("cumulative_group", "string"), ("section", "string"),
    ],
    "subject_infections": [
        ("ref_name", "string"), ("subject_name", "string"),
        ("infection_date_cmp", "string"), ("infection_date", "date"),
        ("infected_var_name", "string"), ("location", "string"),
        ("immune_status", "string"), ("severity", "string"), ("section", "string"),
    ],
    "subject_vaccines": [
        ("ref_name", "string"), ("subject_name", "string"),
        ("vaccination_date_cmp", "string"), ("vaccination_date", "date"),
        ("vaccine_name", "string"), ("dosage", "int"), ("location", "string"),
        ("section", "string"),
    ],
    "subject_isolates": [
        ("ref_name", "string"), ("subject_name", "string"),
        ("collection_date_cmp", "string"), ("collection_date", "date"),
        ("iso_name", "string"), ("iso_source", "string"), ("iso_culture", "string"),
        ("location", "string"), ("section", "string"),
    ],
}

STUDY_TABLES: tuple[str, ...] = tuple(STUDY_SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared column types."""
    df = spark.read.parquet(table_path(root, name))
    schema = STUDY_SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols: list[Column] = []
    for col, typ in schema:
        if col in present:
            cols.append(F.col(col).cast(typ).alias(col))
        else:
            cols.append(F.lit(None).cast(typ).alias(col))
    return df.select(*cols)


class StudyTables:
    """Lazy accessor for the study tables of one root folder.

    ``t = StudyTables(spark, root); t.rx_potency`` reads on first use and keeps the
    DataFrame (not its rows) for reuse within one plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def paths(self, names: Iterable[str] = STUDY_TABLES) -> list[str]:
        return [table_path(self.root, n) for n in names]
