"""How many tasks a table is dealt out to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def deal_out(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """rows dealt out by key to that many tasks at least.

    The number is named if rows need several tasks, as Spark would otherwise merge
    partitions until each core has one, however many rows that gives it.
    """
    default = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, default), *key) if tasks > 1 else rows.repartition(*key)
