"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from susceptra.session import new_output_dir


#: Most texts in one batch that Spark hands to Python; whole texts are large rows.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to BATCH_ROWS, so that a worker never holds thousands of long texts."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once and read back: computed a single time, and still there when an executor is lost."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most ids that are sent to every task to pick rows by; more are joined by a shuffle.
MOST_BROADCAST = 2_000_000


def matching(df: DataFrame, ids: DataFrame, how: str = "left_semi", key: str = "doc_id") -> DataFrame:
    """The rows of df whose key is in ids, or with how="left_anti" those whose key is not."""
    ids = stored(ids.select(key).distinct(), "ids")
    return df.join(F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids, key, how).select(df.columns)
