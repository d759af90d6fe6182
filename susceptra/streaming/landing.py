"""Clean newly landed measurement files incrementally with Structured Streaming.

Curators land new study files into a folder over time.  Instead of rebuilding
the cleaned potency table from scratch, a file stream picks up only files it
has not seen (the checkpoint records which), cleans them with the same
projection as the batch job and appends them to the cleaned table.  Run it with
``available_now=True`` from a scheduler to process everything landed so far
and stop; the checkpoint makes a rerun after a failure pick up exactly where
the last committed batch ended, with no file cleaned twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import clean
from ..sources.tables import STUDY_SCHEMAS


def landed_schema(name: str) -> StructType:
    """The declared schema of a study table, as a file stream needs it up front."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in STUDY_SCHEMAS[name])
    return StructType.fromDDL(ddl)


def clean_potency_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the cleaned rows of every new Parquet file under ``landing`` to ``output``."""
    reader = spark.readStream.schema(landed_schema("rx_potency"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cleaned = clean.clean_potency(reader.parquet(landing))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)
