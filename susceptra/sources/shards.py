"""CSV files of one table whose columns differ from file to file.

Files are grouped by their header line, and each group is read once with the columns
that its header names.  Columns match by name: missing ones are null, further ones are
ignored.  Rows with a value that does not fit its declared type are set aside with the
file and the reason.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .export import typed_with_rejects

#: A header line is looked for in so many bytes at the start of a file.
HEADER_BYTES = 1 << 16
#: A text that is NULL is null; texts are quoted where needed, inner quotes doubled, line breaks and outer blanks kept.
CSV_OPTIONS = {
    "header": True, "nullValue": "NULL", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of a folder and its subfolders by header line, without a byte order mark."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
    start = F.decode(F.substring("content", 1, HEADER_BYTES), "UTF-8")
    line = F.regexp_extract(start, "^﻿?([^\r\n]*)", 1)
    found = files.select("path", line.alias("line")).groupBy("line").agg(F.array_sort(F.collect_list("path")).alias("paths"))
    return {r.line: r.paths for r in found.where("line <> ''").collect()}


def read_shards(spark: SparkSession, folder: str, schema: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Typed rows of all files, and rejects: file, reason and the row as JSON."""
    good, bad = [], []
    for line, paths in headers(spark, folder).items():
        columns = next(csv.reader([line]))
        raw = spark.read.options(**CSV_OPTIONS, multiLine=True).schema(", ".join(f"`{c}` string" for c in columns)).csv(paths)
        rows, rejects = typed_with_rejects(raw.withColumn("_file", F.col("_metadata.file_path")), schema)
        good.append(rows)
        reason = F.concat(F.lit("cannot read "), F.array_join("failed_columns", ", "))
        bad.append(rejects.select(F.col("_file").alias("file"), reason.alias("reason"), F.to_json(F.struct(*(f"`{c}`" for c in columns))).alias("row")))
    if not good:
        empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in schema))
        return empty, spark.createDataFrame([], "file string, reason string, row string")
    return reduce(DataFrame.unionByName, good), reduce(DataFrame.unionByName, bad)


def load_shards(spark: SparkSession, folder: str, schema: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """The typed rows, written to ``<out>/rows`` and read back; rejects go to ``<out>/rejects``."""
    rows, rejects = read_shards(spark, folder, schema)
    rejects.write.parquet(f"{out}/rejects")
    rows.write.parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")
