"""Places of rows in an order over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from susceptra.llm.store import stored


def numbered(rows: DataFrame, order: list[str], group: str | None = None) -> DataFrame:
    """rows with place (from 0 in this order) and total, both within their group; the group leads the order and is never null.

    Sorted ranges are numbered each on its own and then shifted by the sizes of those
    before them, so no task sees more than its range, however large a group is.
    """
    keys = [group, *order] if group else order
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "in-order").withColumn("_range", F.shiftright("_at", 33))
    shared = [group] if group else []
    sizes = ranges.groupBy("_range", *shared).agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(*shared)
    before = F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")
    sizes = stored(sizes.select("_range", *shared, (before - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("total")), "range-sizes")
    found = ranges.join(sizes, ["_range", *shared]).withColumn("place", F.col("_at") + F.col("_shift"))
    return found.select(*rows.columns, "place", "total")
