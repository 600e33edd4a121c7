"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import write_table


def global_rank(rows: DataFrame, order: list[Column], path: str, name: str = "rank") -> DataFrame:
    """``rows`` with their position in ``order``, from 1 on.

    The rows are sorted by ranges and written below ``path``; a partition's ranks start
    after the rows of those before it, whose number is all that travels.
    """
    rows = write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", 33).alias("_part")
    parts = rows.groupBy(part).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    start = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows") - F.col("_first") + 1
    starts = parts.select("_part", start.alias("_start"))  # one row for each partition
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(
        name, (F.col("_at") + F.col("_start")).cast("int")).drop("_at", "_part", "_start")
