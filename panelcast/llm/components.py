"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import job_dir, write_table


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (a, b).

    Alternates two joins (attach larger neighbours to the smallest one, then
    smaller ones) until the edges are stars. A node of any degree is only ever
    aggregated, so no task holds its neighbours. Each round is written, so a
    lost executor costs a re-read.
    """
    path = job_dir(edges.sparkSession, "components")

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    now = write_table(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), f"{path}/0")
    for n in range(1, max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").filter(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.distinct()
        low = lowest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        after = write_table(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), f"{path}/{n}")
        if after.count() == now.count() and after.exceptAll(now).isEmpty():
            break
        now = after
    else:
        raise RuntimeError("components did not settle")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
