"""Make forecasts of stores, store types and the chain add up.

Each node's forecast may move by as much as its past errors allow: among all values that
add up, the ones chosen have the least sum of squared changes, each over the node's error variance.
On a tree this has a closed form, worked out in two passes of grouped sums per date. On the way
up, a node's own forecast and the sum of its children merge into one estimate; on the way down,
what is left over is split among the children by their variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged(below: str, below_variance: str, own: str, own_variance: str) -> tuple[Column, Column]:
    """The best estimate from two, and its variance; one without variance stands as it is."""
    b, vb, o, vo = (F.col(c) for c in (below, below_variance, own, own_variance))
    total = vb + vo
    return (F.when(vo == 0, o).when(vb == 0, b).otherwise((b * vo + o * vb) / total),
            F.when((vo == 0) | (vb == 0), 0.0).otherwise(vb * vo / total))


def reconcile(nodes: DataFrame) -> DataFrame:
    """``nodes`` (date, level, store_type, store_id, base, variance) with ``forecast``, which adds up."""
    def level(name: str) -> DataFrame:
        return nodes.filter(F.col("level") == name)

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    types = level("store").groupBy("date", "store_type").agg(F.sum("base").alias("_sum"), F.sum("variance").alias("_sum_variance")).join(
        level("store_type").select("date", "store_type", F.col("base").alias("_own"), F.col("variance").alias("_own_variance")), ["date", "store_type"])
    best, variance = merged("_sum", "_sum_variance", "_own", "_own_variance")
    types = types.withColumns({"_best": best, "_variance": variance})
    chain = types.groupBy("date").agg(F.sum("_best").alias("_all"), F.sum("_variance").alias("_all_variance")).join(
        level("chain").select("date", F.col("base").alias("_chain"), F.col("variance").alias("_chain_variance")), "date")
    chain = chain.withColumn("_chain_value", merged("_all", "_all_variance", "_chain", "_chain_variance")[0])
    types = types.join(chain, "date").withColumn(
        "_type_value", F.col("_best") + share("_variance", "_all_variance") * (F.col("_chain_value") - F.col("_all")))
    values = types.select("date", "store_type", "_sum", "_sum_variance", "_type_value")
    stores = level("store").join(values, ["date", "store_type"]).withColumn(
        "forecast", F.col("base") + share("variance", "_sum_variance") * (F.col("_type_value") - F.col("_sum")))
    return (stores.select(*nodes.columns, "forecast")
            .unionByName(level("store_type").join(values, ["date", "store_type"]).select(*nodes.columns, F.col("_type_value").alias("forecast")))
            .unionByName(level("chain").join(chain, "date").select(*nodes.columns, F.col("_chain_value").alias("forecast"))))
