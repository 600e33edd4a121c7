"""Group near-duplicate vectors by the cosine of their angle, compared only under equal labels.

1. Rows with the same label and vector are one class from here on, however many
   there are.
2. The classes of a label are dealt into blocks of about ``BLOCK`` numbers (16,384 vectors
   of 64); each pair of blocks is one task, which compares tiles of ``TILE`` by ``TILE`` vectors.
3. Vectors are scaled to unit length and rounded to 8-bit steps. The product of two
   rounded vectors differs from their cosine by no more than a bound that follows
   from the length of what rounding took away. Pairs surely below or above
   the threshold are settled by it; all others are computed again in double precision.
4. Each task returns the number of links of its classes and links that connect
   them, not pairs, so a group of copies costs as much as other rows.

Edge cases: a vector links with nothing if it is null, empty, zero, or holds a
null or a value that is not finite, or if its label is null; vectors of different lengths
are not compared; rows with equal ids count as rows of their own; a null id names a
component only where no other id is there; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.corpus import read_corpus
from panelcast.operators.sizing import broadcast_if_small
from panelcast.session import job_dir, write_table

THRESHOLD = 0.93
BLOCK = 1 << 20
TILE = 1024
STEPS = 127
EXACT_COLUMNS = 1024  # so many products of two 8-bit steps sum up exactly in single precision
ROUNDING = 1e-12  # room for rounding in double precision


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, without overflow on the way."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Rounded:
    """Unit vectors in 8-bit steps, with the length of each and of what rounding took away."""

    def __init__(self, units: np.ndarray):
        self.step = np.abs(units).max(axis=1) / STEPS
        self.steps = np.rint(units / self.step[:, None]).astype(np.int8)
        kept = self.steps * self.step[:, None]
        self.length = np.sqrt((kept * kept).sum(axis=1))
        self.lost = np.sqrt(((units - kept) ** 2).sum(axis=1))

    def products(self, rows: slice, other: Rounded, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Products of a tile's rounded vectors, and how far the cosines may lie from them."""
        total = 0.0
        for at in range(0, self.steps.shape[1], EXACT_COLUMNS):
            part = slice(at, at + EXACT_COLUMNS)
            total = total + (self.steps[rows, part].astype(np.float32) @ other.steps[columns, part].astype(np.float32).T).astype(float)
        bound = np.outer(self.length[rows], other.lost[columns]) + self.lost[rows, None] + ROUNDING
        return total * np.outer(self.step[rows], other.step[columns]), bound


def similar(units: np.ndarray, rounded: Rounded, rows: slice, columns: slice, threshold: float) -> np.ndarray:
    """Which pairs of a tile reach the threshold."""
    product, bound = rounded.products(rows, rounded, columns)
    linked = product - bound >= threshold
    i, j = np.nonzero(~linked & (product + bound >= threshold))
    for at in range(0, len(i), 1 << 18):
        a, b = i[at:at + (1 << 18)], j[at:at + (1 << 18)]
        linked[a, b] = (units[rows][a] * units[columns][b]).sum(axis=1) >= threshold
    return linked


def link_tiles(vectors: np.ndarray, weights: np.ndarray, left: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows linked with each vector, and a vector that it is connected with, itself if there is none earlier.

    With ``left`` the first so many vectors are compared with the others, without it all with all.
    """
    units, n = unit_rows(vectors), len(vectors)
    rounded, count, root = Rounded(units), np.zeros(n, np.int64), np.arange(n)
    for top in range(0, left or n, TILE):
        rows = slice(top, min(top + TILE, left or n))
        for at in range(left or top, n, TILE):
            columns = slice(at, min(at + TILE, n))
            linked = similar(units, rounded, rows, columns, threshold)
            if at == top and not left:
                np.fill_diagonal(linked, False)
            else:
                count[columns] += weights[rows] @ linked
            count[rows] += linked @ weights[columns]
            _connect(root, linked, top, at)
    return count, root


def _connect(root: np.ndarray, linked: np.ndarray, top: int, at: int) -> None:
    """Give each group of connected vectors one root, its first vector."""
    for i in np.flatnonzero(linked.any(axis=1)):
        groups = np.unique(np.append(root[at + np.flatnonzero(linked[i])], root[top + i]))
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]


def comparable(label: Column, vector: Column) -> Column:
    """Whether a row can link with others."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(rows: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links and component_id, the smallest vec_id reachable by links of ``threshold`` or more.

    ``rows`` has vec_id, label and embedding; ``block`` bounds the numbers in one block.
    """
    path = job_dir(rows.sparkSession, "near_duplicate_vectors")
    vector = F.col("embedding").cast("array<double>")
    key = F.unhex(F.format_string("%016x%016x", F.xxhash64(F.lit(1), "label", "embedding"), F.xxhash64(F.lit(2), "label", "embedding")))
    rows = rows.select("vec_id", "label", vector.alias("embedding")).select(
        "*", F.when(comparable(F.col("label"), F.col("embedding")), key).alias("key"))
    ids = rows.select("vec_id", "key")
    found = rows.filter("key is not null").groupBy("key", "label", "embedding").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("low"))
    classes = write_table(found.withColumn("width", F.size("embedding")), f"{path}/classes")

    sizes = classes.groupBy("label", "width").agg(F.ceil(F.count("*") * F.col("width") / block).cast("int").alias("blocks"))
    placed = classes.join(broadcast_if_small(sizes), ["label", "width"]).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "width", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "key", "weight", "embedding")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "key"], ignore_index=True)
        both = group["first"].iloc[0] != group["second"].iloc[0]
        left = int((group["block"] == group["first"]).sum()) if both else 0
        if both and left in (0, len(group)):
            return pd.DataFrame({"key": [], "linked": [], "root": []})
        count, root = link_tiles(np.stack(group["embedding"]), group["weight"].to_numpy(), left, threshold)
        return pd.DataFrame({"key": group["key"], "linked": count, "root": group["key"].to_numpy()[root]})[count > 0]

    links = write_table(pairs.groupBy("label", "width", "first", "second").applyInPandas(
        link, "key binary, linked long, root binary"), f"{path}/links")
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    of_class = (classes.select("key", "weight", "low").join(links.groupBy("key").agg(F.sum("linked").alias("linked")), "key", "left")
                .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    of_class = write_table(of_class, f"{path}/linked")
    lowest = of_class.groupBy("root").agg(F.min("low").alias("component_id"))
    of_class = of_class.join(lowest, "root").select(
        "key", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    return ids.join(of_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, with the one row of each group that is kept."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
