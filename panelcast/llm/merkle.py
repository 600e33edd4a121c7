"""A manifest that proves each document's part in a data set by hashes.

The documents of a source, in order of their id, are the leaves of a tree. Each
run of ``FAN`` (16) neighbours is hashed into one node above them until a single
one is left, the source's subroot. The subroots form a tree of the same kind,
whose top is the root of the data set.

A node is labelled with the interval of leaf ranks that it covers. A parent is
found by containment: among the nodes one level up, in the bucket of its rank,
the one whose interval holds the node's. Its other children, what is left of the
parent's interval without the node's own, are the siblings that a proof needs.

Ranks come from a range-partitioned, sorted table and the sizes of its
partitions, so a source of any size is spread over tasks. Paths to the root are
attached to runs of leaves, not to single leaves.

Edge cases: nulls in any column have a mark of their own; rows with a null
source form one tree, which comes first; rows with equal ids are ordered by their
hash; an empty or very long text is hashed as it is; an empty table gives no
rows; columns other than those hashed are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus
from panelcast.session import job_dir, write_table

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAMPER_SHARE = 5  # one document in five is altered to try the proofs


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def joined(digests: Column) -> Column:
    """Digests one after the other as one text."""
    return F.array_join(digests, "")


def leaf_digest(text: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes, so that no two rows read alike."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*(field(text if c == "text" else F.col(c)) for c in FIELDS))


def with_ranks(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` (tree, place, ...) with ``lo``, their rank by place in their tree, and ``n``, the tree's size."""
    number = F.monotonically_increasing_id()
    rows = write_table(rows.repartitionByRange("tree", "place").sortWithinPartitions("tree", "place")
                       .withColumn("number", number), path)
    part = F.shiftright("number", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("rows").over(of_tree.orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(of_tree).alias("n"))
    return rows.withColumn("part", part).join(starts, ["tree", "part"]).withColumn(
        "lo", F.col("number") + F.col("shift")).drop("number", "part", "shift")


def run_of(level: int) -> Column:
    """Bucket of a node's parent at ``level``: which of the level's intervals its first leaf lies in."""
    return F.floor(F.col("lo") / FAN ** level)


def tree_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Nodes of each level above the leaves: tree, n, lo, hi, digest and their children with intervals.

    ``leaves`` has tree, n, lo and digest. A tree has no nodes above its single top.
    """
    largest = leaves.agg(F.max("n")).first()[0] or 0
    levels, below = [], leaves.select("tree", "n", "lo", (F.col("lo") + 1).alias("hi"), "digest")
    while FAN ** len(levels) < largest:
        child = F.struct("lo", "hi", "digest")
        runs = below.filter(F.col("n") > FAN ** len(levels)).groupBy("tree", "n", run_of(len(levels) + 1).alias("run")).agg(
            F.sort_array(F.collect_list(child)).alias("children"))
        nodes = runs.select("tree", "n", F.element_at("children", 1)["lo"].alias("lo"),
                            F.element_at("children", -1)["hi"].alias("hi"),
                            digest(joined(F.col("children.digest"))).alias("digest"), "children")
        below = write_table(nodes, f"{path}/{len(levels) + 1}")
        levels.append(below)
    return levels


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with the columns of ``tops`` (tree, path, ...), their path led down from the top.

    A path lists the siblings ``before`` and ``after`` a node, from its own run upwards.
    """
    extra = [F.col(f"up.{c}").alias(c) for c in tops.columns if c not in ("tree", "path")]
    above = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves.withColumn("hi", F.col("lo") + 1)
        own = [F.col(f"own.{c}") for c in nodes.columns]
        is_top = F.col("n") <= FAN ** level
        led = nodes.filter(is_top).alias("own").join(tops.alias("up"), F.col("own.tree") == F.col("up.tree")).select(
            *own, "up.path", *extra)
        if above is not None:
            inside = nodes.filter(~is_top).withColumn("run", run_of(level + 1)).alias("own").join(
                above.withColumn("run", run_of(level + 1)).alias("up"),
                (F.col("own.tree") == F.col("up.tree")) & (F.col("own.run") == F.col("up.run"))
                & (F.col("own.lo") >= F.col("up.lo")) & (F.col("own.hi") <= F.col("up.hi")))
            before = F.filter("up.children", lambda c: c["hi"] <= F.col("own.lo"))
            after = F.filter("up.children", lambda c: c["lo"] >= F.col("own.hi"))
            step = F.struct(joined(before["digest"]).alias("before"), joined(after["digest"]).alias("after"))
            led = led.unionByName(inside.select(*own, F.concat(F.array(step), F.col("up.path")).alias("path"), *extra))
        above = led
    return above


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, start, lambda own, step: digest(step["before"], own, step["after"]))


def manifest(documents: DataFrame) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of each document.

    Every fifth document, by the checksum of its id, is folded from a copy with
    A-Z in lower case: it verifies only if that changes nothing.
    """
    path = job_dir(documents.sparkSession, "merkle")
    altered = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(TAMPER_SHARE)) == 0
    leaf = leaf_digest(F.col("text"))
    hashed = documents.select(*FIELDS).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id", leaf.alias("digest"),
        F.when(altered & F.col("text").rlike("[A-Z]"), leaf_digest(F.translate("text", UPPER, LOWER))).alias("other"))
    hashed = write_table(hashed, f"{path}/hashes")  # ranking reads them twice
    leaves = with_ranks(hashed.withColumn("place", F.struct("doc_id", "digest")).drop("doc_id"), f"{path}/leaves")
    levels = tree_levels(leaves, f"{path}/levels")

    subroots = leaves.filter("n = 1").select("tree", "digest")
    for level, nodes in enumerate(levels, 1):
        subroots = subroots.unionByName(nodes.filter(F.col("n") <= FAN ** level).select("tree", "digest"))
    sources = with_ranks(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest"), f"{path}/sources")
    above = tree_levels(sources, f"{path}/source_levels")
    top = (above[-1] if above else sources).select("tree", F.col("digest").alias("root"), F.array().cast(
        "array<struct<before:string,after:string>>").alias("path"))
    tops = with_paths(sources, above, top).select(F.col("place").alias("tree"), "path", F.col("digest").alias("subroot"), "root")

    proof = F.flatten(F.transform("path", lambda step: F.array(step["before"], step["after"])))
    return with_paths(leaves, levels, tops).select(
        F.col("place.doc_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        digest(joined(proof)).alias("proof_sha256"),
        folded(F.coalesce("other", "digest"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest of all documents and try every document's proof."""
    return manifest(read_corpus(spark, data_dir))
