"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes its set of hashed shingles and a MinHash signature. Texts
   with equal sets are one class from here on.
2. Classes that agree in one band of the signature are candidates; chains of
   candidates form clusters.
3. In a cluster, signatures are compared batch by batch. A pair is dropped once
   the posterior chance that it reaches the threshold falls below
   ``MISS_CHANCE``; what survives is confirmed on the full sets. Pairs already
   connected are not compared again. Clusters over ``BLOCK`` classes are
   compared in pairs of blocks, one task each.
4. Confirmed links give the components.

Edge cases: null texts and texts without words have an empty set, which links
with nothing; a text shorter than a shingle is one shingle; repeated rows are
in one component; rows with a null id count, but never name a component while
another id is there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import lower_words, word_hashes
from panelcast.llm.components import connected_components
from panelcast.llm.corpus import read_corpus
from panelcast.llm.membership import split_by_keys
from panelcast.session import job_dir, write_table

HASHES = 144
NO_BAND_CHANCE = 1e-4
BATCH = 24
MISS_CHANCE = 1e-5
BLOCK = 1000
FACTORS, OFFSETS = np.random.default_rng(17).integers(0, 2**32, (2, HASHES), dtype=np.uint32)
FACTORS |= np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles."""
    words, bounds = lower_words(texts)
    hashes = word_hashes(words)
    return [_shingles(hashes[a:b], width) for a, b in zip(bounds, bounds[1:])]


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    width = min(width, len(hashes))
    if not width:
        return hashes
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        out ^= hashes[k:k + len(out)]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set, 32 bits for each hash function."""
    low, high = np.full(len(FACTORS), 2**32 - 1, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(high), 2048):
        part = np.multiply(FACTORS[:, None], high[at:at + 2048])
        part += OFFSETS[:, None]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def band_rows(percent: int) -> int:
    """The most rows a band may have so that a pair at the threshold shares one, but for ``NO_BAND_CHANCE``."""
    return max((r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (HASHES // r) <= NO_BAND_CHANCE), default=1)


@cache
def fewest_matches(percent: int) -> list[int]:
    """Matches a pair needs after each batch to stay in, from a uniform prior on its similarity."""
    grid = (np.arange(2000) + 0.5) / 2000
    out = []
    for n in range(BATCH, len(FACTORS) + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
        weight = np.exp(logs - logs.max(axis=1, keepdims=True))
        chance = weight[:, grid >= percent / 100].sum(axis=1) / weight.sum(axis=1)
        out.append(int(np.argmax(chance >= MISS_CHANCE)))
    return out


def link_block(keys: list, signatures: np.ndarray, sets: list[np.ndarray], left: int, percent: int) -> list[tuple]:
    """Confirmed links that connect all similar classes; the first ``left`` are compared with all later ones."""
    n = len(keys)
    sizes, group, links, needed = np.array([len(s) for s in sets]), np.arange(n), [], fewest_matches(percent)
    for i in range(min(left, n - 1)):
        rest = np.arange(i + 1, n)
        rest = rest[(group[rest] != group[i])
                    & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        matches = np.zeros(len(rest), int)
        for b, least in enumerate(needed):
            part = slice(b * BATCH, (b + 1) * BATCH)
            matches += (signatures[rest, part] == signatures[i, part]).sum(axis=1)
            rest, matches = rest[matches >= least], matches[matches >= least]
        for j in rest[np.argsort(-matches, kind="stable")]:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return links


def with_shingles(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, set_key, n_shingles, signature and text of each document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                sets = shingle_sets(part["text"], width)
                raw = [s.tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([signature(s).tobytes() for s in sets], pa.binary()), part["text"]],
                    names=["doc_id", "set_key", "n_shingles", "signature", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        add, "doc_id long, set_key binary, n_shingles long, signature binary, text string")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links of ``percent`` or more.

    ``text_key`` is a hash of the text, which tells rows with equal ids apart.
    """
    spark = documents.sparkSession
    path = job_dir(spark, "near_duplicates")
    docs = write_table(with_shingles(documents, width), f"{path}/shingles")
    size = 4 * band_rows(percent)
    bands = F.transform(F.sequence(F.lit(0), F.lit(4 * HASHES // size - 1)),
                        lambda b: F.xxhash64(b, F.substring("signature", b * size + 1, F.lit(size))))
    in_band = docs.filter("n_shingles > 0").select("set_key", F.explode(bands).alias("band")).distinct()
    in_band = write_table(in_band, f"{path}/bands")
    first = in_band.groupBy("band").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).filter("n > 1")
    chained = in_band.join(first, "band").select(F.col("set_key").alias("a"), "b")
    clusters = write_table(connected_components(chained), f"{path}/clusters")

    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = clusters.join(sizes, "root").withColumn("block", block)
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.col("node").alias("set_key"), "root", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    # Texts are half the size of their sets, so they travel and the sets are made anew.
    members = clusters.select(F.col("node").alias("set_key"))
    key = F.xxhash64("set_key")
    likely, _ = split_by_keys(docs.filter("n_shingles > 0").select("set_key", "signature", "text"), key, members, key)
    classes = likely.dropDuplicates(["set_key"]).join(members, "set_key", "left_semi")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "set_key"])
        both = group["low"].iloc[0] != group["high"].iloc[0]
        left = int((group["block"] == group["low"]).sum()) if both else len(group)
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint32).reshape(len(group), -1)
        sets = shingle_sets(pa.array(group["text"], pa.string()), width)
        return pd.DataFrame(link_block(group["set_key"].tolist(), signatures, sets, left, percent), columns=["a", "b"])

    links = pairs.join(classes, "set_key").groupBy("root", "low", "high").applyInPandas(link, "a binary, b binary")
    linked = connected_components(links).withColumnRenamed("node", "set_key")
    # Where the set is empty, each row stands alone.
    low = docs.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("low")).join(
        linked, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    lowest = low.groupBy("root").agg(F.min("low").alias("component_id"))
    of_class = low.join(lowest, "root").select("set_key", "component_id")
    return docs.select("doc_id", "n_shingles", "set_key", F.xxhash64("text").alias("text_key")).join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Drop all near-duplicates but the one whose id names the component; of rows that repeat it, one stays.

    Rows with equal ids are told apart by their text.
    """
    found = write_table(near_duplicates(documents), job_dir(documents.sparkSession, "near_duplicate_groups"))
    rows = found.groupBy("doc_id", "text_key").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    concerned = rows.withColumn("extra", ~F.col("doc_id").eqNullSafe(F.col("component_id"))).filter("extra or n > 1")
    key = F.xxhash64("doc_id", "text_key")
    likely, others = split_by_keys(documents, F.xxhash64("doc_id", F.xxhash64("text")), concerned, key)
    row = F.struct(*documents.columns).alias("row")
    matched = likely.select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("key")).join(
        concerned, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left").filter(
        ~F.coalesce("extra", F.lit(False)))
    once = matched.filter("n > 1").dropDuplicates(["id", "key"])
    return others.unionByName(matched.filter("n is null").select("row.*")).unionByName(once.select("row.*"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % or more of their three-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir), 3, 85).drop("text_key").withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
