"""Remove passages that occur more than once in a corpus, byte for byte.

A string of ``LENGTH`` bytes that starts at two or more places goes, wherever it
stands. Strings are brought together by content: the smallest hash among a
string's ``GRAM``-byte grams names its bucket, so equal strings share one, and
neighbouring strings mostly do too and travel as one segment of text. Where all
segments of a gram stand elsewhere as they are, all their strings are repeated.
Text is moved only for grams that occur again with other surroundings.

Each bucket's suffixes are sorted in two stages: those smaller than their
successor directly, the others induced from them by scanning the buckets of first
bytes in order. Equal strings are then neighbours with a long common prefix.

Edge cases: a null text counts as empty; texts shorter than ``LENGTH`` bytes stay
whole; a row that repeats another's text loses what the other loses, which is
all of it from ``LENGTH`` bytes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus, whole_text
from panelcast.session import job_dir, write_table

LENGTH = 200
GRAM = 64  # a power of two
BUCKET_BYTES = 1_000_000  # text that one sort holds, on average


def words_at(data: bytes, count: int, offset: int) -> np.ndarray:
    """The eight bytes from each of the first ``count`` places on, moved by ``offset``."""
    return np.ndarray((count,), "<u8", data, offset, (1,)).astype(np.uint64)


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Smallest gram hash, first and last start of each run of strings that share it, the gram's places in the text, and the run's hash."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    low, reach = words_at(data, len(data) - 7, 0), 8
    while True:
        low *= np.uint64(0x9E3779B97F4A7C15)
        low ^= low >> np.uint64(31)
        if reach == GRAM:
            break
        low = low[:-reach] * np.uint64(3) + low[reach:]
        reach *= 2
    grams = low
    width, reach = LENGTH - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:len(low) - (width - reach)], low[width - reach:])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    smallest, last = low[first], np.append(first[1:], len(low)) - 1
    maybe = np.zeros(1 << 16, bool)
    maybe[smallest & np.uint64(0xFFFF)] = True
    values, times = np.unique(grams[maybe[grams & np.uint64(0xFFFF)]], return_counts=True)
    whole = [xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
    return (smallest.view(np.int64), first, last, times[np.searchsorted(values, smallest)],
            np.array(whole, np.uint64).view(np.int64))


def sort_suffixes(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Places of ``data`` in the order of the text from there on, for ``LENGTH`` bytes at least.

    ``ends`` are the places behind each segment; no suffix reaches beyond its own.
    """
    text = np.frombuffer(data, np.uint8)
    last = np.zeros(len(text), bool)
    last[ends - 1] = True
    starts = np.zeros(len(text) + 1, bool)
    starts[np.concatenate([[0], ends])] = True
    # A run of one byte is smaller than its successor if what follows the run is larger.
    following = np.append(text[1:], 0)
    turn = np.where((text != following) | last, np.arange(len(text)), len(text))
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = (text[turn] < following[turn]) & ~last[turn]

    direct = np.flatnonzero(smaller)
    limit = ends[np.searchsorted(ends, direct, "right")]
    keys = [data[a:b] for a, b in zip(direct.tolist(), np.minimum(direct + LENGTH, limit).tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(places: np.ndarray, byte: int) -> np.ndarray:
        """Queue the larger predecessors by their first byte; returns those that start with ``byte``."""
        earlier = places[~starts[places]] - 1
        earlier = earlier[~smaller[earlier]]
        heads = text[earlier]
        order = np.argsort(heads, kind="stable")
        cuts = np.flatnonzero(np.diff(heads[order])) + 1
        own = earlier[:0]
        for part in np.split(earlier[order], cuts) if len(order) else ():
            if text[part[0]] == byte:
                own = part
            else:
                waiting[text[part[0]]].append(part)
        return own

    closing = ends - 1
    for byte in np.unique(text[closing]):
        waiting[byte].append(closing[text[closing] == byte])
    out = []
    for byte in range(256):
        now = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(now):
            out.append(now)
            now = induce(now, byte)
        own = direct[bounds[byte]:bounds[byte + 1]]
        out.append(own)
        induce(own, byte)
    return np.concatenate(out)


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each of the distinct segments, which of its strings occur elsewhere among them."""
    data, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
    order = sort_suffixes(data, ends)
    limit = np.repeat(ends, np.diff(ends, prepend=0))
    order = order[order + LENGTH <= limit[order]]
    # Adjacent common prefixes, as far as they matter.
    same = np.arange(len(order) - 1)
    for offset in range(0, LENGTH, 8):
        words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    again = np.zeros(len(data), bool)
    again[order[same]] = again[order[same + 1]] = True
    return np.split(again, ends[:-1])


def runs(marked: np.ndarray) -> np.ndarray:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return edges.reshape(-1, 2) - [0, 1]


def find_repeats(texts: DataFrame) -> DataFrame:
    """key and array of [first, last] starts of repeated strings, for ``texts`` with key and data."""
    spark = texts.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                found = [segments(d.as_py()) for d in part["data"]]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                gram, first, last, times, whole = (np.concatenate([f[k] for f in found]) for k in range(5))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram), part["key"].take(pa.array(rows)), pa.array(first.astype(np.int32)),
                     pa.array(last.astype(np.int32)), pa.array(times.astype(np.int32)), pa.array(whole)],
                    names=["gram", "key", "first", "last", "times", "whole"])

    path = job_dir(spark, "repeats")
    places = write_table(
        texts.mapInArrow(cut, "gram long, key binary, first int, last int, times int, whole long"), f"{path}/places")
    again = places.groupBy("gram", "whole").agg(F.sum("times").alias("times"), F.count("*").alias("n")).groupBy("gram").agg(
        F.sum("times").alias("times"), (F.min("n") > 1).alias("all_again")).filter("times > 1").drop("times")
    wanted = write_table(places.join(again, "gram").groupBy("key", "gram", "first", "last", "all_again").agg(
        F.count("*").alias("copies")), f"{path}/wanted")
    unsure = wanted.filter("not all_again")
    length = F.col("last") - F.col("first") + LENGTH
    parts = texts.join(unsure, "key").select(
        "gram", "key", "first", "copies", F.substring("data", F.col("first") + 1, length).alias("part")).distinct()
    size = unsure.agg(F.sum(length)).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        number = {p: k for k, p in enumerate(dict.fromkeys(group["part"]))}
        times = group.groupby("part")["copies"].sum()
        marks = repeated_starts(list(number))
        for key, first, part in zip(group["key"], group["first"], group["part"]):
            marked = marks[number[part]] if times[part] == 1 else np.arange(len(part)) <= len(part) - LENGTH
            rows += [(key, first + a, first + b) for a, b in runs(marked).tolist()]
        return pd.DataFrame(rows, columns=["key", "first", "last"])

    found = parts.groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket")).applyInPandas(
        compare, "key binary, first int, last int").unionByName(wanted.filter("all_again").select("key", "first", "last"))
    return found.groupBy("key").agg(F.collect_list(F.array("first", "last")).alias("repeats"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, the removed ``spans`` in bytes and ``kept``, the bytes that stay."""
    data = F.encode(whole_text(F.col("text")), "UTF-8")
    texts = documents.select(F.col("doc_id").cast("long"), data.alias("data")).withColumn(
        "key", F.substring(F.unhex(F.sha2("data", 256)), 1, 16))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                spans, kept = [], []
                for text, repeats in zip(part["data"].to_pylist(), part["repeats"].to_pylist()):
                    merged: list[list[int]] = []
                    for first, last in sorted(repeats or ()):
                        if merged and first <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], last + LENGTH)
                        else:
                            merged.append([first, last + LENGTH])
                    edges = [0, *(x for span in merged for x in span), len(text)]
                    spans.append(merged)
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(t.as_py()) for t in part["data"]], pa.int64()),
                     pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(find_repeats(texts.select("key", "data")), "key", "left").select(
        "doc_id", "data", "repeats").mapInArrow(remove, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
