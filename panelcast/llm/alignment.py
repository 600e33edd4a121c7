"""Align the tokens of two tokenizers over the same texts.

Both encode a space and the text: one by byte-level BPE, one by a sentence-piece model.
In each batch of texts, as-of merges keyed by document find for every token of one
side the other side's token that covers its start. Both directions together give
all pairs of overlapping tokens, the links. Where tokens of both sides end at the same
byte, a group ends.

How many documents hold a pair of ids linked is counted over the whole corpus. Each
batch asks for its distinct pairs only, and keeps its links as places in that list, so neither
links nor counts of the corpus ever meet in one task.

Edge cases: a text has no tokens if it is null or empty, or if the tokens of a side
do not give back its bytes; tokens' control strings inside texts are plain text; rows with
equal ids are documents of their own; a long text is encoded whole; an empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import PATTERN, read_ranks
from panelcast.llm.corpus import read_corpus
from panelcast.session import job_dir, write_table

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BATCH_BYTES = 4 << 20
SUMS = "n_a long, n_b long, n_groups long, n_links long"
SCHEMA = f"batch long, doc_id long, {SUMS}, groups_sha256 string, links binary, pairs array<long>, holders array<long>"


def piece_bytes(model: sentencepiece.SentencePieceProcessor, token: int) -> bytes:
    """What a piece stands for in a text."""
    piece = model.id_to_piece(token)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(token) else piece.replace("▁", " ").encode()


class Tokenizers:
    """Both tokenizers, the bytes of their tokens, and their ids as written in a list of groups."""

    def __init__(self, rank_file: str, piece_file: str):
        ranks = read_ranks(rank_file)
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes = (pa.array(sorted(ranks, key=ranks.get), pa.large_binary()),
                      pa.array([piece_bytes(self.b, k) for k in range(len(self.b))], pa.large_binary()))
        self.written = pa.array([f"{k}{end}" for side, ends in zip(self.bytes, (",|", ",;"))
                                 for end in ends for k in range(len(side))], pa.large_binary())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text on both sides."""
        return ([self.a.encode_to_numpy(" " + t).astype(np.int64) for t in texts],
                [np.asarray(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)])


@cache
def load_tokenizers(rank_file: str, piece_file: str) -> Tokenizers:
    """The tokenizers, loaded once in each Python process."""
    return Tokenizers(rank_file, piece_file)


def joined(table: pa.Array, picks: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The picked entries one after the other, and where each ends."""
    taken = table.take(pa.array(picks))
    return (taken.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), np.frombuffer(taken.buffers()[1], np.int64)[1:len(picks) + 1]


def token_table(table: pa.Array, ids: list[np.ndarray], texts: list[bytes]) -> tuple[pd.DataFrame, np.ndarray]:
    """Tokens of all texts with their place in the joined texts, and which texts they give back."""
    tokens = np.concatenate([*ids, np.empty(0, np.int64)])
    data, ends = joined(table, tokens)
    last = np.cumsum([0, *map(len, ids)])
    at = np.concatenate([[0], ends])[last]
    exact = np.array([data[x:y] == t for x, y, t in zip(at, at[1:], texts)], bool)
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), np.diff(last)), "id": tokens, "start": starts, "end": ends}), exact


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For the start of each token, the row of the other side's token that covers it."""
    found = pd.merge_asof(tokens[["start", "doc"]], others[["start", "doc"]].assign(row=np.arange(len(others))), on="start", by="doc")
    return found["row"].to_numpy(np.int64)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of tokens that share a byte."""
    of_a, of_b = covering(a, b), covering(b, a)
    new = a["start"].to_numpy()[of_b] != b["start"].to_numpy()  # tokens that start together are found from both sides
    return np.concatenate([np.arange(len(a)), of_b[new]]), np.concatenate([of_a, np.flatnonzero(new)])


def written_groups(tools: Tokenizers, a: pd.DataFrame, b: pd.DataFrame, n_docs: int) -> tuple[np.ndarray, list[str]]:
    """Number of groups of each text, and the digest of their ids."""
    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    group_a, group_b = np.searchsorted(ends, a["end"]), np.searchsorted(ends, b["end"])
    groups = np.bincount(a["doc"][a["end"].isin(ends)], minlength=n_docs)
    n_a, n_b = len(tools.bytes[0]), len(tools.bytes[1])
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a["id"] + n_a * (a["end"].to_numpy() == ends[group_a])
    order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * n_a + b["id"] + n_b * (b["end"].to_numpy() == ends[group_b])
    data, at = joined(tools.written, order)
    sizes = np.bincount(a["doc"], minlength=n_docs) + np.bincount(b["doc"], minlength=n_docs)
    at = np.concatenate([[0], at])[np.cumsum([0, *sizes])]
    return groups, [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


def align(tools: Tokenizers, batch: int, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for a batch of texts; the first row also lists the batch's linked pairs."""
    texts = [t or "" for t in texts]
    whole, n = [f" {t}".encode() if t else b"" for t in texts], len(texts)
    ids = [[x if t else x[:0] for x, t in zip(side, texts)] for side in tools.encode(texts)]
    (a, exact_a), (b, exact_b) = (token_table(table, side, whole) for table, side in zip(tools.bytes, ids))
    if not (exact := exact_a & exact_b).all():
        a, b = (token_table(table, [x if ok else x[:0] for x, ok in zip(side, exact)], whole)[0] for table, side in zip(tools.bytes, ids))
    row_a, row_b = overlaps(a, b)
    doc = a["doc"].to_numpy()[row_a]
    link, pairs = pd.factorize(a["id"].to_numpy()[row_a] * len(tools.bytes[1]) + b["id"].to_numpy()[row_b])
    holders = np.bincount(pd.unique(doc * max(len(pairs), 1) + link) % max(len(pairs), 1), minlength=len(pairs))
    n_links = np.bincount(doc, minlength=n)
    link = np.split(link[np.argsort(doc, kind="stable")].astype(np.int32), np.cumsum(n_links)[:-1])
    groups, digests = written_groups(tools, a, b, n)
    first = [None] * (n - 1)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n, batch)), doc_ids, pa.array(np.bincount(a["doc"], minlength=n)), pa.array(np.bincount(b["doc"], minlength=n)),
        pa.array(groups), pa.array(n_links), pa.array(digests), pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in link], pa.binary()),
        pa.array([pairs, *first], pa.list_(pa.int64())), pa.array([holders, *first], pa.list_(pa.int64()))],
        names=["batch", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs", "holders"])


def aligned_batches(documents: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Align the texts in batches of about ``BATCH_BYTES``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number = load_tokenizers(rank_file, piece_file), TaskContext.get().partitionId() << 32
        for rows in batches:
            sizes = np.cumsum([len(t or "") for t in rows["text"].to_pylist()])
            cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), rows.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    yield align(tools, number, rows["doc_id"][start:end], rows["text"][start:end].to_pylist())
                    number += 1

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(add, SCHEMA)


def sum_links(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """For each document of a batch, its links with the most frequent partner, and the sum of their counts."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    count[counts["place"]], best[counts["place"]] = counts["count"], counts["best"]
    links = [np.frombuffer(pa.decompress(x, 4 * n, "zstd"), np.int32) if n else [] for x, n in zip(docs["links"], docs["n_links"])]
    return docs.drop(columns=["links", "batch"]).assign(
        n_best=[int(best[x].sum()) if len(x) else 0 for x in links], count_sum=[int(count[x].sum()) if len(x) else 0 for x in links])


def align_tokens(documents: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Numbers of tokens, groups and links of each document, and how usual its links are in the corpus.

    ``n_best`` counts links whose pair of ids is held by the most documents among all pairs
    with the same first id; ``count_sum`` adds up the holders of all links.
    """
    path = job_dir(documents.sparkSession, "alignment")
    rows = write_table(aligned_batches(documents, rank_file, piece_file), f"{path}/batches")
    asked = rows.filter("pairs is not null").select("batch", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "of")).select(
        "batch", "place", F.col("of.pairs").alias("pair"), F.col("of.holders").alias("holders"))
    width = len(sentencepiece.SentencePieceProcessor(model_file=piece_file))
    counts = write_table(asked.groupBy("pair").agg(F.sum("holders").alias("count")), f"{path}/counts")
    counts = counts.withColumn("a", F.floor(F.col("pair") / width))
    top = counts.groupBy("a").agg(F.max("count").alias("top"))
    counts = counts.join(top, "a").select("pair", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    found = asked.drop("holders").join(counts, "pair").select(F.col("batch").alias("of_batch"), "place", "count", "best")
    return rows.drop("pairs", "holders").groupBy("batch").cogroup(found.groupBy("of_batch")).applyInPandas(
        sum_links, f"doc_id long, {SUMS}, groups_sha256 string, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of all documents; ``TOKENIZER_DIR`` names the folder of both vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_corpus(spark, data_dir), os.path.join(folder, RANK_FILE), os.path.join(folder, PIECE_FILE))
