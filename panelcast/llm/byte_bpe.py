"""Byte-level BPE: encode texts to token ids and decode them again.

A text is split by a pattern, and in each distinct piece neighbouring byte
strings are merged in order of their rank until no ranked pair is left. Decoding
joins the ids' byte strings. Ids equal those of the usual libraries for the same
rank file and pattern, without special tokens.

Edge cases: a null text encodes like an empty one, to no ids; repeated rows each
get their result; pieces of any length merge in near-linear time.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KNOWN_PIECES = 400_000  # pieces a task remembers; it starts anew beyond them


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each token, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece."""
    if piece in ranks:
        return (ranks[piece],)
    parts: list[bytes | None] = [piece[k:k + 1] for k in range(len(piece))]
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    pairs = [(rank, k, 2) for k in range(len(parts) - 1) if (rank := ranks.get(piece[k:k + 2])) is not None]
    heapq.heapify(pairs)
    while pairs:
        _, k, size = heapq.heappop(pairs)
        left, n = parts[k], after[k]
        if left is None or n >= len(parts) or len(left) + len(parts[n]) != size:
            continue  # one of the two has been merged since
        parts[k], parts[n], after[k] = left + parts[n], None, after[n]
        if after[k] < len(parts):
            before[after[k]] = k
        for a, b in ((before[k], k), (k, after[k])):
            if a >= 0 and b < len(parts):
                both = parts[a] + parts[b]
                if (rank := ranks.get(both)) is not None:
                    heapq.heappush(pairs, (rank, a, len(both)))
    return tuple(ranks[p] for p in parts if p is not None)


class ByteBpe(dict):
    """Encoder that remembers the ids of the distinct pieces it has merged."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_PIECES:
            self.clear()
        ids = self[piece] = merge_piece(piece.encode(), self.ranks)
        return ids

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text or ""))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and the token ids of each text."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                ids = pa.array([bpe.encode(t.as_py()) for t in part["text"]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def digest_round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens and digests of each text's ids and of what they decode to."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        names = {rank: str(rank) for rank in bpe.tokens}
        for batch in batches:
            counts, listed, decoded = [], [], []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py())
                counts.append(len(ids))
                listed.append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(listed, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; the rank file's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest_round_trip(read_corpus(spark, data_dir), os.path.join(folder, RANK_FILE))
