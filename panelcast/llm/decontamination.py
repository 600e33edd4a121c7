"""Find test items in documents, also with small edits.

An item may differ from the document in ``ERRORS`` of its bytes. It is cut
into one piece more than it may have edits, so at least one piece must stand in
the document unchanged. One pass over the text looks up the start
of every piece; around each hit, the bit-parallel edit distance decides. Case and white space
runs don't count.

Edge cases: null or blank texts and items match nothing; repeated items and
rows are reported each; items are searched in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_corpus

ERRORS = 0.08
BLOCK_CHARS = 4_000_000  # characters of test items searched at once
KEYS = (8, 6)  # bytes at the start of a piece that are looked up; few items have pieces under 8 bytes


def plain(text: str | None) -> bytes:
    """Lower case with single spaces, as UTF-8."""
    return " ".join((text or "").lower().split()).encode()


def nearest(item: bytes, text: bytes, budget: int) -> int | None:
    """Least edit distance between ``item`` and any part of ``text``, if within ``budget``.

    Myers' algorithm: one bit for each character of the item, one step for each of the text.
    """
    where: dict[int, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, now = every, 0, len(item)
    best = now
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises = down | ~(diagonal | up) & every
        falls = up & diagonal
        now += bool(rises & last) - bool(falls & last)
        rises, falls = rises << 1 & every, falls << 1 & every
        up, down = falls | ~(diagonal | rises) & every, rises & diagonal
        best = min(best, now)
    return best if best <= budget else None


class ItemFinder:
    """Finds a block of test items in batches of texts."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        self.short = [n for n, (_, item) in enumerate(items) if len(item) < max(KEYS)]
        self.lookups = {size: Lookup(size) for size in KEYS}
        for n, (_, item) in enumerate(items):
            if len(item) >= max(KEYS):
                pieces = int(len(item) * ERRORS) + 1
                cuts = [len(item) * k // pieces for k in range(pieces + 1)]
                size = next(k for k in KEYS if k <= len(item) // pieces)
                for a, b in zip(cuts, cuts[1:]):
                    self.lookups[size].add(item[a:b], n, a)

    def find(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text, the number of each item in it with the least edit distance."""
        plain_texts = [plain(t) for t in texts]
        found: list[dict[int, int]] = [{n: 0 for n in self.short if self.items[n][1] in t} for t in plain_texts]
        joined = b"\0".join(plain_texts) + b"\0" * 8
        starts = np.cumsum([0, *(len(t) + 1 for t in plain_texts)])
        tried = set()
        for at, pieces in (hit for lookup in self.lookups.values() for hit in lookup.hits(joined)):
            doc = int(np.searchsorted(starts, at, "right")) - 1
            text, at = plain_texts[doc], at - int(starts[doc])
            for n, offset, piece in pieces:
                if (doc, n, at - offset) in tried or found[doc].get(n) == 0 or not text.startswith(piece, at):
                    continue
                tried.add((doc, n, at - offset))
                item, budget = self.items[n][1], int(len(self.items[n][1]) * ERRORS)
                part = text[max(0, at - offset - budget):max(0, at - offset + len(item) + budget)]
                distance = 0 if item in part else nearest(item, part, budget)
                if distance is not None:
                    found[doc][n] = min(distance, found[doc].get(n, distance))
        return found


class Lookup:
    """Pieces of items by their first ``size`` bytes, up to 8."""

    def __init__(self, size: int):
        self.size, self.pieces = size, {}

    def add(self, piece: bytes, item: int, offset: int) -> None:
        self.pieces.setdefault(int.from_bytes(piece[:self.size], "little"), []).append((item, offset, piece))

    def hits(self, text: bytes) -> Iterator[tuple[int, list[tuple[int, int, bytes]]]]:
        """Each place of the text where pieces may begin, with those pieces; the text has 8 more bytes at its end."""
        if not self.pieces:
            return
        wanted, seen = np.array(sorted(self.pieces), np.uint64), np.zeros(1 << 20, bool)
        seen[_slot(wanted)] = True
        for first in range(0, len(text) - 7, 1 << 22):
            count = min(1 << 22, len(text) - 7 - first)
            keys = np.ndarray((count,), "<u8", text, first, (1,)) & np.uint64((1 << 8 * self.size) - 1)
            places = np.flatnonzero(seen[_slot(keys)])
            places = places[np.isin(keys[places], wanted)]
            yield from zip((places + first).tolist(), map(self.pieces.get, keys[places].tolist()))


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items in plain form, in lists of bounded size."""
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for n in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).select("item_id", "text")
        yield [(r["item_id"], text) for r in rows.collect() if (text := plain(r["text"]))]


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id and the edit distance of every item found in a document."""
    def search(block: list[tuple[int, bytes]]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block)
            for batch in batches:
                found = finder.find(batch["text"].to_pylist())
                rows = [(i, block[n][0], d) for i, items in zip(batch["doc_id"].to_pylist(), found)
                        for n, d in items.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "distance"])
        return run

    out = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, distance int")
    source = documents.select(F.col("doc_id").cast("long"), "text")
    for block in item_blocks(items):
        out = out.unionByName(source.mapInArrow(search(block), out.schema))
    return out


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold none of the items."""
    for block in item_blocks(items):
        def clean(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block)
            for batch in batches:
                yield batch.filter(pa.array([not x for x in finder.find(batch["text"].to_pylist())], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
