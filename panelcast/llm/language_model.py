"""Score texts with a word n-gram model kept in a compact trie.

The trie's first level holds words as contexts, with monotone pointers to their
runs of successors; the second holds the successors of each run in order, with their
discounted probabilities rounded to ``STEP``. Contexts, words and pointers are
ascending sequences in Elias-Fano form. A pair is looked up by its context, and
then by halving within that context's run.

The trie is split into shards by hash of the context, one task each; the run of
a very common word is cut into pieces, which lie in different shards. Texts are
taken in parts: a part sends each of its distinct words and pairs once to the shard
it belongs to, with its count, and gets the answer over all texts back. So the
model grows with the texts, holds every pair of the texts it learns from, and
no machine holds it as a whole.

Edge cases: a null text is only an end; words are told apart by 63-bit hashes, and the
successors in a shard by 40 bits; without training texts every probability is one over
one unseen word; texts of any length are scored whole; an empty table gives no rows; a column
named like an added one keeps its name, and the added one takes the next free name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.batches import distinct_hashes, lower_words
from panelcast.llm.corpus import free_name, read_corpus
from panelcast.session import job_dir, write_table

DISCOUNT = 0.75
STEP = 1 / 4096  # probabilities of successors are kept as multiples of this, in log10
PART_BYTES = 16 << 20  # text that a task holds as tokens at once
SHARD_TOKENS = 4_000_000  # tokens for each shard of the trie
SHORT = 5  # bytes of a word's hash that tell it from a shard's other successors, a few million at most
RUN_TOKENS = 1_000_000  # a context seen more often has its run cut into pieces
LOOKUPS = 1 << 18  # numbers looked up at once, so that they stay in the processor's cache
WORD = np.uint64(1)  # lowest bit of a word's number
END = np.uint64(1)  # stands for the end of a text, and for the context of its first word
MIX = np.uint64(0x9E3779B97F4A7C15)


class EliasFano:
    """An ascending sequence of distinct numbers, by their low bits and a unary list of their high parts."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.low, self.bits, self.zeros = (arrays[f"{name}.{k}"] for k in ("low", "bits", "zeros"))
        self.shift, self.size = np.uint64(arrays[f"{name}.shift"][0]), len(self.low)

    @staticmethod
    def pack(values: np.ndarray, universe: int, name: str) -> dict[str, np.ndarray]:
        n = max(len(values), 1)
        shift = max(0, (universe // n).bit_length() - 1)
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if shift <= 8 * np.dtype(t).itemsize)
        high = (values >> np.uint64(shift)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (universe >> shift) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
        return {f"{name}.low": (values & np.uint64((1 << shift) - 1)).astype(kind), f"{name}.bits": words,
                f"{name}.zeros": zeros.astype(np.uint32), f"{name}.shift": np.array([shift], np.uint64)}

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places of the sequence."""
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, index, "right") - 1
        high = self._place(self.bits[word], index - ones[word]) + word * 64 - index
        return (high.astype(np.uint64) << self.shift) | self.low[index]

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Place of the zero bit with each number, from 0."""
        word = np.searchsorted(self.zeros, number.astype(np.uint32), "right") - 1
        return word * 64 + self._place(~self.bits[word], number - self.zeros[word])

    @staticmethod
    def _place(rest: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Place, within each 64 bits, of the set bit that has ``left`` others before it."""
        place = np.zeros(len(rest), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count(rest & np.uint64((1 << step) - 1)).astype(np.int64)
            over = left >= part
            left -= part * over
            place += step * over
            rest >>= np.uint64(step) * over.astype(np.uint64)
        return place

    def _next_zero(self, place: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Place of the zero bit after ``place``, which has the given number."""
        rest = (~self.bits[place >> 6] >> (place & 63).astype(np.uint64)) >> np.uint64(1)
        lowest = rest & (~rest + np.uint64(1))
        found = place + 1 + np.bitwise_count(lowest - np.uint64(1))
        beyond = np.flatnonzero(rest == 0)
        found[beyond] = self._zero(number[beyond])
        return found

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1."""
        if not self.size or not len(values):
            return np.full(len(values), -1)
        found = np.empty(len(values), np.int64)
        for k in range(0, len(values), LOOKUPS):
            order = np.argsort(values[k:k + LOOKUPS])  # neighbours in the level are then read together
            found[k:k + LOOKUPS][order] = self._find(values[k:k + LOOKUPS][order])
        return found

    def _find(self, values: np.ndarray) -> np.ndarray:
        high = (values >> self.shift).astype(np.int64)
        low = values & np.uint64((1 << int(self.shift)) - 1)
        before = self._zero(np.maximum(high - 1, 0))
        at = np.where(high > 0, before - high + 1, 0)
        stop = np.where(high > 0, self._next_zero(before, high), before) - high
        end, open_ = stop.copy(), np.flatnonzero(at < stop)
        while len(open_):
            middle = (at[open_] + end[open_]) // 2
            less = self.low[middle] < low[open_]
            at[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[at[open_] < end[open_]]
        hit = (at < stop) & (self.low[np.minimum(at, self.size - 1)] == low)
        return np.where(hit, at, -1)


def sequence(values: np.ndarray, universe: int = 1 << 64) -> EliasFano:
    """Distinct numbers in ascending order, packed."""
    return EliasFano(EliasFano.pack(values.astype(np.uint64), universe, "level"), "level")


class Trie:
    """One shard's contexts and their successors.

    ``contexts`` are the keys of runs and ``seen`` how often each context occurs; the
    first ``lengths[0]`` of ``words`` follow the first context, and so on, ``counts`` times each.
    Both may repeat, as every part of the texts gives its own counts.
    """

    def __init__(self, contexts: np.ndarray, seen: np.ndarray, lengths: np.ndarray, words: np.ndarray, counts: np.ndarray):
        learned = np.flatnonzero(counts)
        run = np.repeat(np.arange(len(contexts)), lengths)[learned]
        held = np.unique(contexts[run])
        self.contexts, self.words = sequence(held), sequence(np.unique(words[learned]))
        place = self.contexts.find(contexts)
        pairs = place[run] * self.words.size + self.words.find(words[learned])
        order = np.argsort(pairs)
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        totals, pairs = np.add.reduceat(counts[learned][order], first) if len(first) else first, pairs[first]
        context = pairs // max(self.words.size, 1)
        self.successors = (pairs % max(self.words.size, 1)).astype(np.uint32)
        self.pointers = sequence(np.searchsorted(context, np.arange(len(held) + 1)), len(pairs) + 1)
        often = np.ones(len(held), np.int64)
        often[place[place >= 0]] = seen[place >= 0]
        chance = np.log10((totals - DISCOUNT) / often[context])
        self.chances = np.minimum(np.rint(-chance / STEP) + 1, 65535).astype(np.uint16)

    def runs(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the successors of each context begin and end."""
        place = self.contexts.find(contexts)
        held = place >= 0
        start, end = np.zeros((2, len(place)), np.int64)
        start[held], end[held] = self.pointers[place[held]], self.pointers[place[held] + 1]
        return start, end

    def find(self, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The rounded probability of each word within its run, as steps from 1 on; 0 where it isn't there."""
        word = self.words.find(words)
        at, stop = start.copy(), end.copy()
        open_ = np.flatnonzero((at < stop) & (word >= 0))
        found = np.zeros(len(words), np.uint16)
        asked = open_
        while len(open_):
            middle = (at[open_] + stop[open_]) // 2
            less = self.successors[middle] < word[open_]
            at[open_[less]] = middle[less] + 1
            stop[open_[~less]] = middle[~less]
            open_ = open_[at[open_] < stop[open_]]
        asked = asked[at[asked] < end[asked]]
        asked = asked[self.successors[at[asked]] == word[asked]]
        found[asked] = self.chances[at[asked]]
        return found


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches, one at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in equal parts of at most about ``PART_BYTES`` of text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0), np.int64))
        share = int(ends[-1]) // (int(ends[-1]) // PART_BYTES + 1) + 1 if len(ends) else 1
        cuts = np.flatnonzero(np.diff(ends // share)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            if stop > start:
                yield batch.take(pa.array(np.arange(start, stop)))  # a slice would keep the whole batch's text
                pa.default_memory_pool().release_unused()


def pack(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    if not size:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of the texts: its distinct words, and all tokens as places among them.

    Each text has an end as its last token; the end is the last of the words.
    """
    number = TaskContext.get().partitionId() << 32
    for part in read_parts(batches):
        words, bounds = lower_words(part["text"])
        hashes = np.append(distinct_hashes(words) | WORD, END)
        tokens = np.insert(np.asarray(words.indices), bounds[1:], len(hashes) - 1).astype(np.int32)
        learned = np.repeat(np.asarray(part["learned"].cast(pa.int8())), np.diff(bounds) + 1)
        row = part["row"]
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row), pa.array([len(tokens)]),
            pa.array([int(learned.sum())]), pa.array([hashes.tobytes()]), pa.array([pack(tokens)]),
            pa.array([pack(np.diff(bounds) + 1)]), pa.array([pack(learned)])],
            names=["part", "rows", "size", "n_learned", "words", "tokens", "lengths", "learned"])
        number += 1


class Part:
    """Tokens of one part of the texts, with its distinct words and pairs of neighbours."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.tokens = unpack(row["tokens"], row["size"], np.int32)
        self.learned = unpack(row["learned"], row["size"], np.int8)
        self.lengths = unpack(row["lengths"], row["texts"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        context = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        context[self.starts] = len(self.words) - 1
        context *= len(self.words)
        context += self.tokens
        codes, pairs = np.unique(context, return_inverse=True)
        self.pairs = pairs.astype(np.int32)
        self.context, self.word = codes // len(self.words), codes % len(self.words)

    def word_counts(self) -> np.ndarray:
        """How often each word stands in the model's texts of this part, and in all its texts."""
        return np.stack([np.bincount(self.tokens, x, len(self.words)) for x in (self.learned, None)], axis=1).astype(np.int64)

    def pair_counts(self) -> np.ndarray:
        """How often the model's texts in this part have each pair."""
        return np.bincount(self.pairs, self.learned, len(self.word)).astype(np.int64)


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by the trie's shard that each belongs to, and where each shard begins and ends."""
    shard = ((keys >> np.uint64(1)) % np.uint64(shards)).astype(np.uint32)
    return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])


class Runs:
    """The runs of successors that a part of the texts asks for, in the order of the trie's shards.

    ``counts`` are the part's words' counts over all texts. Every piece of a run is
    asked for, as the number of all successors decides what a context leaves to others.
    """

    def __init__(self, part: Part, counts: np.ndarray, shards: int, run_tokens: int):
        known, pieces = counts[:, 0] > 0, counts[:, 1] // run_tokens + 1
        contexts = np.unique(part.context)
        contexts = contexts[known[contexts]]
        context, first = np.repeat(contexts, pieces[contexts]), np.zeros(len(known), np.int64)
        first[contexts] = np.cumsum(pieces[contexts]) - pieces[contexts]
        keys = part.words[context] + MIX * (np.arange(len(context)) - first[context]).astype(np.uint64)
        order, self.at = by_shard(keys, shards)
        self.contexts, self.keys, rank = context[order], keys[order], np.argsort(order)
        pairs = np.flatnonzero(known[part.context] & known[part.word])
        piece = (part.words[part.word[pairs]] >> np.uint64(20)).astype(np.int64) % pieces[part.context[pairs]]
        run = rank[first[part.context[pairs]] + piece]
        self.pairs = pairs[np.argsort(run, kind="stable")]
        self.lengths = np.bincount(run, minlength=len(keys))
        self.pair_at = np.concatenate([[0], np.cumsum(self.lengths)])[self.at]

    def shards(self) -> list[tuple[int, slice, slice]]:
        """Each shard that is asked, with its runs and its pairs."""
        return [(int(k), slice(*self.at[k:k + 2]), slice(*self.pair_at[k:k + 2])) for k in np.flatnonzero(np.diff(self.at))]


def table_of(batches: Iterator[pa.RecordBatch], kinds: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_batches(batches, pa.schema(list(kinds.items())))


def joined(column: pa.ChunkedArray, sizes: np.ndarray | None = None) -> np.ndarray:
    """The numbers of all rows: plain 64-bit ones, or packed ones of which each row has so many."""
    if sizes is None:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64)
    return np.concatenate([unpack(v.as_py(), int(n), np.int64) for v, n in zip(column, sizes)])


def cut(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The values packed into rows of the given sizes."""
    return pa.array([pack(v) for v in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())


ASKED_WORDS = "shard int, part long, words binary, own binary"
ASKED_RUNS = "shard int, part long, contexts binary, seen binary, lengths binary, words binary, own binary"


def asked_kinds(ddl: str) -> dict[str, pa.DataType]:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return {name: kinds[kind] for name, kind in (field.split() for field in ddl.split(", "))}


def ask_words(part: Part, number: int, shards: int) -> pa.RecordBatch:
    """One row for each shard, with the part's words that belong to it and their counts."""
    order, at = by_shard(part.words, shards)
    words, counts = part.words[order], part.word_counts()[order]
    rows = [(int(k), number, words[at[k]:at[k + 1]].tobytes(), pack(counts[at[k]:at[k + 1]])) for k in np.flatnonzero(np.diff(at))]
    kinds = asked_kinds(ASKED_WORDS)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds.values())], names=list(kinds))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of a shard's words over all parts, and answer every part that asked.

    A part asks for a word once, so the most common word adds no more than one entry a part.
    """
    table = table_of(batches, asked_kinds(ASKED_WORDS))
    if not len(table):
        return
    sizes = np.asarray(pc.binary_length(table["words"])) // 8
    words, own = joined(table["words"]), joined(table["own"], 2 * sizes).reshape(-1, 2)
    order = np.argsort(words)
    first = np.flatnonzero(np.concatenate([[True], np.diff(words[order]) != 0]))
    totals, level = np.add.reduceat(own[order], first), sequence(words[order][first])
    distinct = [int((totals[:, 0] > 0).sum())] + [0] * (len(table) - 1)
    yield pa.RecordBatch.from_arrays([
        table["part"].combine_chunks(), table["shard"].combine_chunks(), cut(totals[level.find(words)], sizes), pa.array(distinct)],
        names=["part", "shard", "total", "distinct"])


def counted(row: dict, part: Part, shards: int) -> np.ndarray:
    """The counts of a part's words in the model's texts, and in all."""
    order, at = by_shard(part.words, shards)
    out = np.empty((len(order), 2), np.int64)
    for cell in row["n"]:
        k = cell["shard"]
        out[order[at[k]:at[k + 1]]] = unpack(cell["total"], 2 * int(at[k + 1] - at[k]), np.int64).reshape(-1, 2)
    return out


def shorten(words: np.ndarray) -> bytes:
    """The first ``SHORT`` bytes of each word's hash."""
    return words.view(np.uint8).reshape(-1, 8)[:, 8 - SHORT:].tobytes()


def lengthen(words: bytes) -> np.ndarray:
    """Shortened hashes as numbers again, with zeros at their end."""
    out = np.zeros((len(words) // SHORT, 8), np.uint8)
    out[:, 8 - SHORT:] = np.frombuffer(words, np.uint8).reshape(-1, SHORT)
    return out.view(np.uint64).ravel()


def ask_runs(part: Part, number: int, runs: Runs, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard, with the part's contexts that belong to it and their successors."""
    own = part.pair_counts()
    rows = [(shard, number, runs.keys[r].tobytes(), pack(counts[runs.contexts[r], 0]), pack(runs.lengths[r]),
             shorten(part.words[part.word[runs.pairs[p]]]), pack(own[runs.pairs[p]])) for shard, r, p in runs.shards()]
    kinds = asked_kinds(ASKED_RUNS)
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds.values())], names=list(kinds))


def search_trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a shard of the trie from what the parts counted, and look up what they ask for."""
    table = table_of(batches, asked_kinds(ASKED_RUNS))
    if not len(table):
        return
    n_runs, n_words = (np.asarray(pc.binary_length(table[c])) // n for c, n in (("contexts", 8), ("words", SHORT)))
    contexts, words = joined(table["contexts"]), lengthen(b"".join(table["words"].to_pylist()))
    lengths = joined(table["lengths"], n_runs)
    trie = Trie(contexts, joined(table["seen"], n_runs), lengths, words, joined(table["own"], n_words))
    start, end = trie.runs(contexts)
    found = trie.find(np.repeat(start, lengths), np.repeat(end, lengths), words)
    yield pa.RecordBatch.from_arrays([
        table["part"].combine_chunks(), table["shard"].combine_chunks(), cut(end - start, n_runs), cut(found, n_words)],
        names=["part", "shard", "successors", "chances"])


def score_marked(texts: DataFrame, run_tokens: int = RUN_TOKENS) -> DataFrame:
    """Score the texts that are ``scored`` by a model of those that are ``learned``.

    ``texts`` has the columns row, text, scored and learned; ``row`` holds what is returned with the scores.
    """
    spark = texts.sparkSession
    path = job_dir(spark, "language_model")
    fields = texts.schema["row"].dataType.fields
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in fields)
    marked = texts.select(F.struct("row", "scored").alias("row"), "text", "learned")
    parts = write_table(marked.mapInArrow(
        tokenise, f"part long, rows array<{marked.schema['row'].dataType.simpleString()}>, size long, n_learned long, "
        "words binary, tokens binary, lengths binary, learned binary"), f"{path}/parts").withColumn("texts", F.size("rows"))
    size, n_tokens = parts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_TOKENS)
    tokens = parts.drop("rows", "n_learned")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield ask_words(Part(row), row["part"], shards)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(b.drop_columns(["rows"]) for b in batches):
            part = Part(row)
            n = counted(row, part, shards)
            yield ask_runs(part, row["part"], Runs(part, n, shards, run_tokens), n)

    found = write_table(tokens.mapInArrow(words, ASKED_WORDS).repartitionById(shards, F.col("shard")).mapInArrow(
        count_words, "part long, shard int, total binary, distinct long"), f"{path}/counts")
    distinct = found.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    counts = found.groupBy("part").agg(F.collect_list(F.struct("shard", "total")).alias("n"))
    with_counts = parts.drop("n_learned").join(counts, "part")  # used twice as it is, so that tokens move once
    looked_up = with_counts.mapInArrow(runs, ASKED_RUNS).repartitionById(shards, F.col("shard")).mapInArrow(
        search_trie, "part long, shard int, successors binary, chances binary").groupBy("part").agg(
        F.collect_list(F.struct("shard", "successors", "chances")).alias("looked_up"))
    unseen = np.log10(1 / (n_tokens + distinct + 1))
    names = [f.name for f in fields]
    n_name, known_name, train_name, base_name, score_name = (
        free_name(names, c) for c in ("n_tokens", "n_known", "train_tokens", "base_score", "score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1) for b in batches for k in range(b.num_rows)):
            row = batch.drop_columns(["rows"]).to_pylist()[0]
            part = Part(row)
            n = counted(row, part, shards)
            asked, cells = Runs(part, n, shards, run_tokens), {c["shard"]: c for c in row["looked_up"] or []}
            successors, chances = np.zeros(len(part.words)), np.zeros(len(part.word), np.uint16)
            for shard, r, p in asked.shards():
                np.add.at(successors, asked.contexts[r], unpack(cells[shard]["successors"], r.stop - r.start, np.int64))
                chances[asked.pairs[p]] = unpack(cells[shard]["chances"], p.stop - p.start, np.uint16)
            # What the discount takes from a context's successors is spread over all words by frequency.
            left = np.where(n[:, 0] > 0, DISCOUNT * successors / np.maximum(n[:, 0], 1), 1.0)
            base = np.log10(n[:, 0] + 1.0) + unseen
            model = np.log10(left)[part.context] + base[part.word]
            held = chances > 0
            model[held] = np.log10(10 ** (-STEP * (chances[held] - 1.0)) + 10 ** model[held])
            rows = batch["rows"].flatten()
            columns = [*(rows.field("row").field(k) for k in range(len(fields))), pa.array(part.lengths),
                       *(pa.array(np.add.reduceat(x, part.starts)) for x in (
                           (n[:, 0] > 0).astype(np.int64)[part.tokens], base[part.tokens], model[part.pairs]))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, n_name, known_name, base_name, score_name]).filter(rows.field("scored"))

    return with_counts.join(looked_up, "part", "left").mapInArrow(
        score, f"{kinds}`{n_name}` long, `{known_name}` long, `{base_name}` double, `{score_name}` double").withColumn(
        train_name, F.lit(n_tokens).cast("long")).select(
        *(f"`{name}`" for name in names), n_name, known_name, train_name, base_name, score_name)


def score_texts(documents: DataFrame, learn: DataFrame, run_tokens: int = RUN_TOKENS) -> DataFrame:
    """Score ``documents`` by a model of the texts in ``learn``.

    Returns the documents' columns without text, n_tokens, n_known, train_tokens,
    base_score (add-one word frequencies) and score, both sums of log10.
    """
    row = F.struct(*(c for c in documents.columns if c != "text"))
    asked = documents.select(row.alias("row"), "text", F.lit(True).alias("scored"), F.lit(False).alias("learned"))
    none = F.lit(None).cast(asked.schema["row"].dataType)
    return score_marked(asked.unionAll(learn.select(none, "text", F.lit(False), F.lit(True))), run_tokens)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    return score_marked(documents.select(
        F.struct("doc_id", "held_out").alias("row"), "text", F.lit(True).alias("scored"), (~F.col("held_out")).alias("learned")))
