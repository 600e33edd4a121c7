"""Find credentials in texts, and weak parts of credentials that lie beside their complement.

Three patterns count on their own: assignments to a secret's name, access
identifiers and long hexadecimal strings. Two more are too common to report
alone: bare 40-character keys and service endpoints. They are joined by
position with what completes them and reported only when it lies within
``SCOPE`` characters: a key needs an access identifier, an endpoint an
access identifier or an assigned secret.

All of it is column expressions on one row at a time, so rows never move.
Edge cases: null and empty texts have no spans; repeated rows each get their own result;
overlapping finds of different kinds are all reported; texts of any length are scanned
whole; an empty table gives no rows. A caller whose table has a column ``secret_spans`` names another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import bind, read_corpus, whole_text

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}()"
HEX = r"[0-9a-f]{32,}()"
KEY = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])()"
ENDPOINT = r"https?://[A-Za-z0-9.-]{4,}()"
BASE = ("assign", "access", "hex")
SCOPE = 200  # characters between parts of one credential

SPANS = "array<struct<start:int,kind_no:int,kind:string,end:int>>"


def find_spans(text: Column, number: int, kind: str, pattern: str, shortest: int = 0) -> Column:
    """Leftmost non-overlapping matches whose group has ``shortest`` characters, with positions.

    Each match is taken together with the text since the previous one, so the
    lengths add up to positions; ``\\G`` keeps the search after the last match linear.
    """
    with_gap = F.lit(f"(?s)\\G(?:.*?)({pattern})")
    lengths = [F.transform(F.regexp_extract_all(text, with_gap, n), F.char_length) for n in (0, 1, 2)]
    finds = F.arrays_zip(*(a.alias(n) for a, n in zip(lengths, ("all", "own", "value"))))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS).alias("spans"))

    def add(so_far: Column, find: Column) -> Column:
        end = so_far["at"] + find["all"]
        span = F.struct((end - find["own"]).alias("start"), F.lit(number).alias("kind_no"),
                        F.lit(kind).alias("kind"), end.alias("end"))
        more = F.when(find["value"] >= shortest, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(F.coalesce(so_far["spans"], F.array().cast(SPANS)), more).alias("spans"))

    spans = F.aggregate(finds, start, add, lambda so_far: so_far["spans"])
    return F.coalesce(F.when(F.regexp(text, F.lit(pattern)), spans), F.array().cast(SPANS))


def beside_complement(parts: Column, first: Callable[[Column], Column], last: Callable[[Column], Column]) -> Column:
    """For each part, whether a complement before it in the list ends within ``SCOPE``.

    ``first`` and ``last`` give where a part begins and ends in the list's direction.
    """
    nowhere = F.lit(-(1 << 30))
    start = F.struct(nowhere.alias("access"), nowhere.alias("secret"), F.array().cast("array<boolean>").alias("near"))

    def step(so_far: Column, part: Column) -> Column:
        is_access = part["kind"] == "access"
        reach = F.when(part["kind"] == "key", so_far["access"]).otherwise(so_far["secret"])
        return F.struct(
            F.when(is_access, F.greatest(so_far["access"], last(part))).otherwise(so_far["access"]).alias("access"),
            F.when(is_access | (part["kind"] == "assign"), F.greatest(so_far["secret"], last(part))).otherwise(
                so_far["secret"]).alias("secret"),
            F.concat(so_far["near"], F.array(first(part) - reach <= SCOPE)).alias("near"))

    return F.aggregate(parts, start, step, lambda done: done["near"])


def link_parts(parts: Column) -> Column:
    """Keep the base spans of a sorted list, and the weak ones with a complement in scope on either side."""
    before = beside_complement(parts, lambda p: p["start"], lambda p: p["end"])
    after = F.reverse(beside_complement(F.reverse(parts), lambda p: -p["end"], lambda p: -p["start"]))
    near = F.zip_with(before, after, lambda x, y: x | y)
    linked = bind(near, lambda flags: F.filter(parts, lambda part, at: part["kind"].isin(*BASE) | F.get(flags, at)))
    return F.when(F.exists(parts, lambda part: ~part["kind"].isin(*BASE)), linked).otherwise(parts)


def scan_secrets(documents: DataFrame, text: str = "text", name: str = "secret_spans") -> DataFrame:
    """Add the column ``name``: start, kind, end of each find, in code points, ordered by start."""
    whole = whole_text(F.col(text))
    found = F.concat(find_spans(whole, 0, "assign", ASSIGN, 8), find_spans(whole, 1, "access", ACCESS),
                     find_spans(whole, 2, "hex", HEX), find_spans(whole, 3, "key", KEY),
                     find_spans(whole, 4, "endpoint", ENDPOINT))
    return documents.withColumn(name, bind(F.sort_array(found), link_parts))


def redact(text: Column, spans: Column) -> Column:
    """Replace each found span by ``[kind]``; overlapping spans become one, named for the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        new = F.when(span["start"] >= so_far["at"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.concat(so_far["parts"], F.coalesce(new, F.array().cast("array<string>"))).alias("parts"))

    rest = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets of every document."""
    scanned = scan_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).select("doc_id", "secret_spans")
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id", *map(count, BASE),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*BASE))).cast("binary"), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))
