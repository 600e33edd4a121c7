"""Quality rules: plain counts, and a language test against trusted documents.

The language test compares two multinomials over hashed words and word pairs, one of
documents labelled good, one of the whole corpus. A document's score is the
mean log-likelihood ratio of its n-grams, by the counts of the other folds'
documents, so that labelled and unlabelled documents are measured alike. The limit
parts the scores of good and bad labelled documents with the fewest errors. Up to
``LABELLED`` labelled documents teach the test, chosen by a hash of their id; every document is
counted and judged.

Edge cases: a null text has no words and fails; without both good and bad
labelled documents, or where no limit parts them, every document passes the language test;
repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import SPACES, bind, read_corpus, split_words, whole_text
from panelcast.session import job_dir, write_table

WORD = r"[^\x20\x09-\x0D]"
BUCKETS = 1 << 14
SYMBOLS = "#*$%&|<>"
WINDOW = 8
FOLDS = 4
LABELLED = 100_000  # their ids are broadcast
STEP = 0.001  # scores are this close together when the limit is sought


def chained(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` places on, as far as there is one."""
    return bind(hashes, lambda h: F.zip_with(
        F.slice(h, 1, F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, step + 1, F.size(h)),
        lambda x, y: F.xxhash64(x, y)))


def hashed_words(text: Column) -> Column:
    """Hashes of a text's words."""
    return F.transform(split_words(text), lambda w: F.xxhash64(w))


def ngrams(hashes: Column) -> Column:
    """Hashes of a text's words and pairs of neighbouring words."""
    return bind(hashes, lambda h: F.concat(h, chained(h, 1)))


def repeated_words(hashes: Column) -> Column:
    """Words in windows of ``WINDOW`` (8) words that the text holds twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
        twice = bind(placed, lambda all_: F.filter(all_, lambda w, i: (
            F.coalesce(F.get(all_, i - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(all_, i + 1)["hash"] == w["hash"], F.lit(False)))))
        count = F.aggregate(
            F.sort_array(twice["at"]), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda s, at: F.struct((at + WINDOW).alias("end"),
                                   (s["n"] + WINDOW - F.greatest(s["end"] - at, F.lit(0))).alias("n")),
            lambda s: s["n"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(0)

    return bind(chained(chained(chained(hashes, 1), 2), 4), covered)


def fold(doc_id: Column) -> Column:
    """Which fold a document belongs to."""
    return F.pmod(F.xxhash64(doc_id), F.lit(FOLDS)).cast("int")


def labelled(labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """doc_id and ``good`` (1 or 0) of up to ``most`` labelled documents."""
    judged = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("good"))
    return judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def likelihood_ratios(documents: DataFrame, judged: DataFrame) -> list[float]:
    """Log ratio of each bucket's smoothed share in the trusted documents and in all.

    There are ``BUCKETS`` ratios for each fold, learned from the other folds.
    """
    trusted = judged.filter("good = 1")
    marked = documents.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
    grams = marked.select("good", fold(F.col("doc_id")).alias("fold"), F.explode(ngrams(hashed_words(F.col("text")))).alias("gram"))
    rows = grams.groupBy("fold", F.pmod("gram", F.lit(BUCKETS)).alias("bucket")).agg(
        F.count("good").alias("good"), F.count("*").alias("all")).collect()
    counts = np.zeros((2, FOLDS, BUCKETS))
    for r in rows:
        counts[:, r["fold"], r["bucket"]] = r["good"], r["all"]
    others = counts.sum(axis=1, keepdims=True) - counts
    good, all_ = np.log((others + 1) / (others.sum(axis=2, keepdims=True) + BUCKETS))
    return np.where(others[0].sum(axis=1, keepdims=True) > 0, good - all_, 0.0).round(6).ravel().tolist()


def measure(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``row`` with each document, its counts, ``base_failed`` and ``language_score``.

    The score is the mean ratio of the text's n-grams, null without words.
    """
    table = F.from_json(F.lit("[" + ",".join(map(repr, ratios)) + "]"), "array<double>")
    text, words = whole_text(F.col("row.text")), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    total = F.aggregate(ngrams(words), F.lit(0.0), lambda s, gram: s + F.get(
        table, F.col("first") + F.pmod(gram, F.lit(BUCKETS)).cast("int")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return documents.select(F.struct(*documents.columns).alias("row")).withColumn(
        "words", hashed_words(F.col("row.text"))).withColumn("first", fold(F.col("row.doc_id")) * BUCKETS).select(
        "row", F.size(words).cast("long").alias("n_words"),
        F.char_length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).alias("language_score")).withColumn("base_failed", failed)


def language_limit(scores: DataFrame, judged: DataFrame) -> float:
    """The score that parts good from bad labelled documents with the fewest errors.

    Only documents that pass the plain rules count. Without such a limit every score passes.
    """
    rows = scores.filter(~F.col("base_failed")).join(F.broadcast(judged), "doc_id").groupBy(
        F.floor(F.col("language_score") / STEP).alias("at")).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).orderBy("at").collect()
    at, good, bad = (np.array([r[k] for r in rows], float) for k in ("at", "good", "bad"))
    if not good.sum() or not bad.sum():
        return -math.inf
    errors = np.cumsum(good) - np.cumsum(bad)  # against a limit below all scores
    last = int(np.argmin(errors))
    return -math.inf if errors[last] >= 0 or last == len(at) - 1 else float((at[last] + 1 + at[last + 1]) / 2 * STEP)


def passes(limit: float) -> Column:
    """Whether a measured document is kept."""
    return ~F.col("base_failed") & (F.coalesce("language_score", F.lit(0.0)) >= limit)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    judged = write_table(labelled(labels), job_dir(documents.sparkSession, "labelled"))
    ratios = likelihood_ratios(documents, judged)
    known = documents.join(F.broadcast(judged.select("doc_id")), "doc_id", "left_semi")
    limit = language_limit(measure(known, ratios).select("row.doc_id", "base_failed", "language_score"), judged)
    return measure(documents, ratios).filter(passes(limit)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document against the labelled good ones."""
    documents, path = read_corpus(spark, data_dir).select("doc_id", "text"), job_dir(spark, "quality")
    judged = write_table(labelled(read_corpus(spark, data_dir, "labels")), f"{path}/labelled")
    measured = measure(documents, likelihood_ratios(documents, judged)).select("row.doc_id", "*").drop("row")
    measured = write_table(measured, f"{path}/measured")
    return measured.withColumn("kept", passes(language_limit(measured, judged)))
