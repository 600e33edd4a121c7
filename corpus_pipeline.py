"""Prepare a raw document table for language-model training, stage by stage.

``run`` applies the stages of ``STAGES`` in order. Each works on all documents
the stage before kept; its result is written and read again, so a lost executor
costs a re-read. All but the last return the columns of the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import RANK_FILE, digest_round_trip
from panelcast.llm.corpus import bind, read_corpus
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.near_duplicates import keep_one_of_each
from panelcast.llm.quality import keep_good_documents
from panelcast.llm.secrets import redact, scan_secrets
from panelcast.session import job_dir, write_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    found = scan_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    text = bind(F.col("secret_spans"), lambda spans: redact(F.col("row.text"), spans))
    return found.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count and digest each document's tokens, and check them by decoding."""
    return digest_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, path = read_corpus(spark, sf_dir), job_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{path}/{number}")
    return docs
