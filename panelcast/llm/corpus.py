"""Readers and column builders that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text: maximal runs without white space, in order."""
    return F.array_remove(F.split(whole_text(text), SPACES), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` reads it in a lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, or the first of ``wanted_2``, ``wanted_3``... that no column has."""
    taken, name, n = {c.lower() for c in columns}, wanted, 1
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name
