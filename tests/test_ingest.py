"""Current versions, the upsert table, the typed CSV scan and the streaming ingest."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelcast.operators.versions import current_versions
from panelcast.sources.tables import STORE_DAYS_SCHEMA

D = dt.date
T = dt.datetime


def feed(spark, rows):
    return spark.createDataFrame(rows, STORE_DAYS_SCHEMA)


def row(store, day, sales, recorded, customers=10, open_=1, promo=0, holiday="0"):
    return (store, day, day.isoweekday(), sales, customers, open_, promo, holiday, 0, recorded)


def test_latest_arrival_wins_even_when_smaller(spark):
    rows = [row(1, D(2015, 1, 5), 900, T(2015, 1, 5, 20)), row(1, D(2015, 1, 5), 100, T(2015, 1, 20, 8)),
            row(1, D(2015, 1, 5), 900, T(2015, 1, 5, 20))]
    out = current_versions(feed(spark, rows)).collect()
    assert len(out) == 1 and out[0]["sales"] == 100


def test_ties_go_to_larger_values_and_null_loses(spark):
    t = T(2015, 1, 6, 9)
    rows = [row(1, D(2015, 1, 6), None, t), row(1, D(2015, 1, 6), 50, t, customers=None),
            row(1, D(2015, 1, 6), 50, t, customers=3)]
    out = current_versions(feed(spark, rows)).collect()
    assert (out[0]["sales"], out[0]["customers"]) == (50, 3)


def _write_csv(path, header, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(line + "\n")
