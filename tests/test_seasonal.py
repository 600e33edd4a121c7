"""The seasonal model on stacked series, and on series with gaps."""

import datetime as dt
import os
import pickle
import subprocess
import sys

import numpy as np
import pyspark
import pytest
from panelcast.plans.base import clean_history, sales_history

from helpers import rows_of, same_rows


def made_up_sales(n: int, stores: int) -> np.ndarray:
    t, draw = np.arange(n), np.random.default_rng(5)
    return 5000 + 900 * np.sin(t * 2 * np.pi / 7) + t * draw.normal(0, 2, (stores, 1)) + draw.normal(0, 200, (stores, n))


def test_short_history_has_the_rows_of_the_clean_one(spark, small_dir):
    got = sales_history(spark, small_dir)
    expected = clean_history(spark, small_dir).select(*got.columns)
    same, why = same_rows(rows_of(got.toPandas()), rows_of(expected.toPandas()))
    assert same, why
