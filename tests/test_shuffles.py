"""What jobs shuffle: rows once by store, and only the columns that windows need."""

import pytest

from panelcast.operators.features import build_features
from panelcast.plans import backtest
from panelcast.plans.base import clean_history
from panelcast.session import cut_lineage


@pytest.mark.parametrize("name", ["apply_store_aggregates", "approx_median_levels", "cv_summary"])
def test_fold_rows_are_not_shuffled_by_store(spark, small_dir, capsys, name):
    getattr(backtest, name)(spark, small_dir).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    keys = [line.split("hashpartitioning(")[1] for line in shuffles]
    assert any(k.startswith("store_id#") for k in keys)
    assert not any(k.startswith("fold_no#") and "store_id#" in k for k in keys)


def test_features_without_a_window_are_added_after_it(spark, small_dir, capsys):
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    build_features(clean_history(spark, small_dir)).explain()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    plan = capsys.readouterr().out
    assert 0 < plan.index("AS week_of_year") <= plan.rindex("AS week_of_year") < plan.index("Window [")


def test_rows_kept_for_later_steps_are_stored_by_column(spark):
    kept = cut_lineage(spark.range(100))
    assert kept.count() == 100
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())
