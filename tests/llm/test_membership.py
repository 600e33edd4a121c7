"""The bitmap filter never sets aside a row whose key is there."""

from pyspark.sql import functions as F

from panelcast.llm.membership import split_by_keys


def test_sets_aside_only_absent_keys(spark):
    rows = spark.range(20_000).withColumn("_bits", F.lit("x"))
    keys = spark.range(0, 20_000, 7).withColumnRenamed("id", "key")
    likely, others = split_by_keys(rows, F.xxhash64("id"), keys, F.xxhash64("key"))
    found, absent = ({r.id for r in t.collect()} for t in (likely, others))
    wanted = set(range(0, 20_000, 7))
    assert wanted <= found and len(found) < len(wanted) + 20 and found | absent == set(range(20_000)) and not found & absent
    assert likely.columns == others.columns == rows.columns
    assert split_by_keys(rows, F.xxhash64("id"), keys.limit(0), F.xxhash64("key"))[0].count() == 0
