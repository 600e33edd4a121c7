"""Tell most rows whose key is not in a table of keys, before a join moves any of them.

The keys' hashes are marked in bitmaps of ``BITS`` bits in all (8 MB), whatever their number, so
these may always be broadcast. A key whose bit is not set is surely absent. The others still
need the exact join, which now moves little more than the rows it is after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.corpus import free_name

BITS = 1 << 26


def split_by_keys(rows: DataFrame, of_row: Column, keys: DataFrame, of_key: Column) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may be among ``keys``, and those whose key is surely not.

    ``of_row`` and ``of_key`` give a 64-bit hash of the key, never null.
    """
    at = F.pmod(of_key, F.lit(BITS))
    marks = keys.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    place, bucket, bits = (free_name(rows.columns, c) for c in ("_place", "_bucket", "_bits"))
    found = rows.withColumn(place, F.pmod(of_row, F.lit(BITS))).withColumn(bucket, F.bitmap_bucket_number(place)).join(
        F.broadcast(marks.withColumnsRenamed({"bucket": bucket, "bits": bits})), bucket, "left")
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(bits, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return found.filter(is_set).select(*rows.columns), found.filter(~is_set).select(*rows.columns)
