"""Rows whose id is or is not in a list that is too long to broadcast.

The list goes to all tasks as a bit array of bounded size. Only rows that hit a set bit are
shuffled and compared with the ids themselves, so wide rows (texts) mostly stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits that stand for the ids. More ids than that cost shuffled rows, not exactness.
MOST_BITS = 1 << 27
_BITS_AN_ID = 16
_BITMAP = 1 << 15


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``_listed``: false only where the id is certainly not among ``ids``."""
    count = ids.count()
    bit = F.pmod(F.xxhash64(column), F.lit(min(MOST_BITS, count * _BITS_AN_ID // _BITMAP * _BITMAP + _BITMAP))) + 1
    bitmaps = (ids.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("_bitmap"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (rows.withColumn("_bitmap", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "_bitmap", "left")
            .select(*rows.columns, listed.alias("_listed")))


def keep_listed(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``ids``. ``ids`` is read twice, so it should be stored."""
    return _marked(rows, ids, column).where("_listed").drop("_listed").join(ids, column, "left_semi").select(rows.columns)


def drop_listed(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is null or not among ``ids``. Both are read twice, so they should be stored."""
    marked = _marked(rows, ids, column)
    return (marked.where(~F.col("_listed")).select(rows.columns)
            .unionByName(marked.where("_listed").join(ids, column, "left_anti").select(rows.columns)))
