"""Dense surrogate keys in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned on the order and sorted within each
partition; ``monotonically_increasing_id()`` then holds the partition index
in its upper bits and the row's position inside the partition in its lower 33
bits. The result is written to the checkpoint folder so the sampled range
boundaries, and therefore these positions, stay fixed if a task is retried.
Per-partition counts (one row per partition) give each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.session import ensure_checkpoint_dir

_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str | Column], id_column: str,
                start: int = 0) -> DataFrame:
    """Add ``id_column`` = ``start`` + 1-based rank of each row in ``order``.

    ``order`` must be a total order (no ties) for the ids to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = list(order)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    within = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "inner")
    ids = F.lit(int(start)).cast("long") + F.col("_offset") + within + F.lit(1)
    return numbered.withColumn(id_column, ids.cast("long")).drop("_pos", "_part", "_offset")


def running_totals(df: DataFrame, order: Sequence[str | Column], value: str,
                   total_column: str) -> DataFrame:
    """Add ``total_column``, the sum of ``value`` over all rows before each row in ``order``.

    Works like ``number_rows``: each task sums its own range partition, and the totals of
    the earlier partitions are added from a table with one row per partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = list(order)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_pos", _ROW_BITS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
               .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    earlier = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return (ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part")
            .withColumn(total_column, F.col("_offset") + F.col("_within"))
            .drop("_pos", "_part", "_offset", "_within"))
