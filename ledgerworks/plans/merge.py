"""A stored balance table per (product_id, warehouse_id), maintained by merging increments.

The table is kept in buckets by pair. An increment is reduced to one row per pair first (partial
sums shrink even a hot pair to one row per task), and only the buckets of those pairs are read
and rewritten. Each merge is one version of the table, named after its increment, so merging an
increment again is a no-op and a merge that stopped half-way leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.session import ensure_checkpoint_dir
from ledgerworks.sources.buckets import BucketTable

PAIR = ["product_id", "warehouse_id"]
BALANCE_SCHEMA = S.struct(product_id=T.LongType(), warehouse_id=T.LongType(), current_stock=T.LongType(),
                          movements=T.LongType(), last_movement_id=T.LongType())


def _balances(spark: SparkSession, table_path: str) -> BucketTable:
    return BucketTable(spark, table_path, BALANCE_SCHEMA, PAIR)


def merge_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged increments and the version each produced (empty before the first)."""
    return _balances(spark, table_path).versions().select(F.col("change").alias("increment_id"), "version")


def read_balances(spark: SparkSession, table_path: str) -> DataFrame:
    """The balance table as of the newest merge."""
    return _balances(spark, table_path).read()


def increment_balances(increment: DataFrame) -> DataFrame:
    """One row per pair of the increment's distinct movements."""
    d = distinct_movements(increment, [*PAIR, "movement_type", "quantity"])
    return d.groupBy(*PAIR).agg(
        F.sum(mv.balance_delta()).alias("current_stock"),
        F.count(F.lit(1)).alias("movements"),
        F.max("movement_id").alias("last_movement_id"))


def merge_increment(spark: SparkSession, table_path: str, increment: DataFrame,
                    increment_id: str) -> bool:
    """Add ``increment`` to the balance table; False when it was merged before.

    Increments must hold disjoint movements (a movement merged twice under two
    increment ids would count twice).
    """
    ensure_checkpoint_dir(spark)
    table = _balances(spark, table_path)
    if table.has(increment_id):
        return False

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy(*PAIR).agg(
            F.sum("current_stock").alias("current_stock"), F.sum("movements").alias("movements"),
            F.max("last_movement_id").alias("last_movement_id"))

    table.update(increment_balances(increment).checkpoint(), add, increment_id)
    return True
