"""Dated outputs written for delivery: the daily low-stock alert and stock snapshots.

Both are written as Parquet folders partitioned by their date, with dynamic
partition overwrite: a rerun for a date replaces that date's folder and leaves
every other date untouched. Each writer returns its date's rows read back from
the folder, so callers see exactly what was delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger
from ledgerworks.operators.balances import products_with_totals
from ledgerworks.session import scratch_folder

ALERT_SCHEMA = T.StructType([
    T.StructField("product_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("reorder_level", T.IntegerType()),
    T.StructField("total_stock", T.LongType()),
    T.StructField("alert_date", T.DateType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("warehouse_id", T.LongType()),
    T.StructField("stock", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
])


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _write_partition(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def write_low_stock_alert(ledger: DataFrame, products: DataFrame, alerts_path: str,
                          alert_date="2026-12-31") -> DataFrame:
    """Write today's low-stock list under ``alerts_path/alert_date=<day>``.

    The list is the low-stock report unchanged (no date cut-off: future-dated
    movements count), stamped with the alert date.
    """
    day = _day(alert_date)
    rows = (products_with_totals(ledger, products).where(F.col("is_low"))
            .select("product_code", "product_name", "reorder_level", "total_stock",
                    F.lit(day).alias("alert_date")))
    _write_partition(rows, alerts_path, "alert_date")
    spark = ledger.sparkSession
    stored = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)
    return (stored.where(F.col("alert_date") == F.lit(day))
            .select("alert_date", "product_code", "product_name", "reorder_level", "total_stock"))


def snapshot_rows(ledger: DataFrame, snapshot_date="2025-12-31") -> DataFrame:
    """Stock per (product_id, warehouse_id) over distinct movements dated on or before the day."""
    day = _day(snapshot_date)
    early = ledger.where(F.col("movement_date") <= F.lit(day))
    d = distinct_movements(early, ["product_id", "warehouse_id", "movement_type", "quantity"])
    totals = d.groupBy("product_id", "warehouse_id").agg(F.sum(mv.balance_delta()).alias("stock"))
    return totals.withColumn("snapshot_date", F.lit(day))


def write_stock_snapshot(ledger: DataFrame, snapshots_path: str,
                         snapshot_date="2025-12-31") -> DataFrame:
    """Write the day's snapshot under ``snapshots_path/snapshot_date=<day>``."""
    day = _day(snapshot_date)
    _write_partition(snapshot_rows(ledger, day), snapshots_path, "snapshot_date")
    stored = ledger.sparkSession.read.schema(SNAPSHOT_SCHEMA).parquet(snapshots_path)
    return (stored.where(F.col("snapshot_date") == F.lit(day))
            .select("snapshot_date", "product_id", "warehouse_id", "stock"))


def low_stock_daily_alert_job(spark: SparkSession, root: str, alert_date="2026-12-31",
                              alerts_path: str | None = None) -> DataFrame:
    """The scheduled alert run; without ``alerts_path`` it writes to a fresh shared folder."""
    t = Ledger(spark, root)
    target = alerts_path or scratch_folder(spark, "low-stock-alerts")
    return write_low_stock_alert(t.movements, t.products, target, alert_date)


def stock_snapshot_write_job(spark: SparkSession, root: str, snapshot_date="2025-12-31",
                             snapshots_path: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    target = snapshots_path or scratch_folder(spark, "stock-snapshots")
    return write_stock_snapshot(t.movements, target, snapshot_date)


# The low-stock rows stamped with the alert day.
LOW_STOCK_DAILY_ALERT_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id)
SELECT DATE '2026-12-31' AS alert_date, p.product_code, p.product_name, p.reorder_level,
       CAST(COALESCE(t.s, 0) AS BIGINT) AS total_stock
FROM products p LEFT JOIN t ON t.product_id = p.product_id
WHERE COALESCE(t.s, 0) < p.reorder_level
"""

# Stock per id pair over distinct movements up to the snapshot day.
STOCK_SNAPSHOT_WRITE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE movement_date <= DATE '2025-12-31')
SELECT DATE '2025-12-31' AS snapshot_date, product_id, warehouse_id,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity
                     WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END) AS BIGINT) AS stock
FROM m GROUP BY product_id, warehouse_id
"""
