"""Cost of issues at the latest receipt before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.sources import tables

PAIR = ["product_id", "warehouse_id"]


def issue_costs_at_last_receipt(ledger: DataFrame) -> DataFrame:
    """Every issue with the unit cost of the last costed receipt before it in its warehouse.

    Movements are in order of date, then id, so the last receipt is the largest one so far. That
    makes it a running maximum, which the ordered scan computes without sending a busy product to
    one task. Issues before any such receipt have no cost.
    """
    costed = mv.is_receipt() & (F.col("quantity") > 0) & F.col("unit_cost_at_movement").isNotNull()
    receipt = F.struct("movement_date", F.col("movement_id").alias("id"), F.col("unit_cost_at_movement").alias("cost"))
    moved = ledger.where(costed | mv.is_issue()).select(
        "movement_id", *PAIR, "movement_date", "quantity", mv.is_issue().alias("issued"),
        F.when(costed, receipt).alias("receipt"))
    scanned = ordered_scan(moved, PAIR, "movement_date", "movement_id", {"last": ("max", "receipt", False)},
                           size=ledger.count())
    cost = F.col("quantity").cast("decimal(20,0)") * F.col("last.cost")
    return scanned.where("issued").select(
        "movement_id", *PAIR, "movement_date", "quantity", F.col("last.id").alias("receipt_id"),
        F.col("last.cost").alias("unit_cost"), cost.cast("decimal(38,2)").alias("issue_cost"))


def issue_costs_at_last_receipt_job(spark: SparkSession, root: str) -> DataFrame:
    return issue_costs_at_last_receipt(tables.movements(spark, root))


# Each issue joined to the latest costed receipt before it.
ISSUE_COSTS_AT_LAST_RECEIPT_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
scanned AS (
  SELECT *, max(CASE WHEN movement_type = 'IN' AND quantity > 0 AND unit_cost_at_movement IS NOT NULL
                     THEN row(movement_date, movement_id, unit_cost_at_movement) END)
    OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_date, movement_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
  FROM m
)
SELECT movement_id, product_id, warehouse_id, movement_date, quantity, last[2] AS receipt_id, last[3] AS unit_cost,
       CAST(quantity AS DECIMAL(18,0)) * last[3] AS issue_cost
FROM scanned WHERE movement_type = 'OUT'
"""
