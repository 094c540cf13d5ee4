"""Open customer orders: what is promised from each warehouse, and what can be delivered now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.functions.text import order_number
from ledgerworks.operators.balances import pair_totals
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.sources import tables

PAIR = ["product_id", "warehouse_id"]


def open_promises(order_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders of a product from a warehouse with units not yet issued there, and the day of the oldest line."""
    promise = ["order_no", *PAIR]
    ordered = order_lines.groupBy(*promise).agg(F.sum(mv.qty64()).alias("ordered"), F.min("order_date").alias("order_date"))
    named = ledger.where(mv.is_issue()).withColumn("order_no", order_number()).where("order_no IS NOT NULL")
    issued = distinct_movements(named, [*promise, "quantity"]).groupBy(*promise).agg(F.sum(mv.qty64()).alias("issued"))
    return (ordered.join(issued, promise, "left")
            .select(*promise, "order_date", (F.col("ordered") - F.coalesce("issued", F.lit(0))).alias("open_units"))
            .where("open_units > 0"))


def stock_reservations(order_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units promised to customers but not yet issued, per product and warehouse."""
    return open_promises(order_lines, ledger).groupBy(*PAIR).agg(
        F.count("*").alias("open_orders"), F.sum("open_units").alias("reserved_units"))


def order_allocation(order_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """How many units of each open order its warehouse can deliver now, the oldest orders first.

    An order gets what the orders before it leave, so a running total decides; it does not gather
    the orders of a much wanted product in one task.
    """
    stock = pair_totals(ledger).withColumnRenamed("current_stock", "stock")
    served = ordered_scan(open_promises(order_lines, ledger), PAIR, "order_date", "order_no",
                          {"before": ("sum", "open_units", False)}, dedupe=False, attrs=stock, size=order_lines.count())
    left = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)) - F.col("before")
    return served.select("order_no", *PAIR, "order_date", "open_units",
                         F.greatest(F.least("open_units", left), F.lit(0)).alias("allocated_units"))


def stock_reservations_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_reservations(spark.read.parquet(f"{root}/open_order_lines.parquet"), tables.movements(spark, root))


def order_allocation_job(spark: SparkSession, root: str) -> DataFrame:
    return order_allocation(spark.read.parquet(f"{root}/open_order_lines.parquet"), tables.movements(spark, root))


_PROMISES_SQL = r"""
WITH ordered AS (
  SELECT order_no, product_id, warehouse_id, sum(quantity) AS units, min(order_date) AS order_date
  FROM open_order_lines GROUP BY ALL
), named AS (
  SELECT DISTINCT movement_id, product_id, warehouse_id, quantity, TRY_CAST(regexp_extract(
           regexp_replace(reference_note, '^\s+|\s+$', '', 'g'), '^(?i:order) *#([0-9]+)', 1) AS BIGINT) AS order_no
  FROM stock_movements WHERE movement_type = 'OUT'
), issued AS (
  SELECT order_no, product_id, warehouse_id, sum(quantity) AS issued FROM named WHERE order_no IS NOT NULL GROUP BY ALL
), promises AS (
  SELECT order_no, product_id, warehouse_id, order_date, CAST(units - coalesce(issued, 0) AS BIGINT) AS open_units
  FROM ordered LEFT JOIN issued USING (order_no, product_id, warehouse_id) WHERE units > coalesce(issued, 0)
)
"""

# Open units of all promises per product and warehouse.
STOCK_RESERVATIONS_SQL = _PROMISES_SQL + """
SELECT product_id, warehouse_id, count(*) AS open_orders, CAST(sum(open_units) AS BIGINT) AS reserved_units
FROM promises GROUP BY ALL
"""

# What the promises before it leave of the stock, up to the open units.
ORDER_ALLOCATION_SQL = _PROMISES_SQL + """
, stock AS (
  SELECT product_id, warehouse_id, greatest(0, sum(CASE movement_type WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity
                                                   ELSE 0 END)) AS stock
  FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY ALL
)
SELECT order_no, product_id, warehouse_id, order_date, open_units,
       CAST(greatest(0, least(open_units, coalesce(stock, 0) + open_units - sum(open_units) OVER (
              PARTITION BY product_id, warehouse_id ORDER BY order_date, order_no))) AS BIGINT) AS allocated_units
FROM promises LEFT JOIN stock USING (product_id, warehouse_id)
"""
