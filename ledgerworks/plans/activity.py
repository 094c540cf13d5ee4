"""Activity profiles of the ledger: per day, month, product, warehouse and order.

All work on the distinct movements with ids as stored (no dimension lookups
unless a name is reported). Every aggregate is map-side combinable, so a hot
product or warehouse is pre-reduced in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.functions import text as tx
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def daily_net_movements(ledger: DataFrame) -> DataFrame:
    """Units received, issued and net per product, warehouse and day."""
    d = distinct_movements(ledger, ["product_id", "warehouse_id", "movement_date",
                                    "movement_type", "quantity"])
    return (d.groupBy("product_id", "warehouse_id", "movement_date")
            .agg(F.sum(mv.units_in()).alias("units_in"),
                 F.sum(mv.units_out()).alias("units_out"),
                 F.count(F.lit(1)).alias("movements"))
            .select("product_id", "warehouse_id", "movement_date", "units_in", "units_out",
                    (F.col("units_in") - F.col("units_out")).alias("net"), "movements"))


def daily_net_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_net_movements(Ledger(spark, root).movements)


DAILY_NET_MOVEMENTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT product_id, warehouse_id, movement_date,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END) AS BIGINT) AS units_in,
       CAST(SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS BIGINT) AS units_out,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END)
          - SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS BIGINT) AS net,
       CAST(COUNT(*) AS BIGINT) AS movements
FROM m GROUP BY product_id, warehouse_id, movement_date
"""


def monthly_movement_summary(ledger: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Receipts and issues per warehouse id and calendar month.

    Unknown warehouse ids are kept with a null name. The distinct product count
    is exact: Spark plans it as a two-level aggregate on (warehouse, month,
    product), which stays map-side combinable.
    """
    d = distinct_movements(ledger, ["product_id", "warehouse_id", "movement_date",
                                    "movement_type", "quantity"])
    per_month = (d.withColumn("month", mv.month_start())
                 .groupBy("warehouse_id", "month")
                 .agg(F.count(F.when(mv.is_receipt(), 1)).alias("receipts"),
                      F.count(F.when(mv.is_issue(), 1)).alias("issues"),
                      F.sum(mv.units_in()).alias("units_in"),
                      F.sum(mv.units_out()).alias("units_out"),
                      F.countDistinct("product_id").alias("products")))
    w = warehouses.select("warehouse_id", "warehouse_name")
    return (per_month.join(w, "warehouse_id", "left")
            .select("warehouse_id", "warehouse_name", "month", "receipts", "issues",
                    "units_in", "units_out", "products"))


def monthly_movement_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return monthly_movement_summary(t.movements, t.warehouses)


MONTHLY_MOVEMENT_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
g AS (SELECT warehouse_id, CAST(date_trunc('month', movement_date) AS DATE) AS month,
             CAST(COUNT(*) FILTER (WHERE movement_type = 'IN') AS BIGINT) AS receipts,
             CAST(COUNT(*) FILTER (WHERE movement_type = 'OUT') AS BIGINT) AS issues,
             CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END) AS BIGINT) AS units_in,
             CAST(SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS BIGINT) AS units_out,
             CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products
      FROM m GROUP BY 1, 2)
SELECT g.warehouse_id, w.warehouse_name, g.month, receipts, issues, units_in, units_out, products
FROM g LEFT JOIN warehouses w USING (warehouse_id)
"""


def product_movement_stats(ledger: DataFrame) -> DataFrame:
    """Activity profile of every product id in the ledger, stored or not."""
    d = distinct_movements(ledger, ["product_id", "warehouse_id", "movement_date",
                                    "movement_type", "quantity"])
    return (d.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.countDistinct("warehouse_id").alias("warehouses"),
                 F.min("movement_date").alias("first_date"),
                 F.max("movement_date").alias("last_date"),
                 F.sum(mv.units_in()).alias("units_in"),
                 F.sum(mv.units_out()).alias("units_out"),
                 F.count(F.when(~(mv.is_receipt() | mv.is_issue()), 1)).alias("other_types")))


def product_movement_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return product_movement_stats(Ledger(spark, root).movements)


PRODUCT_MOVEMENT_STATS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS movements,
       CAST(COUNT(DISTINCT warehouse_id) AS BIGINT) AS warehouses,
       MIN(movement_date) AS first_date, MAX(movement_date) AS last_date,
       CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE 0 END) AS BIGINT) AS units_in,
       CAST(SUM(CASE WHEN movement_type = 'OUT' THEN quantity ELSE 0 END) AS BIGINT) AS units_out,
       CAST(COUNT(*) FILTER (WHERE movement_type NOT IN ('IN', 'OUT')) AS BIGINT) AS other_types
FROM m GROUP BY product_id
"""


def top_issued_products(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the most units issued (ties by product id).

    The ranking is a top-k: each task keeps its best ``k`` rows and only those
    are merged, so no task ever holds the whole product list.
    """
    d = distinct_movements(ledger, ["product_id", "movement_type", "quantity"])
    per_product = (d.where(mv.is_issue()).groupBy("product_id")
                   .agg(F.sum(mv.qty64()).alias("units_out")))
    top = per_product.orderBy(F.col("units_out").desc(), F.col("product_id").asc()).limit(k)
    order = Window.orderBy(F.col("units_out").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "product_id", "units_out")


def top_issued_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_issued_products(Ledger(spark, root).movements)


TOP_ISSUED_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_out FROM m
      WHERE movement_type = 'OUT' GROUP BY product_id)
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY units_out DESC, product_id) AS INTEGER) AS rank,
         product_id, units_out FROM t) WHERE rank <= 100
"""


def top_products_per_warehouse(ledger: DataFrame, warehouses: DataFrame, k: int = 10) -> DataFrame:
    """Per stored warehouse, its ``k`` products with the most movements.

    The rank filter lets Spark apply a per-partition group limit before the
    window's shuffle, so only the top rows of each warehouse move.
    """
    d = distinct_movements(ledger, ["product_id", "warehouse_id"])
    w = warehouses.select("warehouse_id", "warehouse_name")
    counts = (d.groupBy("warehouse_id", "product_id").agg(F.count(F.lit(1)).alias("movements"))
              .join(w, "warehouse_id", "inner"))
    order = Window.partitionBy("warehouse_id").orderBy(F.col("movements").desc(),
                                                       F.col("product_id").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("warehouse_name", "rank", "product_id", "movements"))


def top_products_per_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return top_products_per_warehouse(t.movements, t.warehouses)


TOP_PRODUCTS_PER_WAREHOUSE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
c AS (SELECT warehouse_id, product_id, CAST(COUNT(*) AS BIGINT) AS movements FROM m
      GROUP BY warehouse_id, product_id)
SELECT warehouse_name, rank, product_id, movements FROM (
  SELECT w.warehouse_name, c.product_id, c.movements,
         CAST(ROW_NUMBER() OVER (PARTITION BY c.warehouse_id
                                 ORDER BY c.movements DESC, c.product_id) AS INTEGER) AS rank
  FROM c JOIN warehouses w USING (warehouse_id)) WHERE rank <= 10
"""


def order_reference_totals(ledger: DataFrame) -> DataFrame:
    """Per customer order named in issue notes: lines, distinct products and units."""
    # Notes are reduced to order numbers, and other rows dropped, before copies are removed.
    named = (ledger.where(mv.is_issue()).withColumn("order_no", tx.order_number("reference_note"))
             .where(F.col("order_no").isNotNull()))
    return (distinct_movements(named, ["product_id", "quantity", "order_no"])
            .groupBy("order_no")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("product_id").alias("products"),
                 F.sum(mv.qty64()).alias("units")))


def order_reference_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return order_reference_totals(Ledger(spark, root).movements)


ORDER_REFERENCE_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
o AS (SELECT CAST(regexp_extract(trim(reference_note), '^[oO][rR][dD][eE][rR] *#([0-9]+)', 1) AS BIGINT)
               AS order_no, product_id, quantity
      FROM m WHERE movement_type = 'OUT'
        AND regexp_matches(trim(reference_note), '^[oO][rR][dD][eE][rR] *#[0-9]+'))
SELECT order_no, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM o GROUP BY order_no
"""


def future_dated_movements(ledger: DataFrame, as_of="2026-12-31") -> DataFrame:
    """Distinct movements dated after ``as_of``, with how many days ahead they lie."""
    cutoff = _date(as_of)
    rows = ledger.where(F.col("movement_date") > F.lit(cutoff))
    d = distinct_movements(rows, ["product_id", "warehouse_id", "movement_type", "quantity",
                                  "movement_date"])
    return d.select("movement_id", "product_id", "warehouse_id", "movement_type", "quantity",
                    "movement_date",
                    F.datediff("movement_date", F.lit(cutoff)).alias("days_ahead"))


def future_dated_movements_job(spark: SparkSession, root: str, as_of="2026-12-31") -> DataFrame:
    return future_dated_movements(Ledger(spark, root).movements, as_of)


FUTURE_DATED_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, product_id, warehouse_id, movement_type, quantity, movement_date,
       CAST(movement_date - DATE '2026-12-31' AS INTEGER) AS days_ahead
FROM stock_movements WHERE movement_date > DATE '2026-12-31'
"""


def nonpositive_quantity_movements(ledger: DataFrame) -> DataFrame:
    """Distinct movements with a zero or negative quantity, of any type."""
    rows = ledger.where(F.col("quantity") <= 0)
    return distinct_movements(rows, ["product_id", "warehouse_id", "movement_type", "quantity",
                                     "movement_date"])


def nonpositive_quantity_movements_job(spark: SparkSession, root: str) -> DataFrame:
    return nonpositive_quantity_movements(Ledger(spark, root).movements)


NONPOSITIVE_QUANTITY_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, product_id, warehouse_id, movement_type, quantity, movement_date
FROM stock_movements WHERE quantity <= 0
"""
