"""Roll-ups and valuations of the stock summary.

All of these start from the stock-summary pairs (stored product, stored
warehouse, at least one movement). The ledger is reduced to one row per pair
before any dimension is joined, so the joins and the final group-bys work on
pair-sized data no matter how large the ledger is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.balances import stored_pairs
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger

MONEY = "decimal(38,2)"


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def stock_by_warehouse(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per stored warehouse with a pair: units held and pairs in stock, overdrawn, at zero."""
    pairs = stored_pairs(ledger, products, warehouses, [], ["warehouse_name"])
    stock = F.col("current_stock")
    return (pairs.groupBy("warehouse_id", "warehouse_name")
            .agg(F.sum(stock).alias("total_units"),
                 F.count(F.when(stock > 0, 1)).alias("products_in_stock"),
                 F.count(F.when(stock < 0, 1)).alias("overdrawn_pairs"),
                 F.count(F.when(stock == 0, 1)).alias("zero_pairs")))


def stock_by_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_by_warehouse(t.movements, t.products, t.warehouses)


# The stock-summary pairs, shared by the SQL cross-checks below.
PAIRS_CTE = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
pairs AS (
  SELECT m.product_id, m.warehouse_id,
         CAST(SUM(CASE WHEN m.movement_type = 'IN' THEN m.quantity
                       WHEN m.movement_type = 'OUT' THEN -m.quantity ELSE 0 END) AS BIGINT)
           AS current_stock,
         MAX(m.movement_date) AS last_movement_date
  FROM m JOIN products p ON p.product_id = m.product_id
         JOIN warehouses w ON w.warehouse_id = m.warehouse_id
  GROUP BY m.product_id, m.warehouse_id)
"""

STOCK_BY_WAREHOUSE_SQL = PAIRS_CTE + """
SELECT w.warehouse_id, w.warehouse_name, CAST(SUM(current_stock) AS BIGINT) AS total_units,
       CAST(COUNT(*) FILTER (WHERE current_stock > 0) AS BIGINT) AS products_in_stock,
       CAST(COUNT(*) FILTER (WHERE current_stock < 0) AS BIGINT) AS overdrawn_pairs,
       CAST(COUNT(*) FILTER (WHERE current_stock = 0) AS BIGINT) AS zero_pairs
FROM pairs JOIN warehouses w USING (warehouse_id)
GROUP BY w.warehouse_id, w.warehouse_name
"""


def stock_by_category(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock-summary pairs rolled up by product category; null is its own group."""
    pairs = stored_pairs(ledger, products, warehouses, ["category"], [])
    return (pairs.groupBy("category")
            .agg(F.countDistinct("product_id").alias("products"),
                 F.count(F.lit(1)).alias("pairs"),
                 F.sum("current_stock").alias("total_units")))


def stock_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_by_category(t.movements, t.products, t.warehouses)


STOCK_BY_CATEGORY_SQL = PAIRS_CTE + """
SELECT p.category, CAST(COUNT(DISTINCT pairs.product_id) AS BIGINT) AS products,
       CAST(COUNT(*) AS BIGINT) AS pairs, CAST(SUM(current_stock) AS BIGINT) AS total_units
FROM pairs JOIN products p USING (product_id)
GROUP BY p.category
"""


def stock_by_city(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock-summary pairs rolled up by warehouse city; null is its own group."""
    pairs = stored_pairs(ledger, products, warehouses, [], ["city"])
    return (pairs.groupBy("city")
            .agg(F.countDistinct("warehouse_id").alias("warehouses"),
                 F.sum("current_stock").alias("total_units")))


def stock_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_by_city(t.movements, t.products, t.warehouses)


STOCK_BY_CITY_SQL = PAIRS_CTE + """
SELECT w.city, CAST(COUNT(DISTINCT pairs.warehouse_id) AS BIGINT) AS warehouses,
       CAST(SUM(current_stock) AS BIGINT) AS total_units
FROM pairs JOIN warehouses w USING (warehouse_id)
GROUP BY w.city
"""


def stock_value_at_list_price(ledger: DataFrame, products: DataFrame,
                              warehouses: DataFrame) -> DataFrame:
    """Each stock-summary pair valued at its product's list price (exact decimal)."""
    pairs = stored_pairs(ledger, products, warehouses, ["product_code", "unit_price"],
                         ["warehouse_name"])
    value = (F.col("current_stock").cast("decimal(20,0)") * F.col("unit_price")).cast(MONEY)
    return pairs.select("product_code", "warehouse_name", "current_stock", "unit_price",
                        value.alias("stock_value"))


def stock_value_at_list_price_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_value_at_list_price(t.movements, t.products, t.warehouses)


STOCK_VALUE_AT_LIST_PRICE_SQL = PAIRS_CTE + """
SELECT p.product_code, w.warehouse_name, current_stock, p.unit_price,
       CAST(current_stock * p.unit_price AS DECIMAL(38,2)) AS stock_value
FROM pairs JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
"""


def inventory_value_by_warehouse(ledger: DataFrame, products: DataFrame,
                                 warehouses: DataFrame) -> DataFrame:
    """Per stored warehouse with a pair: positive units and their value at list price."""
    pairs = stored_pairs(ledger, products, warehouses, ["unit_price"], ["warehouse_name"])
    positive = F.col("current_stock") > 0
    value = (F.col("current_stock").cast("decimal(20,0)") * F.col("unit_price")).cast(MONEY)
    return (pairs.groupBy("warehouse_id", "warehouse_name")
            .agg(F.coalesce(F.sum(F.when(positive, F.col("current_stock"))), F.lit(0).cast("long"))
                 .alias("positive_units"),
                 F.coalesce(F.sum(F.when(positive, value)), F.lit(0).cast(MONEY)).cast(MONEY)
                 .alias("stock_value"))
            .select("warehouse_name", "positive_units", "stock_value"))


def inventory_value_by_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return inventory_value_by_warehouse(t.movements, t.products, t.warehouses)


INVENTORY_VALUE_BY_WAREHOUSE_SQL = PAIRS_CTE + """
SELECT w.warehouse_name,
       CAST(COALESCE(SUM(current_stock) FILTER (WHERE current_stock > 0), 0) AS BIGINT) AS positive_units,
       CAST(COALESCE(SUM(current_stock * p.unit_price) FILTER (WHERE current_stock > 0), 0)
            AS DECIMAL(38,2)) AS stock_value
FROM pairs JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
GROUP BY w.warehouse_id, w.warehouse_name
"""


def warehouse_product_coverage(ledger: DataFrame, products: DataFrame,
                               warehouses: DataFrame) -> DataFrame:
    """Per stored product: pairs in stock and pairs with any movement (0 when none)."""
    pairs = stored_pairs(ledger, products, warehouses, [], [])
    per_product = (pairs.groupBy("product_id")
                   .agg(F.count(F.when(F.col("current_stock") > 0, 1)).alias("warehouses_with_stock"),
                        F.count(F.lit(1)).alias("warehouses_moved")))
    zero = F.lit(0).cast("long")
    return (products.select("product_id", "product_code")
            .join(per_product, "product_id", "left")
            .select("product_code",
                    F.coalesce("warehouses_with_stock", zero).alias("warehouses_with_stock"),
                    F.coalesce("warehouses_moved", zero).alias("warehouses_moved")))


def warehouse_product_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return warehouse_product_coverage(t.movements, t.products, t.warehouses)


WAREHOUSE_PRODUCT_COVERAGE_SQL = PAIRS_CTE + """
SELECT p.product_code,
       CAST(COUNT(pairs.product_id) FILTER (WHERE current_stock > 0) AS BIGINT) AS warehouses_with_stock,
       CAST(COUNT(pairs.product_id) AS BIGINT) AS warehouses_moved
FROM products p LEFT JOIN pairs USING (product_id)
GROUP BY p.product_id, p.product_code
"""


def low_stock_by_warehouse(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock-summary pairs whose own stock is below the product's reorder level."""
    pairs = stored_pairs(ledger, products, warehouses, ["product_code", "reorder_level"],
                         ["warehouse_name"])
    return (pairs.where(F.col("current_stock") < F.col("reorder_level"))
            .select("product_code", "warehouse_name", "reorder_level", "current_stock"))


def low_stock_by_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return low_stock_by_warehouse(t.movements, t.products, t.warehouses)


LOW_STOCK_BY_WAREHOUSE_SQL = PAIRS_CTE + """
SELECT p.product_code, w.warehouse_name, p.reorder_level, current_stock
FROM pairs JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
WHERE current_stock < p.reorder_level
"""


def dormant_stock(ledger: DataFrame, products: DataFrame, warehouses: DataFrame,
                  as_of="2026-12-31", idle_days: int = 180) -> DataFrame:
    """Pairs holding stock whose latest movement is ``idle_days`` or more before ``as_of``."""
    cutoff = _date(as_of) - dt.timedelta(days=idle_days)
    pairs = stored_pairs(ledger, products, warehouses, ["product_code"], ["warehouse_name"],
                         extra_aggs=[F.max("movement_date").alias("last_movement_date")],
                         extra_columns=["movement_date"])
    return (pairs.where((F.col("current_stock") > 0) & (F.col("last_movement_date") <= F.lit(cutoff)))
            .select("product_code", "warehouse_name", "current_stock", "last_movement_date"))


def dormant_stock_job(spark: SparkSession, root: str, as_of="2026-12-31") -> DataFrame:
    t = Ledger(spark, root)
    return dormant_stock(t.movements, t.products, t.warehouses, as_of)


DORMANT_STOCK_SQL = PAIRS_CTE + """
SELECT p.product_code, w.warehouse_name, current_stock, last_movement_date
FROM pairs JOIN products p USING (product_id) JOIN warehouses w USING (warehouse_id)
WHERE current_stock > 0 AND last_movement_date <= DATE '2026-12-31' - INTERVAL 180 DAY
"""


def stock_as_of_date(ledger: DataFrame, products: DataFrame, warehouses: DataFrame,
                     as_of="2025-12-31") -> DataFrame:
    """Stock per stored pair as it stood at the end of ``as_of``.

    The date filter is applied to the ledger scan, before deduplication, so
    Parquet statistics can skip later data.
    """
    early = ledger.where(F.col("movement_date") <= F.lit(_date(as_of)))
    pairs = stored_pairs(early, products, warehouses, ["product_code"], ["warehouse_name"])
    return pairs.select("product_code", "warehouse_name", F.col("current_stock").alias("stock"))


def stock_as_of_date_job(spark: SparkSession, root: str, as_of="2025-12-31") -> DataFrame:
    t = Ledger(spark, root)
    return stock_as_of_date(t.movements, t.products, t.warehouses, as_of)


STOCK_AS_OF_DATE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE movement_date <= DATE '2025-12-31')
SELECT p.product_code, w.warehouse_name,
       CAST(SUM(CASE WHEN m.movement_type = 'IN' THEN m.quantity
                     WHEN m.movement_type = 'OUT' THEN -m.quantity ELSE 0 END) AS BIGINT) AS stock
FROM m JOIN products p ON p.product_id = m.product_id
       JOIN warehouses w ON w.warehouse_id = m.warehouse_id
GROUP BY p.product_id, w.warehouse_id, p.product_code, w.warehouse_name
"""


def report_consistency_check(ledger: DataFrame, products: DataFrame,
                             warehouses: DataFrame) -> DataFrame:
    """Stored products whose stock-summary total differs from their low-stock total.

    One pass over the distinct movements computes both totals: the summary
    counts exact types in stored warehouses only, the low-stock total counts
    every warehouse and subtracts every type but an exact receipt.
    """
    d = distinct_movements(ledger, ["product_id", "warehouse_id", "movement_type", "quantity"])
    stored_w = warehouses.select("warehouse_id", F.lit(True).alias("stored_warehouse"))
    d = d.join(stored_w, "warehouse_id", "left")
    zero = F.lit(0).cast("long")
    per_product = d.groupBy("product_id").agg(
        F.sum(F.when(F.col("stored_warehouse"), mv.balance_delta()).otherwise(zero)).alias("summary_total"),
        F.sum(mv.total_delta()).alias("low_stock_total"))
    out = (products.select("product_id", "product_code").join(per_product, "product_id", "left")
           .select("product_code",
                   F.coalesce("summary_total", zero).alias("summary_total"),
                   F.coalesce("low_stock_total", zero).alias("low_stock_total")))
    return (out.withColumn("difference", F.col("summary_total") - F.col("low_stock_total"))
            .where(F.col("difference") != 0))


def report_consistency_check_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return report_consistency_check(t.movements, t.products, t.warehouses)


REPORT_CONSISTENCY_CHECK_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
s AS (SELECT m.product_id,
             SUM(CASE WHEN m.movement_type = 'IN' THEN m.quantity
                      WHEN m.movement_type = 'OUT' THEN -m.quantity ELSE 0 END) AS st
      FROM m JOIN warehouses w ON w.warehouse_id = m.warehouse_id GROUP BY m.product_id),
l AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS lt
      FROM m GROUP BY product_id)
SELECT p.product_code, CAST(COALESCE(s.st, 0) AS BIGINT) AS summary_total,
       CAST(COALESCE(l.lt, 0) AS BIGINT) AS low_stock_total,
       CAST(COALESCE(s.st, 0) - COALESCE(l.lt, 0) AS BIGINT) AS difference
FROM products p LEFT JOIN s USING (product_id) LEFT JOIN l USING (product_id)
WHERE COALESCE(s.st, 0) <> COALESCE(l.lt, 0)
"""
