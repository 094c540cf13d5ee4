"""The three ledger reports and the reports built directly on them.

* stock summary: receipts minus issues per stored product and warehouse pair
* movement history: every movement of one product, oldest first
* low stock: products whose total over all warehouses is below their level

Ledger rows that share a movement_id are copies of one movement and count
once. Sums are 64-bit. Text comparisons are binary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.balances import products_with_totals, stored_pairs
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger

HISTORY_COLUMNS = ["movement_date", "warehouse_name", "movement_type", "quantity", "reference_note"]


# ---------------------------------------------------------------- stock summary

def stock_summary(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Current stock per stored (product, warehouse) pair that has a movement.

    Only exact ``IN`` adds and exact ``OUT`` subtracts; zero and negative
    balances are kept. Ordered by product_code, then warehouse_name.
    """
    pairs = stored_pairs(ledger, products, warehouses,
                         ["product_code", "product_name"], ["warehouse_name"])
    return (pairs.select("product_code", "product_name", "warehouse_name", "current_stock")
            .orderBy("product_code", "warehouse_name"))


def stock_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_summary(t.movements, t.products, t.warehouses)


STOCK_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT p.product_code, p.product_name, w.warehouse_name,
       CAST(SUM(CASE WHEN m.movement_type = 'IN' THEN m.quantity
                     WHEN m.movement_type = 'OUT' THEN -m.quantity ELSE 0 END) AS BIGINT)
         AS current_stock
FROM m JOIN products p ON p.product_id = m.product_id
       JOIN warehouses w ON w.warehouse_id = m.warehouse_id
GROUP BY p.product_id, w.warehouse_id, p.product_code, p.product_name, w.warehouse_name
ORDER BY p.product_code, w.warehouse_name
"""


# ------------------------------------------------------------- movement history

def _history(rows: DataFrame, warehouses: DataFrame) -> DataFrame:
    w = warehouses.select("warehouse_id", "warehouse_name")
    return (rows.join(w, "warehouse_id", "inner")
            .orderBy("movement_date", "movement_id")
            .select(*HISTORY_COLUMNS))


def movement_history(ledger: DataFrame, products: DataFrame, warehouses: DataFrame,
                     product_code: str) -> DataFrame:
    """Every movement of the product with ``product_code``, in stored warehouses.

    The code is bound as a value and compared binary; an unknown code gives an
    empty result. The code is first resolved to its product id (codes are
    unique, so one id at most comes back to the driver), and the ledger is
    filtered by that literal id. The filter reaches the Parquet scan, so on a
    ledger written clustered by product (``sources.tables.write_clustered_ledger``)
    every file and row group that cannot hold the product is skipped, and only
    that product's rows reach the deduplicating shuffle and the sort.
    """
    match = products.where(F.col("product_code") == F.lit(product_code))
    ids = [int(r[0]) for r in match.select("product_id").distinct().collect()]
    rows = ledger.where(F.col("product_id").isin(ids) if ids else F.lit(False))
    rows = distinct_movements(rows, ["warehouse_id", "movement_date", "movement_type",
                                     "quantity", "reference_note"])
    return _history(rows, warehouses)


def movement_history_job(spark: SparkSession, root: str, product_code: str = "P-100001") -> DataFrame:
    t = Ledger(spark, root)
    return movement_history(t.movements, t.products, t.warehouses, product_code)


def movement_history_by_id(ledger: DataFrame, warehouses: DataFrame, product_id: int) -> DataFrame:
    """Every movement of ``product_id`` in stored warehouses, without reading products.

    The literal id filter is pushed into the Parquet scan, where row-group
    statistics skip data that cannot match.
    """
    rows = ledger.where(F.col("product_id") == F.lit(int(product_id)).cast("long"))
    rows = distinct_movements(rows, ["warehouse_id", "movement_date", "movement_type",
                                     "quantity", "reference_note"])
    return _history(rows, warehouses)


def movement_history_by_id_job(spark: SparkSession, root: str, product_id: int = 1) -> DataFrame:
    t = Ledger(spark, root)
    return movement_history_by_id(t.movements, t.warehouses, product_id)


MOVEMENT_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT m.movement_date, w.warehouse_name, m.movement_type, m.quantity, m.reference_note
FROM m JOIN warehouses w ON w.warehouse_id = m.warehouse_id
       JOIN products p ON p.product_id = m.product_id
WHERE p.product_code = 'P-100001'
ORDER BY m.movement_date, m.movement_id
"""

MOVEMENT_HISTORY_BY_ID_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT m.movement_date, w.warehouse_name, m.movement_type, m.quantity, m.reference_note
FROM m JOIN warehouses w ON w.warehouse_id = m.warehouse_id
WHERE m.product_id = 1
ORDER BY m.movement_date, m.movement_id
"""


# -------------------------------------------------------------------- low stock

def total_stock_by_product(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored product with its total stock over all warehouses and its low flag.

    An exact receipt adds, any other type subtracts; unknown warehouses count.
    Products that never moved have total 0.
    """
    return products_with_totals(ledger, products).select(
        "product_id", "product_code", "total_stock", "reorder_level", "is_low")


def total_stock_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return total_stock_by_product(t.movements, t.products)


TOTAL_STOCK_BY_PRODUCT_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id)
SELECT p.product_id, p.product_code, CAST(COALESCE(t.s, 0) AS BIGINT) AS total_stock,
       p.reorder_level, COALESCE(t.s, 0) < p.reorder_level AS is_low
FROM products p LEFT JOIN t ON t.product_id = p.product_id
"""


def low_stock(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose total stock is strictly below their reorder level.

    The ledger is aggregated to one row per product before the outer join, so
    the join never sees more rows than there are products. Ordered by
    total_stock, then product_code.
    """
    return (products_with_totals(ledger, products)
            .where(F.col("is_low"))
            .select("product_code", "product_name", "reorder_level", "total_stock")
            .orderBy("total_stock", "product_code"))


def low_stock_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return low_stock(t.movements, t.products)


LOW_STOCK_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id)
SELECT p.product_code, p.product_name, p.reorder_level,
       CAST(COALESCE(t.s, 0) AS BIGINT) AS total_stock
FROM products p LEFT JOIN t ON t.product_id = p.product_id
WHERE COALESCE(t.s, 0) < p.reorder_level
ORDER BY total_stock, p.product_code
"""


def reorder_shortfall(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """For each low product, the units that bring it up to its reorder level."""
    return (products_with_totals(ledger, products)
            .where(F.col("is_low"))
            .select("product_code", "reorder_level", "total_stock",
                    (F.col("reorder_level").cast("long") - F.col("total_stock")).alias("shortfall")))


def reorder_shortfall_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return reorder_shortfall(t.movements, t.products)


REORDER_SHORTFALL_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id)
SELECT p.product_code, p.reorder_level, CAST(COALESCE(t.s, 0) AS BIGINT) AS total_stock,
       CAST(p.reorder_level - COALESCE(t.s, 0) AS BIGINT) AS shortfall
FROM products p LEFT JOIN t ON t.product_id = p.product_id
WHERE COALESCE(t.s, 0) < p.reorder_level
"""


def low_stock_count_by_category(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Per category (null is its own group) with a low product: low and all products."""
    per_product = products_with_totals(ledger, products)
    return (per_product.groupBy("category")
            .agg(F.count(F.when(F.col("is_low"), 1)).alias("low_products"),
                 F.count(F.lit(1)).alias("products"))
            .where(F.col("low_products") > 0))


def low_stock_count_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return low_stock_count_by_category(t.movements, t.products)


LOW_STOCK_COUNT_BY_CATEGORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id),
f AS (SELECT p.category, COALESCE(t.s, 0) < p.reorder_level AS low
      FROM products p LEFT JOIN t ON t.product_id = p.product_id)
SELECT category, CAST(SUM(CASE WHEN low THEN 1 ELSE 0 END) AS BIGINT) AS low_products,
       CAST(COUNT(*) AS BIGINT) AS products
FROM f GROUP BY category HAVING SUM(CASE WHEN low THEN 1 ELSE 0 END) > 0
"""


def low_stock_history(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every movement, in a stored warehouse, of every product on the low-stock list.

    The low products are joined before copies are removed, so only their movements are
    shuffled with notes. Spark broadcasts the low products when few and otherwise shuffles
    both sides, where adaptive execution splits a hot product's partition across tasks.
    """
    low = (products_with_totals(ledger, products).where(F.col("is_low"))
           .select("product_id", "product_code"))
    rows = distinct_movements(ledger.join(low, "product_id"),
                              ["product_code", "warehouse_id", "movement_date", "movement_type",
                               "quantity", "reference_note"], size=ledger.count())
    w = warehouses.select("warehouse_id", "warehouse_name")
    return (rows.join(w, "warehouse_id", "inner")
            .select("movement_id", "product_code", "movement_date", "warehouse_name",
                    "movement_type", "quantity", "reference_note"))


def low_stock_history_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return low_stock_history(t.movements, t.products, t.warehouses)


LOW_STOCK_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id),
low AS (SELECT p.product_id, p.product_code FROM products p LEFT JOIN t ON t.product_id = p.product_id
        WHERE COALESCE(t.s, 0) < p.reorder_level)
SELECT m.movement_id, low.product_code, m.movement_date, w.warehouse_name, m.movement_type,
       m.quantity, m.reference_note
FROM m JOIN low ON low.product_id = m.product_id JOIN warehouses w ON w.warehouse_id = m.warehouse_id
"""


def never_moved_products(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Stored products whose id occurs in no ledger row at all."""
    moved = ledger.select("product_id").distinct()
    return (products.join(moved, "product_id", "left_anti")
            .select("product_id", "product_code", "product_name", "reorder_level"))


def never_moved_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return never_moved_products(t.movements, t.products)


NEVER_MOVED_PRODUCTS_SQL = """
SELECT product_id, product_code, product_name, reorder_level FROM products p
WHERE NOT EXISTS (SELECT 1 FROM stock_movements m WHERE m.product_id = p.product_id)
"""
