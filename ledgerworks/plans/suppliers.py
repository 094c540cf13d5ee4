"""Receipt traceability and costing by supplier.

Receipts are the distinct movements of type exactly ``IN``. The supplier
dimension is joined after the ledger is aggregated to (supplier, ...) keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger

MONEY = "decimal(38,2)"


def _line_cost() -> F.Column:
    """quantity x unit cost, exact; null when the receipt carries no cost."""
    return F.col("quantity").cast("decimal(10,0)") * F.col("unit_cost_at_movement")


def _receipts(ledger: DataFrame, extra: list[str]) -> DataFrame:
    d = distinct_movements(ledger, ["movement_type", "quantity"] + extra)
    return d.where(mv.is_receipt())


def supplier_traceability(ledger: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Receipts per supplier id and product id: count, units, cost and date span."""
    r = _receipts(ledger, ["product_id", "supplier_id", "movement_date", "unit_cost_at_movement"])
    per_pair = (r.where(F.col("supplier_id").isNotNull())
                .groupBy("supplier_id", "product_id")
                .agg(F.count(F.lit(1)).alias("receipts"),
                     F.sum(mv.qty64()).alias("units"),
                     F.sum(_line_cost()).cast(MONEY).alias("cost_total"),
                     F.min("movement_date").alias("first_date"),
                     F.max("movement_date").alias("last_date")))
    names = suppliers.select("supplier_id", "supplier_name")
    return (per_pair.join(names, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "product_id", "receipts", "units",
                    "cost_total", "first_date", "last_date"))


def supplier_traceability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return supplier_traceability(t.movements, t.suppliers)


SUPPLIER_TRACEABILITY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
g AS (SELECT supplier_id, product_id, CAST(COUNT(*) AS BIGINT) AS receipts,
             CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(quantity * unit_cost_at_movement) AS DECIMAL(38,2)) AS cost_total,
             MIN(movement_date) AS first_date, MAX(movement_date) AS last_date
      FROM m WHERE movement_type = 'IN' AND supplier_id IS NOT NULL GROUP BY 1, 2)
SELECT g.supplier_id, s.supplier_name, g.product_id, receipts, units, cost_total, first_date, last_date
FROM g LEFT JOIN suppliers s USING (supplier_id)
"""


def single_source_products(ledger: DataFrame) -> DataFrame:
    """Products whose supplier-linked receipts all name one supplier."""
    r = _receipts(ledger, ["product_id", "supplier_id"]).where(F.col("supplier_id").isNotNull())
    return (r.groupBy("product_id")
            .agg(F.min("supplier_id").alias("supplier_id"),
                 F.max("supplier_id").alias("last_supplier"),
                 F.count(F.lit(1)).alias("receipts"))
            .where(F.col("supplier_id") == F.col("last_supplier"))
            .select("product_id", "supplier_id", "receipts"))


def single_source_products_job(spark: SparkSession, root: str) -> DataFrame:
    return single_source_products(Ledger(spark, root).movements)


SINGLE_SOURCE_PRODUCTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT product_id, MIN(supplier_id) AS supplier_id, CAST(COUNT(*) AS BIGINT) AS receipts
FROM m WHERE movement_type = 'IN' AND supplier_id IS NOT NULL
GROUP BY product_id HAVING COUNT(DISTINCT supplier_id) = 1
"""


def receipt_cost_trend(ledger: DataFrame) -> DataFrame:
    """Monthly quantity-weighted average receipt cost per product."""
    r = _receipts(ledger, ["product_id", "movement_date", "unit_cost_at_movement"])
    costed = r.where((F.col("quantity") > 0) & F.col("unit_cost_at_movement").isNotNull())
    return (costed.withColumn("month", mv.month_start())
            .groupBy("product_id", "month")
            .agg(F.sum(mv.qty64()).alias("units"), F.sum(_line_cost()).alias("cost"))
            .select("product_id", "month", "units",
                    (F.col("cost").cast("double") / F.col("units")).alias("avg_unit_cost")))


def receipt_cost_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return receipt_cost_trend(Ledger(spark, root).movements)


RECEIPT_COST_TREND_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT product_id, CAST(date_trunc('month', movement_date) AS DATE) AS month,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * unit_cost_at_movement) AS DOUBLE) / SUM(quantity) AS avg_unit_cost
FROM m WHERE movement_type = 'IN' AND quantity > 0 AND unit_cost_at_movement IS NOT NULL
GROUP BY 1, 2
"""


def supplier_receipts_by_country(ledger: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Receipts from stored suppliers per supplier country (null its own group) and month.

    The ledger is first reduced to (supplier, month) totals; the country is
    attached to those and rolled up again.
    """
    r = _receipts(ledger, ["supplier_id", "movement_date", "unit_cost_at_movement"])
    per_supplier = (r.where(F.col("supplier_id").isNotNull())
                    .withColumn("month", mv.month_start())
                    .groupBy("supplier_id", "month")
                    .agg(F.count(F.lit(1)).alias("receipts"),
                         F.sum(mv.qty64()).alias("units"),
                         F.sum(_line_cost()).alias("cost_total")))
    countries = suppliers.select("supplier_id", "country")
    return (per_supplier.join(countries, "supplier_id", "inner")
            .groupBy("country", "month")
            .agg(F.sum("receipts").alias("receipts"), F.sum("units").alias("units"),
                 F.sum("cost_total").cast(MONEY).alias("cost_total")))


def supplier_receipts_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return supplier_receipts_by_country(t.movements, t.suppliers)


SUPPLIER_RECEIPTS_BY_COUNTRY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT s.country, CAST(date_trunc('month', m.movement_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS receipts, CAST(SUM(m.quantity) AS BIGINT) AS units,
       CAST(SUM(m.quantity * m.unit_cost_at_movement) AS DECIMAL(38,2)) AS cost_total
FROM m JOIN suppliers s ON s.supplier_id = m.supplier_id
WHERE m.movement_type = 'IN'
GROUP BY 1, 2
"""


def weighted_average_valuation(ledger: DataFrame) -> DataFrame:
    """Stock per pair valued at the quantity-weighted average cost of its receipts.

    Costed receipts are exact ``IN`` rows with a positive quantity and a cost.
    The average is null for a pair without costed receipts.
    """
    d = distinct_movements(ledger, ["product_id", "warehouse_id", "movement_type", "quantity",
                                    "unit_cost_at_movement"])
    costed = mv.is_receipt() & (F.col("quantity") > 0) & F.col("unit_cost_at_movement").isNotNull()
    per_pair = (d.groupBy("product_id", "warehouse_id")
                .agg(F.sum(mv.balance_delta()).alias("current_stock"),
                     F.sum(F.when(costed, _line_cost())).alias("cost"),
                     F.sum(F.when(costed, mv.qty64())).alias("costed_units")))
    avg = F.col("cost").cast("double") / F.col("costed_units")
    return per_pair.select("product_id", "warehouse_id", "current_stock",
                           avg.alias("avg_unit_cost"),
                           (F.col("current_stock") * avg).alias("stock_value"))


def weighted_average_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    return weighted_average_valuation(Ledger(spark, root).movements)


WEIGHTED_AVERAGE_VALUATION_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
g AS (SELECT product_id, warehouse_id,
             CAST(SUM(CASE WHEN movement_type = 'IN' THEN quantity
                           WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END) AS BIGINT) AS current_stock,
             CAST(SUM(quantity * unit_cost_at_movement) FILTER (WHERE movement_type = 'IN' AND quantity > 0
                  AND unit_cost_at_movement IS NOT NULL) AS DOUBLE)
             / SUM(quantity) FILTER (WHERE movement_type = 'IN' AND quantity > 0
                  AND unit_cost_at_movement IS NOT NULL) AS avg_unit_cost
      FROM m GROUP BY 1, 2)
SELECT product_id, warehouse_id, current_stock, avg_unit_cost, current_stock * avg_unit_cost AS stock_value
FROM g
"""
