"""Audits of the stored tables: breaches of the load rules and suspicious rows.

Parquet enforces no keys, domains or references, so these jobs check the
stored data set-wise. The ledger is read once and counted per combination of
referenced ids; the dimensions are joined to those counts, never to the raw ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.functions import text as tx
from ledgerworks.plans.common import Ledger


CHECKS = ["repeated_id", "unknown_product", "unknown_warehouse", "unknown_type", "note_too_long",
          "unknown_supplier", "missing_required"]


def audit_stored_ledger(ledger: DataFrame, products: DataFrame, warehouses: DataFrame,
                        suppliers: DataFrame) -> DataFrame:
    """One row per load rule with the number of distinct movements breaking it.

    Zero or negative quantities and overdrawn stock are legal and not counted.
    """
    per_movement = (ledger.groupBy("movement_id")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.first("product_id").alias("product_id"),
                         F.first("warehouse_id").alias("warehouse_id"),
                         F.first("supplier_id").alias("supplier_id"),
                         F.max(F.when(~F.col("movement_type").isin(*S.MOVEMENT_TYPES)
                                      | F.col("movement_type").isNull(), 1).otherwise(0))
                         .alias("unknown_type"),
                         F.max(F.when(F.length("reference_note") > S.MAX_REFERENCE_NOTE, 1)
                               .otherwise(0)).alias("note_too_long"),
                         F.max(F.when(F.greatest(*[F.col(c).isNull().cast("int")
                                                   for c in S.MOVEMENT_REQUIRED]) == 1, 1)
                               .otherwise(0)).alias("missing_required")))
    counts = (per_movement.groupBy("product_id", "warehouse_id", "supplier_id")
              .agg(F.count(F.lit(1)).alias("movements"),
                   F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_id"),
                   *[F.sum(c).alias(c) for c in ("unknown_type", "note_too_long", "missing_required")]))
    for key, dimension, check in (("product_id", products, "unknown_product"),
                                  ("warehouse_id", warehouses, "unknown_warehouse"),
                                  ("supplier_id", suppliers, "unknown_supplier")):
        stored = dimension.select(key, F.lit(True).alias("stored")).distinct()
        unknown = F.col(key).isNotNull() & F.col("stored").isNull()
        counts = (counts.join(stored, key, "left")
                  .withColumn(check, F.when(unknown, F.col("movements")).otherwise(0)).drop("stored"))
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHECKS])
    return totals.unpivot([], CHECKS, "check_name", "offending")


def audit_stored_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return audit_stored_ledger(t.movements, t.products, t.warehouses, t.suppliers)


AUDIT_STORED_LEDGER_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT 'repeated_id' AS check_name,
       CAST((SELECT COUNT(*) FROM (SELECT movement_id FROM stock_movements GROUP BY 1
                                   HAVING COUNT(*) > 1)) AS BIGINT) AS offending
UNION ALL SELECT 'unknown_product', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'unknown_warehouse', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
UNION ALL SELECT 'unknown_type', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE movement_type IS NULL OR movement_type NOT IN ('IN', 'OUT')
UNION ALL SELECT 'note_too_long', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE length(reference_note) > 200
UNION ALL SELECT 'unknown_supplier', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL SELECT 'missing_required', CAST(COUNT(DISTINCT movement_id) AS BIGINT) FROM m
  WHERE product_id IS NULL OR warehouse_id IS NULL OR movement_type IS NULL
     OR quantity IS NULL OR movement_date IS NULL
"""


def repeated_movement_ids(ledger: DataFrame) -> DataFrame:
    """Movement ids stored on two or more rows, and whether those rows are identical.

    Rows are identical when every column has one value among them (or is null
    on all of them); that is decided with per-column counts and min/max in one
    map-side combinable aggregate, so no group is ever collected.
    """
    checks = []
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in ledger.columns:
        if c == "movement_id":
            continue
        aggs += [F.count(c).alias(f"n_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
        same = (F.col(f"n_{c}") == 0) | ((F.col(f"n_{c}") == F.col("copies"))
                                         & (F.col(f"lo_{c}") == F.col(f"hi_{c}")))
        checks.append(same)
    identical = checks[0]
    for check in checks[1:]:
        identical = identical & check
    return (ledger.groupBy("movement_id").agg(*aggs)
            .where(F.col("copies") > 1)
            .select("movement_id", "copies", identical.alias("identical")))


def repeated_movement_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_movement_ids(Ledger(spark, root).movements)


REPEATED_MOVEMENT_IDS_SQL = """
SELECT movement_id, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT (product_id, warehouse_id, movement_type, quantity, movement_date,
                       reference_note, unit_cost_at_movement, supplier_id)) = 1 AS identical
FROM stock_movements GROUP BY movement_id HAVING COUNT(*) > 1
"""


def duplicate_movement_candidates(ledger: DataFrame) -> DataFrame:
    """Groups of two or more distinct movements equal in every business field.

    Null notes group together. A movement id stored twice is one movement.
    """
    from ledgerworks.operators.dedup import distinct_movements

    fields = ["product_id", "warehouse_id", "movement_type", "quantity", "movement_date",
              "reference_note"]
    d = distinct_movements(ledger, fields)
    return (d.groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("movement_id").alias("first_movement_id"),
                 F.max("movement_id").alias("last_movement_id"))
            .where(F.col("copies") >= 2))


def duplicate_movement_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_movement_candidates(Ledger(spark, root).movements)


DUPLICATE_MOVEMENT_CANDIDATES_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT product_id, warehouse_id, movement_type, quantity, movement_date, reference_note,
       CAST(COUNT(*) AS BIGINT) AS copies, MIN(movement_id) AS first_movement_id,
       MAX(movement_id) AS last_movement_id
FROM m GROUP BY product_id, warehouse_id, movement_type, quantity, movement_date, reference_note
HAVING COUNT(*) >= 2
"""


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Names shared by several products once case and outer white space are ignored."""
    return (products.withColumn("normalized_name", tx.normalized_name("product_name"))
            .groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("products"), F.min("product_id").alias("first_product_id"))
            .where(F.col("products") >= 2))


def product_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return product_name_collisions(Ledger(spark, root).products)


PRODUCT_NAME_COLLISIONS_SQL = """
SELECT lower(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) AS normalized_name,
       CAST(COUNT(*) AS BIGINT) AS products, MIN(product_id) AS first_product_id
FROM products GROUP BY 1 HAVING COUNT(*) >= 2
"""


def code_case_conflicts(products: DataFrame) -> DataFrame:
    """Codes distinct as stored but equal ignoring case, with the colliding codes.

    A group holds only the case variants of one code, so collecting its codes
    is bounded by the variants, not by the table.
    """
    return (products.withColumn("lower_code", F.lower("product_code"))
            .groupBy("lower_code")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sort_array(F.collect_list("product_code")).alias("codes"))
            .where(F.col("products") >= 2))


def code_case_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return code_case_conflicts(Ledger(spark, root).products)


CODE_CASE_CONFLICTS_SQL = """
SELECT lower(product_code) AS lower_code, CAST(COUNT(*) AS BIGINT) AS products,
       list_sort(list(product_code)) AS codes
FROM products GROUP BY 1 HAVING COUNT(*) >= 2
"""
