"""Reset the stored tables: create them anew and reload them from a seed.

All four tables are written to a new folder, and then one row in a log makes that folder the
current one. So the tables change together: a stop in between leaves the old set as it was, and
a second reset gives the same tables. Old sets stay until their owner expires them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.sources import tables

SETS = S.struct(number=T.LongType(), folder=T.StringType())


def _sets_path(root: str) -> str:
    return f"{root.rstrip('/')}/_table_sets"


def current_root(spark: SparkSession, root: str) -> str:
    """The folder that holds the current tables: that of the last reset, or ``root`` before the first."""
    newest = tables.read_or_empty(spark, _sets_path(root), SETS).orderBy(F.desc("number")).first()
    return newest.folder if newest else root


def check_ledger_rows(ledger: DataFrame, products: DataFrame, warehouses: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct movements plus ``violations``: rule and column of each load rule they break."""
    known = lambda df, key: df.select(key, F.lit(True).alias(f"{key}_known")).distinct()
    rows = distinct_movements(ledger)
    for dimension, key in ((products, "product_id"), (warehouses, "warehouse_id"), (suppliers, "supplier_id")):
        rows = rows.join(known(dimension, key), key, "left")
    missing = lambda key: F.col(key).isNotNull() & F.col(f"{key}_known").isNull()
    broken = {("reference", "product_id"): missing("product_id"), ("reference", "warehouse_id"): missing("warehouse_id"),
              ("reference", "supplier_id"): missing("supplier_id"),
              ("domain", "movement_type"): ~F.col("movement_type").isin(*S.MOVEMENT_TYPES),
              ("length", "reference_note"): F.char_length("reference_note") > S.MAX_REFERENCE_NOTE}
    found = [F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))
             for (rule, column), test in broken.items()]
    return rows.select(*S.STOCK_MOVEMENTS.fieldNames(), F.array_compact(F.array(*found)).alias("violations"))


def reset_ledger_tables(spark: SparkSession, root: str, warehouses: DataFrame, products: DataFrame,
                        suppliers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Replace the stored tables under ``root`` by the given ones, and return the reloaded ledger.

    Warehouses, products and suppliers are taken as they are. Each movement is loaded once, with
    its id, unless it breaks a load rule; those go to ``quarantine`` beside the new tables, with
    their reasons. The seed may be the tables that are replaced.
    """
    log = tables.read_or_empty(spark, _sets_path(root), SETS)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1
    folder = f"{root.rstrip('/')}/set-{number}-{uuid.uuid4().hex}"
    tables.create_ledger_tables(spark, folder)
    for name, rows in (("warehouses", warehouses), ("products", products), ("suppliers", suppliers)):
        (rows.select(*S.STORED_TABLES[name].fieldNames()).write.mode("append")
         .parquet(tables.table_path(folder, name)))
    checked = check_ledger_rows(ledger, products, warehouses, suppliers)
    # Both outputs come from one pass over the ledger: the folder says which rows were refused.
    (checked.withColumn("refused", F.size("violations") > 0).write.partitionBy("refused").parquet(f"{folder}/checked"))
    parts = spark.read.schema(checked.schema.add("refused", "boolean")).parquet(f"{folder}/checked")
    (parts.where("NOT refused").select(*S.STOCK_MOVEMENTS.fieldNames()).write.mode("append")
     .parquet(tables.table_path(folder, "stock_movements")))
    parts.where("refused").drop("refused").write.parquet(f"{folder}/quarantine")
    entry = spark.createDataFrame([(number, folder)], SETS)
    entry.coalesce(1).write.mode("append").parquet(_sets_path(root))
    return tables.movements(spark, folder)


# The movements that a reload keeps: each once, if it breaks no load rule.
RELOADED_LEDGER_SQL = """
SELECT DISTINCT m.* FROM stock_movements m
WHERE product_id IN (SELECT product_id FROM products)
  AND warehouse_id IN (SELECT warehouse_id FROM warehouses)
  AND movement_type IN ('IN', 'OUT')
  AND (reference_note IS NULL OR length(reference_note) <= 200)
  AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers))
"""
