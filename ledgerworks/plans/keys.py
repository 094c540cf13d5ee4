"""A lasting register of every product code and warehouse name ever stored or delivered.

A unique key belongs to whoever had it first, even to a line that was refused for another reason.
So each load records the keys of all its lines. The register is kept in buckets by key: a load
reads and rewrites only the buckets its own keys fall into, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.functions import parse as P
from ledgerworks.operators.dedup import distinct_lines
from ledgerworks.sources.buckets import BucketTable

KEY = ["key_name", "key_value"]
#: One row for each stored row (with its id) or delivered line that bears a key.
HOLDERS = S.struct(key_name=T.StringType(), key_value=T.StringType(), stored_id=T.LongType(),
                   received_at=T.TimestampType(), batch_id=T.LongType(), line_no=T.IntegerType())


def _holders(rows: DataFrame, name: str, value: str) -> DataFrame:
    columns = [F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in HOLDERS.fields[2:]]
    return (rows.select(F.lit(name).alias("key_name"), F.col(value).alias("key_value"), *columns)
            .where("key_value IS NOT NULL").distinct())


def stored_product_codes(products: DataFrame) -> DataFrame:
    return _holders(products.withColumnRenamed("product_id", "stored_id"), "product_code", "product_code")


def stored_warehouse_names(warehouses: DataFrame) -> DataFrame:
    return _holders(warehouses.withColumnRenamed("warehouse_id", "stored_id"), "warehouse_name", "warehouse_name")


def delivered_product_codes(incoming: DataFrame) -> DataFrame:
    """The codes of raw product lines whose payload is an object with a text as its code."""
    payload = F.try_parse_json("payload")
    code = F.variant_get(payload, "$.product_code", "variant")
    text = F.when(P.json_kind(payload).startswith("OBJECT") & (P.json_kind(code) == "STRING"),
                  F.try_variant_get(payload, "$.product_code", "string"))
    return _holders(distinct_lines(incoming).withColumn("code", text), "product_code", "code")


def delivered_warehouse_names(incoming: DataFrame) -> DataFrame:
    return _holders(distinct_lines(incoming), "warehouse_name", "warehouse_name")


class KeyRegister:
    """The register stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._table = BucketTable(spark, path, HOLDERS, KEY, buckets)

    def add(self, holders: DataFrame) -> None:
        """Record who bears a key. Order does not matter, and doing it again changes nothing."""
        self._table.update(holders, lambda old, new: old.unionByName(new).distinct())

    def reused(self, lines: DataFrame) -> DataFrame:
        """``batch_id, line_no`` of those ``lines`` whose key a stored row or a line of another delivery holds."""
        others = self._table.read_for(lines).join(lines.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
        return lines.join(others.select(*KEY).distinct(), KEY, "left_semi").select("batch_id", "line_no").distinct()

    def summary(self) -> DataFrame:
        """One row per key: the stored row that has it, how many lines bear it, and the first of them."""
        line = F.struct("received_at", "batch_id", "line_no")
        return (self._table.read().groupBy(*KEY)
                .agg(F.min("stored_id").alias("stored_id"), F.count("batch_id").alias("lines"),
                     F.min(F.when(F.col("batch_id").isNotNull(), line)).alias("first"))
                .select(*KEY, "stored_id", "lines", F.col("first.batch_id").alias("first_batch_id"),
                        F.col("first.line_no").alias("first_line_no")))


def register_all(spark: SparkSession, path: str, products: DataFrame, warehouses: DataFrame,
                 deliveries: list[DataFrame]) -> KeyRegister:
    """A register of the stored keys, and of those of each of the ``deliveries`` in turn."""
    register = KeyRegister(spark, path)
    for holders in [stored_product_codes(products), stored_warehouse_names(warehouses), *deliveries]:
        register.add(holders)
    return register


# Every code and name ever stored or delivered, with the first line that bears it.
KEY_REGISTER_SQL = """
WITH lines AS (
  SELECT DISTINCT 'product_code' AS key_name, json_extract_string(payload, '$.product_code') AS key_value,
         received_at, batch_id, line_no
  FROM incoming_products
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.product_code') = 'VARCHAR'
  UNION ALL
  SELECT DISTINCT 'warehouse_name', warehouse_name, received_at, batch_id, line_no
  FROM incoming_warehouses WHERE warehouse_name IS NOT NULL
), stored AS (
  SELECT 'product_code' AS key_name, product_code AS key_value, min(product_id) AS stored_id FROM products GROUP BY ALL
  UNION ALL
  SELECT 'warehouse_name', warehouse_name, min(warehouse_id) FROM warehouses GROUP BY ALL
), borne AS (
  SELECT key_name, key_value, count(*) AS lines, min(row(received_at, batch_id, line_no)) AS first
  FROM lines GROUP BY ALL
)
SELECT key_name, key_value, stored_id, coalesce(lines, 0) AS lines, first[2] AS first_batch_id, first[3] AS first_line_no
FROM stored FULL JOIN borne USING (key_name, key_value)
"""
