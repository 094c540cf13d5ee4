"""Stock between warehouses: proposed transfers, and where recalled goods may have gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.balances import stored_pairs
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger
from ledgerworks.plans.transfers import transfer_pairs
from ledgerworks.session import ensure_checkpoint_dir


def stock_rebalancing(ledger: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Transfers that cover a product's shortages from its surpluses, both against its reorder level.

    Surplus and missing units are laid along one line per product, the largest warehouses first.
    Each warehouse starts at a point of that line; between two successive points one warehouse
    gives and one receives. So nothing is paired up, and a product has one row per point. A group
    never holds more rows than there are warehouses.
    """
    pairs = stored_pairs(ledger, products, warehouses, ["reorder_level"], [])
    over = F.col("current_stock") - F.col("reorder_level")
    pairs = pairs.select("product_id", "warehouse_id", (over > 0).alias("gives"), F.abs(over).alias("units")).where("units > 0")
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "warehouse_id")
    placed = pairs.withColumn("at", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, -1)))
    side = lambda test, value: F.when(test, F.col(value))
    total = lambda test: F.coalesce(F.sum(side(test, "units")).over(Window.partitionBy("product_id")), F.lit(0))
    placed = placed.select("product_id", F.coalesce("at", F.lit(0)).alias("at"),
                           side(F.col("gives"), "warehouse_id").alias("giver"),
                           side(~F.col("gives"), "warehouse_id").alias("taker"),
                           F.least(total(F.col("gives")), total(~F.col("gives"))).alias("end"))
    points = placed.groupBy("product_id", "at", "end").agg(F.max("giver").alias("giver"), F.max("taker").alias("taker"))
    along = Window.partitionBy("product_id").orderBy("at")
    now = lambda name: F.last(name, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0))
    until = F.least(F.coalesce(F.lead("at").over(along), F.col("end")), F.col("end"))
    return (points.select("product_id", now("giver").alias("from_warehouse_id"), now("taker").alias("to_warehouse_id"),
                          (until - F.col("at")).alias("units")).where("units > 0"))


def stock_rebalancing_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return stock_rebalancing(t.movements, t.products, t.warehouses)


# Surplus and missing units as intervals of one line per product; a transfer is where two overlap.
STOCK_REBALANCING_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
pairs AS (
  SELECT product_id, warehouse_id, sum(CASE movement_type WHEN 'IN' THEN quantity WHEN 'OUT' THEN -quantity ELSE 0 END)
         - any_value(reorder_level) AS over
  FROM m JOIN products USING (product_id) JOIN warehouses USING (warehouse_id) GROUP BY ALL
), placed AS (
  SELECT product_id, warehouse_id, over > 0 AS gives,
         sum(abs(over)) OVER (PARTITION BY product_id, over > 0 ORDER BY abs(over) DESC, warehouse_id) AS stop,
         stop - abs(over) AS start
  FROM pairs WHERE over <> 0
)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       CAST(least(g.stop, t.stop) - greatest(g.start, t.start) AS BIGINT) AS units
FROM placed g JOIN placed t ON g.product_id = t.product_id AND g.gives AND NOT t.gives
                           AND g.start < t.stop AND t.start < g.stop
"""

UNITS = ["supplier_id", "product_id"]


def supplier_recall_trace(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Every warehouse that a supplier's units of a product may have reached: since when, and how many at most.

    The trace starts where units were received and follows transfers, step by step: each round
    takes only the warehouses reached for the first time, or earlier than known. It ends when a
    round finds none, after as many rounds as the longest chain of transfers has steps. Transfers
    that start, end and arrive alike travel as one row.
    """
    ensure_checkpoint_dir(ledger.sparkSession)
    direct = distinct_movements(ledger.where(mv.is_receipt() & (F.col("quantity") > 0) & F.col("supplier_id").isNotNull()),
                                [*UNITS, "warehouse_id", "quantity", "movement_date"])
    place = [*UNITS, "warehouse_id"]
    received = direct.groupBy(*place).agg(F.min("movement_date").alias("first_date"),
                                          F.sum("quantity").alias("direct_units")).checkpoint()
    moved = (transfer_pairs(transfers).where("received_quantity > 0")
             .groupBy("product_id", F.col("from_warehouse_id").alias("warehouse_id"), "to_warehouse_id", "sent_date",
                      F.greatest("sent_date", "received_date").alias("arrival"))
             .agg(F.sum("received_quantity").alias("units")).checkpoint())

    def carried(reached: DataFrame) -> DataFrame:
        return (reached.join(moved, ["product_id", "warehouse_id"]).where("first_date <= sent_date")
                .select(*UNITS, F.col("to_warehouse_id").alias("warehouse_id"), "arrival", "units"))

    known = received.select(*place, "first_date")
    fresh = known
    while not fresh.isEmpty():
        arrived = carried(fresh).groupBy(*place).agg(F.min("arrival").alias("arrival"))
        earlier = F.col("first_date").isNull() | (F.col("arrival") < F.col("first_date"))
        merged = (known.join(arrived, place, "full_outer")
                  .select(*place, F.least("first_date", "arrival").alias("first_date"),
                          F.coalesce(F.col("arrival").isNotNull() & earlier, F.lit(False)).alias("is_new")).checkpoint())
        known, fresh = merged.drop("is_new"), merged.where("is_new").drop("is_new")
    by_transfer = carried(known).groupBy(*place).agg(F.sum("units").alias("transfer_units"))
    bound = received.groupBy(*UNITS).agg(F.sum("direct_units").alias("supplied"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (known.join(received.drop("first_date"), place, "left").join(by_transfer, place, "left").join(bound, UNITS)
            .select(*place, "first_date", none("direct_units"), none("transfer_units"), "supplied")
            .withColumn("possible_units", F.least(F.col("direct_units") + F.col("transfer_units"), "supplied")).drop("supplied"))


def supplier_recall_trace_job(spark: SparkSession, root: str) -> DataFrame:
    return supplier_recall_trace(Ledger(spark, root).movements, spark.read.parquet(f"{root}/transfer_movements.parquet"))
