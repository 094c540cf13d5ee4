"""Stock moved between warehouses: what is on its way, and which receipt came from which issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements

LINE = ["transfer_id", "product_id"]


def stock_in_transit(transfers: DataFrame, as_of="2026-12-31") -> DataFrame:
    """Per transfer and product with more units sent than received up to ``as_of``: the difference."""
    known = transfers.where(F.col("transfer_id").isNotNull()
                            & (F.col("movement_date") <= F.lit(str(as_of)).cast("date")))
    moved = distinct_movements(known, [*LINE, "movement_type", "quantity", "movement_date"])
    units = lambda test: F.coalesce(F.sum(F.when(test, mv.qty64())), F.lit(0))
    return (moved.groupBy(*LINE)
            .agg(units(mv.is_issue()).alias("sent_units"), units(mv.is_receipt()).alias("received_units"),
                 F.min(F.when(mv.is_issue(), F.col("movement_date"))).alias("first_sent_date"))
            .where("sent_units > received_units")
            .select(*LINE, "sent_units", "received_units",
                    (F.col("sent_units") - F.col("received_units")).alias("in_transit_units"), "first_sent_date"))


def stock_in_transit_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_in_transit(spark.read.parquet(f"{root}/transfer_movements.parquet"))


def transfer_pairs(transfers: DataFrame) -> DataFrame:
    """Each receipt with the issue of its transfer and product that is nearest in days, then in
    quantity, then by id. Receipts without such an issue are left out."""
    moved = distinct_movements(transfers.where(F.col("transfer_id").isNotNull()))

    def side(test, place: str, prefix: str) -> DataFrame:
        return moved.where(test).select(
            *LINE, F.col("movement_id").alias(f"{prefix}_movement_id"), F.col("warehouse_id").alias(place),
            F.col("movement_date").alias(f"{prefix}_date"), F.col("quantity").alias(f"{prefix}_quantity"))

    received = side(mv.is_receipt(), "to_warehouse_id", "received")
    sent = side(mv.is_issue(), "from_warehouse_id", "sent")
    distance = F.struct(F.abs(F.datediff("received_date", "sent_date")),
                        F.abs(F.col("received_quantity").cast("long") - F.col("sent_quantity")), "sent_movement_id")
    issue = ["sent_movement_id", "from_warehouse_id", "sent_date", "sent_quantity"]
    receipt = ["received_movement_id", *LINE, "to_warehouse_id", "received_date", "received_quantity"]
    return (received.join(sent, LINE).groupBy(*receipt).agg(F.min_by(F.struct(*issue), distance).alias("issue"))
            .select("received_movement_id", "issue.sent_movement_id", *LINE, "issue.from_warehouse_id", "to_warehouse_id",
                    "issue.sent_date", "received_date", "issue.sent_quantity", "received_quantity"))


def transfer_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return transfer_pairs(spark.read.parquet(f"{root}/transfer_movements.parquet"))
