"""Watch transfers as they are booked and report goods that do not arrive in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerworks import schema as S
from ledgerworks.functions import movement as mv
from ledgerworks.sources import tables

OVERDUE = S.struct(movement_id=T.LongType(), transfer_id=T.LongType(), product_id=T.LongType(), warehouse_id=T.LongType(),
                   quantity=T.IntegerType(), sent_date=T.DateType(), due_date=T.DateType())


def overdue_transfers(transfers: DataFrame, days: int = 14) -> DataFrame:
    """Issues of the stream ``transfers`` without a receipt of the same transfer and product in time.

    An outer join of two streams: an issue waits in the state until the stream has passed its due
    day, and comes out unmatched if no receipt was booked by then. Movements must come in order of
    date. Receipts stay in the state, because goods may be booked in long before they are booked out.
    """
    # Half a day is less than the step between dates, so the watermark passes a due day only when a
    # later day is seen.
    booked = transfers.withColumn("booked", F.col("movement_date").cast("timestamp")).withWatermark("booked", "12 hours")
    # Naming the time in the filter keeps Spark from filtering first: all rows move the watermark.
    known = F.col("booked").isNotNull() & F.col("transfer_id").isNotNull()
    issues = booked.where(F.when(known, mv.is_issue())).select(
        "movement_id", "transfer_id", "product_id", "warehouse_id", "quantity", F.col("movement_date").alias("sent_date"),
        F.date_add("movement_date", days).alias("due_date"), F.col("booked").alias("sent"))
    receipts = booked.where(F.when(known, mv.is_receipt())).select(
        F.col("transfer_id").alias("transfer"), F.col("product_id").alias("product"), F.col("booked").alias("received"))
    in_time = F.col("received") <= F.col("sent") + F.expr(f"INTERVAL {int(days)} DAYS")
    same = (F.col("transfer") == F.col("transfer_id")) & (F.col("product") == F.col("product_id"))
    return issues.join(receipts, same & in_time, "left_outer").where("transfer IS NULL").select(*OVERDUE.fieldNames())


def start_overdue_transfers(transfers: DataFrame, output_path: str, checkpoint: str, days: int = 14,
                            available_now: bool = False) -> StreamingQuery:
    """Append overdue issues to ``output_path`` as they become known, each once, also across a restart."""
    writer = (overdue_transfers(transfers, days).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start(output_path)


def read_overdue(spark: SparkSession, output_path: str) -> DataFrame:
    """All overdue issues reported so far; an issue stored twice counts once."""
    return tables.read_or_empty(spark, output_path, OVERDUE).distinct()
