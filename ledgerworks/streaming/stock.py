"""Stock totals kept current while movements stream into the ledger.

The ledger is read as a file stream (new Parquet files appended to its folder).
Copies of a movement (same ``movement_id``) are dropped by the streaming
deduplication state, then a streaming aggregate keeps one running total per
key; both live in the query's checkpoint, so a stopped query resumes without
counting anything twice. No watermark is used: late movements count in full.

Each micro-batch hands the complete totals to ``foreachBatch``, which joins the
fixed dimension tables and publishes the result as a new folder,
``<output>/data/batch_id=<n>/attempt=<unique>``, then appends one row
(batch_id, folder) to the commit log ``<output>/commits``. The current result
is the folder of the newest logged micro-batch. Nothing is overwritten or
deleted: a micro-batch replayed after a failure writes a fresh attempt of the
same result, and an attempt that stopped before its log row is never read.
Older folders stay for the caller to expire.

Scale note: the deduplication state holds every movement id seen. Sessions
built with ``session.build_session`` use the RocksDB state store with
changelog checkpointing, so that state lives on local disk rather than the
executor heap and each micro-batch checkpoints only its changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerworks import schema as S
from ledgerworks.functions import movement as mv
from ledgerworks.sources import tables


def ledger_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger folder as a stream of appended Parquet files, with the declared schema."""
    reader = spark.readStream.schema(S.STOCK_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("folder", T.StringType())])


def _publish(result: DataFrame, output_path: str, batch_id: int) -> None:
    base = output_path.rstrip("/")
    folder = f"{base}/data/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
    result.write.mode("errorifexists").parquet(folder)
    entry = result.sparkSession.createDataFrame([(batch_id, folder)], COMMITS)
    entry.coalesce(1).write.mode("append").parquet(f"{base}/commits")


def _start(totals: DataFrame, publish, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_stock_summary(movements: DataFrame, products: DataFrame, warehouses: DataFrame,
                        output_path: str, checkpoint: str, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    """Keep the stock summary (stored pairs with a movement) current at ``output_path``."""
    totals = (movements.select("movement_id", "product_id", "warehouse_id", "movement_type", "quantity")
              .dropDuplicates(["movement_id"])
              .groupBy("product_id", "warehouse_id")
              .agg(F.sum(mv.balance_delta()).alias("current_stock")))
    p = products.select("product_id", "product_code", "product_name")
    w = warehouses.select("warehouse_id", "warehouse_name")

    def publish(batch: DataFrame, batch_id: int) -> None:
        summary = (batch.join(p, "product_id", "inner").join(w, "warehouse_id", "inner")
                   .select("product_code", "product_name", "warehouse_name", "current_stock"))
        _publish(summary, output_path, batch_id)

    return _start(totals, publish, checkpoint, available_now, name)


def start_low_stock(movements: DataFrame, products: DataFrame, output_path: str,
                    checkpoint: str, available_now: bool = False,
                    name: str | None = None) -> StreamingQuery:
    """Keep the low-stock list current at ``output_path``.

    Every stored product is considered: one without movements has total 0.
    """
    totals = (movements.select("movement_id", "product_id", "movement_type", "quantity")
              .dropDuplicates(["movement_id"])
              .groupBy("product_id")
              .agg(F.sum(mv.total_delta()).alias("total_stock")))
    p = products.select("product_id", "product_code", "product_name", "reorder_level")

    def publish(batch: DataFrame, batch_id: int) -> None:
        listed = (p.join(batch, "product_id", "left")
                  .withColumn("total_stock", F.coalesce(F.col("total_stock"), F.lit(0).cast("long")))
                  .where(F.col("total_stock") < F.col("reorder_level"))
                  .select("product_code", "product_name", "reorder_level", "total_stock"))
        _publish(listed, output_path, batch_id)

    return _start(totals, publish, checkpoint, available_now, name)


def read_published(spark: SparkSession, output_path: str, schema) -> DataFrame:
    """The current result: the folder of the newest logged micro-batch."""
    log = tables.read_or_empty(spark, f"{output_path.rstrip('/')}/commits", COMMITS)
    # One row per published micro-batch: a small log, not data.
    newest = log.orderBy(F.col("batch_id").desc(), F.col("folder")).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest["folder"])
