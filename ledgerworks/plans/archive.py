"""Move old movements out of the live ledger and carry their totals forward.

Each archiving writes a new folder: the movements it takes out, unchanged, and the live ledger
without them. One row in a log then makes the folder count. A stop before that leaves the old
live ledger current and the new archive unread, so no movement is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.session import scratch_folder
from ledgerworks.sources import tables

ARCHIVES = S.struct(number=T.LongType(), keep_from=T.DateType(), folder=T.StringType())
# A carried total may pass 32 bits.
LIVE_LEDGER = T.StructType([T.StructField(f.name, T.LongType() if f.name == "quantity" else f.dataType)
                            for f in S.STOCK_MOVEMENTS.fields]).add("archived_movements", "long")


class LedgerArchive:
    """The live ledger and the archive kept under ``path``, for the ledger ``stored``.

    The live ledger holds each movement once, with ``archived_movements`` 0, and one carried row
    for each product, warehouse and movement type with archived movements: their total quantity,
    how many they are, the smallest of their ids, and the last archived day as the date.
    Balances for that day and later are those of the whole ledger.
    """

    def __init__(self, spark: SparkSession, path: str, stored: DataFrame):
        self._spark, self._path, self._stored = spark, path.rstrip("/"), stored

    def _log(self) -> DataFrame:
        return tables.read_or_empty(self._spark, f"{self._path}/_archives", ARCHIVES)

    def live(self) -> DataFrame:
        newest = self._log().orderBy(F.desc("number")).first()
        if newest:
            return self._spark.read.schema(LIVE_LEDGER).parquet(f"{newest.folder}/live")
        return (distinct_movements(self._stored, S.STOCK_MOVEMENTS.fieldNames())
                .withColumn("quantity", F.col("quantity").cast("long"))
                .withColumn("archived_movements", F.lit(0).cast("long")))

    def archived(self) -> DataFrame:
        """Every movement taken out so far, as it was stored."""
        folders = [f"{r.folder}/archived" for r in self._log().collect()]
        reader = self._spark.read.schema(S.STOCK_MOVEMENTS)
        return reader.parquet(*folders) if folders else self._spark.createDataFrame([], S.STOCK_MOVEMENTS)

    def archive(self, keep_from: dt.date) -> DataFrame:
        """Take out the movements dated before ``keep_from`` and return the new live ledger.

        Rows carried by an earlier archiving are added to the new totals; they never enter the archive.
        """
        number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
        folder = f"{self._path}/archive-{number}-{uuid.uuid4().hex}"
        live, old = self.live(), F.col("movement_date") < F.lit(keep_from)
        (live.where(old & (F.col("archived_movements") == 0))
         .select(*[F.col(f.name).cast(f.dataType) for f in S.STOCK_MOVEMENTS.fields])
         .write.parquet(f"{folder}/archived"))
        carried = (live.where(old).groupBy("product_id", "warehouse_id", "movement_type")
                   .agg(F.min("movement_id").alias("movement_id"), F.sum("quantity").alias("quantity"),
                        F.sum(F.greatest("archived_movements", F.lit(1))).alias("archived_movements"))
                   .withColumn("movement_date", F.lit(keep_from - dt.timedelta(days=1))))
        (live.where(~old).unionByName(carried, allowMissingColumns=True).select(*LIVE_LEDGER.fieldNames())
         .write.parquet(f"{folder}/live"))
        entry = self._spark.createDataFrame([(number, keep_from, folder)], ARCHIVES)
        entry.coalesce(1).write.mode("append").parquet(f"{self._path}/_archives")
        return self.live()


def ledger_archive_job(spark: SparkSession, root: str, keep_from: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """The live ledger after archiving the stored one into a new folder; the stored ledger stays as it is."""
    return LedgerArchive(spark, scratch_folder(spark, "archive"), tables.movements(spark, root)).archive(keep_from)


# The live ledger once everything before 2026 is archived.
LEDGER_ARCHIVE_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT movement_id, product_id, warehouse_id, movement_type, CAST(quantity AS BIGINT) AS quantity, movement_date,
       reference_note, unit_cost_at_movement, supplier_id, CAST(0 AS BIGINT) AS archived_movements
FROM m WHERE movement_date >= DATE '2026-01-01'
UNION ALL
SELECT min(movement_id), product_id, warehouse_id, movement_type, CAST(sum(quantity) AS BIGINT), DATE '2025-12-31',
       NULL, NULL, NULL, count(*)
FROM m WHERE movement_date < DATE '2026-01-01' GROUP BY product_id, warehouse_id, movement_type
"""
