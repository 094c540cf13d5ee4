"""Load raw movement lines continuously as their files arrive.

Each micro-batch of raw lines goes through the batch loader
(``plans.loading.load_movement_batch``): the same checks, the same numbering
after the largest stored or registered id, the same register of processed
lines. Lines already registered are skipped, so a copy arriving in a later
micro-batch counts once and a replayed micro-batch appends nothing twice. The
stream's checkpoint records which files were read; the register records which
lines were loaded.

Numbering follows the batch load when files arrive in arrival order, i.e.
every file's lines arrived no earlier than those of the files before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerworks import schema as S
from ledgerworks.plans import loading


def incoming_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw movement files appended to ``folder``, oldest first, as a stream."""
    reader = spark.readStream.schema(S.INCOMING_MOVEMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_movement_loader(spark: SparkSession, root: str, lines: DataFrame, checkpoint: str,
                          available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Load every micro-batch of ``lines`` into the ledger under ``root``."""
    def load(batch: DataFrame, _batch_id: int) -> None:
        # The micro-batch is read by several small jobs (range, register lookups,
        # checks); keep it for their duration. It is bounded by the trigger size.
        batch.persist()
        try:
            loading.load_movement_batch(spark, root, batch)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row the loader has registered for the ledger under ``root``."""
    register = loading.LoadRegister(spark, root, "stock_movements")
    return register.accepted().select(*S.STOCK_MOVEMENTS.fieldNames())
