"""Cut documents into shards along a Hilbert curve over their metadata.

Rows close on the curve agree in most dimensions, so each shard covers a small box of
(language, source, size) and a reader can skip shards by the file statistics of any of
them. Shard sizes are exact: the global rank along the curve decides the shard, and the
counts differ by one at most. Only ids, sizes and checksums are sorted, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.curves import with_curve_key
from ledgerworks.llm.text import text_or_empty
from ledgerworks.operators.numbering import number_rows

N_SHARDS = 16
CURVE_BITS = 6


def shard_along_curve(rows: DataFrame, dimensions: list[str], tie_breakers: list[str],
                      n_shards: int = N_SHARDS, bits: int = CURVE_BITS) -> DataFrame:
    """``rows`` plus ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``tie_breakers`` order the rows of one curve cell and should end in a unique column.
    Rows equal in all of them still get one place each. Null values sort first. Input
    columns named ``shard`` or ``slot`` are replaced. With fewer rows than shards the last
    shards stay empty.
    """
    rows = rows.drop("shard", "slot")
    keyed = with_curve_key(rows, dimensions, bits, "_curve")
    ranked = number_rows(keyed, ["_curve", *tie_breakers], "_rank", start=-1)
    total = F.lit(ranked.count())
    short, longer = F.floor(total / n_shards), total % n_shards
    # The first `longer` shards hold one row more than the others.
    head = longer * (short + 1)
    rank = F.col("_rank")
    in_head = rank < head
    past = rank - head
    shard = F.when(in_head, F.floor(rank / (short + 1))).otherwise(longer + F.floor(past / F.greatest(short, F.lit(1))))
    slot = F.when(in_head, rank % (short + 1)).otherwise(past % F.greatest(short, F.lit(1)))
    return ranked.select(*rows.columns, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 16 shards of equal row counts."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = text_or_empty()
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "lang", "source")
    placed = shard_along_curve(rows, ["lang", "source", "size"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
