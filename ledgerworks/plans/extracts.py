"""Find what changed between two extracts of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Movement ids that share a checksum. Most changes concern recent movements, so most ranges stay equal.
RANGE = 4_096


def ledger_extract_changes(earlier: DataFrame, later: DataFrame, id_column: str = "movement_id",
                           width: int = RANGE) -> DataFrame:
    """Inserted, updated and deleted rows that turn ``earlier`` into ``later``.

    Both have the same columns and one row per id. Each range of ids is summed up by its row count
    and two checksums, which is all that is exchanged for equal ranges. Only rows of ranges that
    differ are compared, null being equal to null. The numbers of those ranges, one for thousands
    of rows, go to every task, so that rows are shuffled by id alone, or not at all if they are
    dealt by id already. A deleted row has its old values,
    any other its new ones.
    """
    columns = later.columns
    block = F.floor(F.col(id_column) / width).alias("block")

    def sums(rows: DataFrame, name: str) -> DataFrame:
        # A null must not hash like the value beside it, so each column is hashed with its place.
        values = [F.struct(F.lit(i), F.col(c).isNull(), F.col(c)) for i, c in enumerate(columns)]
        total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)"))
        return rows.groupBy(block).agg(F.struct(F.count("*"), total(1), total(2)).alias(name))

    differing = (sums(earlier, "old").join(sums(later, "new"), "block", "full_outer")
                 .where(~F.col("old").eqNullSafe(F.col("new"))).select("block"))
    pick = lambda rows, name: (rows.withColumn("block", block).join(F.broadcast(differing), "block", "left_semi")
                               .select(id_column, F.struct(*columns).alias(name)))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    row = F.coalesce("new", "old")
    return (pick(earlier, "old").join(pick(later, "new"), id_column, "full_outer").withColumn("change", change)
            .where("change IS NOT NULL")
            .select(id_column, "change", *[row[c].alias(c) for c in columns if c != id_column]))
