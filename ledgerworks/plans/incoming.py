"""Reports on raw incoming movement batches, before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import parse as P
from ledgerworks.operators.dedup import distinct_lines
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.sources import tables

SECONDS_PER_DAY = 86_400


def utc_date(column: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / SECONDS_PER_DAY).cast("int"))


def incoming_batch_manifest(incoming: DataFrame) -> DataFrame:
    """Per raw batch: arrival, distinct lines, rows delivered, repeated lines, late flag.

    Lines are counted per (batch_id, line_no) first, so a partial aggregate per
    line collapses copies before the batch totals. A batch is late when some
    batch with a smaller id arrived after it: a running maximum of arrival in
    batch order, computed in chunks of batch ids so no task holds all batches.
    """
    per_line = (incoming.groupBy("batch_id", "line_no")
                .agg(F.count(F.lit(1)).alias("_copies"), F.min("received_at").alias("_at")))
    batches = per_line.groupBy("batch_id").agg(
        F.min("_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("_copies").alias("rows_delivered"),
        F.count(F.when(F.col("_copies") > 1, True)).alias("repeated_lines"))
    scanned = ordered_scan(batches.withColumn("_all", F.lit(0)), [], "_all", "batch_id",
                           {"_earlier_max": ("max", "received_at", False)}, dedupe=False)
    late = F.coalesce(F.col("_earlier_max") > F.col("received_at"), F.lit(False))
    return scanned.select("batch_id", "received_at", "lines", "rows_delivered",
                          "repeated_lines", late.alias("late"))


def late_arrival_report(incoming: DataFrame, max_days: int = 7) -> DataFrame:
    """Distinct raw lines whose arrival day (UTC) is more than ``max_days`` after
    their strictly parsed movement date."""
    lines = distinct_lines(incoming.select("batch_id", "line_no", "received_at", "movement_date"))
    dated = lines.select("batch_id", "line_no", "received_at",
                         P.strict_date("movement_date").alias("movement_date"))
    lateness = F.datediff(utc_date("received_at"), F.col("movement_date"))
    return (dated.where(F.col("movement_date").isNotNull())
            .select("batch_id", "line_no", "received_at", "movement_date",
                    lateness.alias("lateness_days"))
            .where(F.col("lateness_days") > F.lit(max_days)))


def incoming_batch_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return incoming_batch_manifest(tables.read_table(spark, root, "incoming_movements"))


def late_arrival_report_job(spark: SparkSession, root: str, max_days: int = 7) -> DataFrame:
    return late_arrival_report(tables.read_table(spark, root, "incoming_movements"), max_days)


# Per batch: arrival, distinct lines, rows, repeated lines, and whether an
# earlier-numbered batch arrived later.
INCOMING_BATCH_MANIFEST_SQL = """
WITH per_line AS (
  SELECT batch_id, line_no, count(*) AS copies, min(received_at) AS arrived
  FROM incoming_movements GROUP BY batch_id, line_no
), batches AS (
  SELECT batch_id, min(arrived) AS received_at, count(*) AS lines, sum(copies)::BIGINT AS rows_delivered,
         count(*) FILTER (WHERE copies > 1) AS repeated_lines
  FROM per_line GROUP BY batch_id
)
SELECT batch_id, received_at, lines, rows_delivered, repeated_lines,
  coalesce(max(received_at) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           > received_at, false) AS late
FROM batches
"""

# Distinct lines with a strict date whose UTC arrival day is over seven days later.
LATE_ARRIVAL_REPORT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, received_at, movement_date
  FROM incoming_movements
), dated AS (
  SELECT batch_id, line_no, received_at,
    CASE WHEN regexp_full_match(movement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(movement_date AS DATE) END AS movement_date
  FROM lines
)
SELECT batch_id, line_no, received_at, movement_date,
  CAST(CAST(timezone('UTC', received_at) AS DATE) - movement_date AS INTEGER) AS lateness_days
FROM dated
WHERE movement_date IS NOT NULL
  AND CAST(timezone('UTC', received_at) AS DATE) - movement_date > 7
"""
