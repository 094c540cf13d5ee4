"""Balances through time: running balances, overdrafts, stockouts, late entries.

Every job here needs the ledger in (movement_date, movement_id) order within
a product and warehouse pair, or in id order over the whole ledger. They use
``operators.scans.ordered_scan``, which computes running aggregates without
sending a hot pair, or the whole ledger, to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.plans.common import Ledger

PAIR = ["product_id", "warehouse_id"]


def running_balances(ledger: DataFrame) -> DataFrame:
    """Distinct movements with ``signed_quantity``, ``balance_after`` and ``position``.

    ``signed_quantity`` is the quantity of an exact receipt, minus that of an
    exact issue, 0 for other types; ``position`` numbers a pair's movements
    from 1 in (movement_date, movement_id) order.
    """
    rows = ledger.select("movement_id", *PAIR, "movement_date",
                         mv.balance_delta().alias("signed_quantity"),
                         F.lit(1).cast("long").alias("one"))
    scanned = ordered_scan(rows, PAIR, "movement_date", "movement_id",
                           {"balance_after": ("sum", "signed_quantity", True),
                            "position": ("sum", "one", True)}, size=ledger.count())
    return scanned.drop("one")


def running_balance_history(ledger: DataFrame) -> DataFrame:
    """For every distinct movement, its pair's balance right after it."""
    return running_balances(ledger).select("movement_id", *PAIR, "movement_date",
                                           "signed_quantity", "balance_after")


def running_balance_history_job(spark: SparkSession, root: str) -> DataFrame:
    return running_balance_history(Ledger(spark, root).movements)


RUNNING_BALANCE_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
s AS (SELECT movement_id, product_id, warehouse_id, movement_date,
             CAST(CASE WHEN movement_type = 'IN' THEN quantity
                       WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END AS BIGINT) AS signed_quantity
      FROM m)
SELECT movement_id, product_id, warehouse_id, movement_date, signed_quantity,
       CAST(SUM(signed_quantity) OVER (PARTITION BY product_id, warehouse_id
            ORDER BY movement_date, movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS balance_after
FROM s
"""


def overdrawn_pairs(ledger: DataFrame) -> DataFrame:
    """Pairs whose balance fell below zero after some movement: when first, how far, now."""
    b = running_balances(ledger)
    negative = F.col("balance_after") < 0
    return (b.groupBy(*PAIR)
            .agg(F.min(F.when(negative, F.col("movement_date"))).alias("first_negative_date"),
                 F.min("balance_after").alias("min_balance"),
                 F.sum("signed_quantity").alias("current_stock"))
            .where(F.col("min_balance") < 0))


def overdrawn_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return overdrawn_pairs(Ledger(spark, root).movements)


OVERDRAWN_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
s AS (SELECT product_id, warehouse_id, movement_date,
             CAST(CASE WHEN movement_type = 'IN' THEN quantity
                       WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END AS BIGINT) AS q,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity
                      WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END)
               OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_date, movement_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
      FROM m)
SELECT product_id, warehouse_id, MIN(movement_date) FILTER (WHERE bal < 0) AS first_negative_date,
       CAST(MIN(bal) AS BIGINT) AS min_balance, CAST(SUM(q) AS BIGINT) AS current_stock
FROM s GROUP BY 1, 2 HAVING MIN(bal) < 0
"""


def stockout_intervals(ledger: DataFrame) -> DataFrame:
    """Periods during which a pair had no stock.

    A stockout starts at a movement leaving the balance at 0 or less when it
    was above 0 before (a pair's first movement counts as coming from stock),
    and ends at the next movement leaving it above 0. Starts and ends
    alternate, so numbering the events of each pair with a second ordered
    scan pairs every start with its end through an equi-join on
    (pair, event number): no window over a whole pair, no pairwise blow-up.
    """
    b = running_balances(ledger)
    before = F.col("balance_after") - F.col("signed_quantity")
    first = F.col("position") == 1
    out_now = F.col("balance_after") <= 0
    is_start = out_now & (first | (before > 0))
    is_end = (~out_now) & (~first) & (before <= 0)
    events = (b.where(is_start | is_end)
              .select("movement_id", *PAIR, "movement_date",
                      is_start.alias("is_start"), F.lit(1).cast("long").alias("one")))
    numbered = ordered_scan(events, PAIR, "movement_date", "movement_id",
                            {"event_no": ("sum", "one", True)}, dedupe=False, size=ledger.count())
    starts = numbered.where("is_start").select(
        *PAIR, F.col("movement_id").alias("start_movement_id"),
        F.col("movement_date").alias("start_date"), "event_no")
    ends = numbered.where(~F.col("is_start")).select(
        *PAIR, (F.col("event_no") - 1).alias("event_no"), F.col("movement_date").alias("end_date"))
    return (starts.join(ends, PAIR + ["event_no"], "left")
            .select(*PAIR, "start_movement_id", "start_date", "end_date"))


def stockout_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return stockout_intervals(Ledger(spark, root).movements)


STOCKOUT_INTERVALS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
s AS (SELECT movement_id, product_id, warehouse_id, movement_date,
             SUM(CASE WHEN movement_type = 'IN' THEN quantity
                      WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END)
               OVER (PARTITION BY product_id, warehouse_id ORDER BY movement_date, movement_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal,
             ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id
                                ORDER BY movement_date, movement_id) AS pos
      FROM m),
p AS (SELECT *, LAG(bal) OVER (PARTITION BY product_id, warehouse_id
                               ORDER BY movement_date, movement_id) AS prev FROM s),
e AS (SELECT *, bal <= 0 AND (pos = 1 OR prev > 0) AS is_start,
             bal > 0 AND pos > 1 AND prev <= 0 AS is_end FROM p),
ev AS (SELECT *, LEAD(movement_date) OVER (PARTITION BY product_id, warehouse_id
                                          ORDER BY movement_date, movement_id) AS next_date
       FROM e WHERE is_start OR is_end)
SELECT product_id, warehouse_id, movement_id AS start_movement_id, movement_date AS start_date,
       next_date AS end_date
FROM ev WHERE is_start
"""


def backdated_entries(ledger: DataFrame, days: int = 30, as_of="2026-12-31") -> DataFrame:
    """Movements dated more than ``days`` before the latest date appended earlier.

    ``prior_max_date`` is the running maximum of movement_date over all
    movements with a smaller id and a date up to ``as_of``: a post-dated entry
    makes no later one backdated. It is computed by a chunked scan over the whole
    ledger in id order (no single-task window).
    """
    entered = F.when(F.col("movement_date") <= F.lit(str(as_of)).cast("date"), F.col("movement_date"))
    rows = ledger.select("movement_id", "movement_date", entered.alias("entered"))
    scanned = ordered_scan(rows, [], "movement_id", "movement_id",
                           {"prior_max_date": ("max", "entered", False)}, size=ledger.count())
    gap = F.datediff("prior_max_date", "movement_date")
    return (scanned.where(gap > days)
            .select("movement_id", "movement_date", "prior_max_date", gap.alias("gap_days")))


def backdated_entries_job(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return backdated_entries(Ledger(spark, root).movements, days)


BACKDATED_ENTRIES_SQL = """
WITH m AS (SELECT DISTINCT movement_id, movement_date FROM stock_movements),
s AS (SELECT movement_id, movement_date,
             MAX(CASE WHEN movement_date <= DATE '2026-12-31' THEN movement_date END) OVER (ORDER BY movement_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
      FROM m)
SELECT movement_id, movement_date, prior_max_date,
       CAST(prior_max_date - movement_date AS INTEGER) AS gap_days
FROM s WHERE prior_max_date - movement_date > 30
"""
