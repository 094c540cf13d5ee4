"""Replenishment planning views: ABC classes by issued value, days of cover, stock turnover.

ABC classification ranks products by the list-price value of their issues and
cuts the ranking where the running share of value passes 80% and 95%. The
running share needs a global order, which is never a single-task window here:
products get dense ranks from a range-partitioned numbering, and the running
sum is a chunked scan over those ranks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.balances import products_with_totals
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.operators.numbering import number_rows
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.plans.common import Ledger
from ledgerworks.plans.forecast import issue_rates

# Running-share cut-offs of the A and B classes, in percent of total issued value.
A_PERCENT = 80
B_PERCENT = 95
COVER_WINDOW_DAYS = 90


def issued_value(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """``product_id, product_code, issued_value``: exact issues at list price, per stored product."""
    d = distinct_movements(ledger, ["product_id", "movement_type", "quantity"])
    units = d.where(mv.is_issue()).groupBy("product_id").agg(F.sum(mv.qty64()).alias("_units"))
    p = products.select("product_id", "product_code", "unit_price")
    value = (F.coalesce(F.col("_units"), F.lit(0)).cast("decimal(20,0)") * F.col("unit_price"))
    return p.join(units, "product_id", "left").select(
        "product_id", "product_code", value.cast("decimal(38,2)").alias("issued_value"))


def abc_classification(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored product with its issued value, running share and class A, B or C.

    Products with positive issued value are ranked by value (highest first,
    then product_id). A product is A while the value ranked before it is under
    80% of the total, B under 95%, else C. Products without positive value are C
    and have no running share.
    """
    values = issued_value(ledger, products)
    positive = values.where(F.col("issued_value") > 0)
    total = positive.agg(F.sum("issued_value")).first()[0]
    ranked = number_rows(positive, [F.col("issued_value").desc(), F.col("product_id")], "_rank")
    scanned = ordered_scan(ranked.withColumn("_all", F.lit(0)), [], "_all", "_rank",
                           {"_through": ("sum", "issued_value", True)}, dedupe=False)
    before = F.col("_through") - F.col("issued_value")
    cls = (F.when(before * 100 < F.lit(total) * A_PERCENT, "A")
           .when(before * 100 < F.lit(total) * B_PERCENT, "B").otherwise("C"))
    shares = scanned.select(
        "product_id",
        (F.col("_through").cast("double") / F.lit(float(total or 1))).alias("cumulative_share"),
        cls.alias("abc_class"))
    return (values.join(shares, "product_id", "left")
            .select("product_id", "product_code", "issued_value", "cumulative_share",
                    F.coalesce(F.col("abc_class"), F.lit("C")).alias("abc_class")))


def days_of_cover(ledger: DataFrame, products: DataFrame, as_of="2026-12-31",
                  window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Every stored product: total stock, mean daily issued units over the window
    ending on ``as_of``, and how many days the stock lasts at that rate (null
    when nothing was issued)."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    first = end - dt.timedelta(days=window_days - 1)
    recent = ledger.where((F.col("movement_date") >= F.lit(first)) & (F.col("movement_date") <= F.lit(end)))
    d = distinct_movements(recent, ["product_id", "movement_type", "quantity"])
    demand = (d.where(mv.is_issue()).groupBy("product_id")
              .agg((F.sum(mv.qty64()) / F.lit(window_days)).alias("avg_daily_issued")))
    stock = products_with_totals(ledger, products).select("product_id", "product_code", "total_stock")
    rate = F.coalesce(F.col("avg_daily_issued"), F.lit(0.0))
    return (stock.join(demand, "product_id", "left")
            .select("product_id", "product_code", "total_stock", rate.alias("avg_daily_issued"),
                    F.when(rate > 0, F.col("total_stock") / rate).alias("days_of_cover")))


def reorder_proposal(ledger: DataFrame, products: DataFrame, as_of="2026-12-31",
                     horizon_days: int = 28) -> DataFrame:
    """Per stored product, the units to order so that its stock covers the issues expected
    in the next ``horizon_days`` and still stands at the reorder level."""
    rates = issue_rates(ledger, as_of).select("product_id", (F.col("daily_rate") * horizon_days).alias("expected"))
    needed = F.col("reorder_level") + F.ceil("expected_issues") - F.col("total_stock")
    return (products_with_totals(ledger, products).join(rates, "product_id", "left")
            .withColumn("expected_issues", F.coalesce("expected", F.lit(0.0)))
            .select("product_id", "product_code", "total_stock", "reorder_level", "expected_issues",
                    F.greatest(needed, F.lit(0)).cast("long").alias("proposed_units")))


def reorder_proposal_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return reorder_proposal(t.movements, t.products)


def stock_turnover(ledger: DataFrame, products: DataFrame, start="2026-01-01",
                   end="2026-12-31") -> DataFrame:
    """Every stored product: units issued in [start, end], average stock over those
    days, and their ratio (null when the average is not positive).

    The average is time-weighted without a calendar: stock at the end of day d
    is the opening stock plus the changes dated up to d, so its mean over the N
    days is the opening stock plus each in-period change weighted by the share
    of days it is in effect, (end - date + 1) / N. That is one grouped sum over
    the ledger, partially aggregated before the shuffle. Stock counts receipts
    minus issues over all warehouses; other types change nothing.
    """
    first = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    last = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    days = (last - first).days + 1
    d = distinct_movements(ledger.where(F.col("movement_date") <= F.lit(last)),
                           ["product_id", "movement_type", "quantity", "movement_date"])
    in_period = F.col("movement_date") >= F.lit(first)
    # Unit-days each change is in effect: exact integers, summed as decimals so the
    # result does not depend on the order of summation and cannot overflow.
    days_in_effect = F.when(in_period, F.datediff(F.lit(last), F.col("movement_date")) + 1) \
        .otherwise(F.lit(days))
    unit_days = mv.balance_delta().cast("decimal(38,0)") * days_in_effect.cast("decimal(38,0)")
    totals = d.groupBy("product_id").agg(
        F.sum(F.when(in_period & mv.is_issue(), mv.qty64()).otherwise(F.lit(0))).alias("issued_units"),
        F.sum(unit_days).alias("unit_days"))
    out = products.select("product_id", "product_code").join(totals, "product_id", "left")
    issued = F.coalesce(F.col("issued_units"), F.lit(0)).cast("long")
    exact = F.coalesce(F.col("unit_days"), F.lit(0).cast("decimal(38,0)"))
    avg = exact.cast("double") / F.lit(float(days))
    return out.select("product_id", "product_code", issued.alias("issued_units"), avg.alias("avg_on_hand"),
                      F.when(exact > 0, issued / avg).alias("turnover"))


def abc_classification_job(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return abc_classification(t.movements, t.products)


def days_of_cover_job(spark: SparkSession, root: str, as_of="2026-12-31") -> DataFrame:
    t = Ledger(spark, root)
    return days_of_cover(t.movements, t.products, as_of)


def stock_turnover_job(spark: SparkSession, root: str, start="2026-01-01",
                       end="2026-12-31") -> DataFrame:
    t = Ledger(spark, root)
    return stock_turnover(t.movements, t.products, start, end)


# Issued units, time-weighted average stock and turnover for 2026 (365 days).
STOCK_TURNOVER_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE movement_date <= DATE '2026-12-31'),
t AS (SELECT product_id,
             SUM(CASE WHEN movement_date >= DATE '2026-01-01' AND movement_type = 'OUT'
                      THEN CAST(quantity AS BIGINT) ELSE 0 END) AS issued_units,
             SUM(CAST(CASE WHEN movement_type = 'IN' THEN quantity WHEN movement_type = 'OUT' THEN -quantity
                           ELSE 0 END AS DECIMAL(38,0))
                 * CASE WHEN movement_date >= DATE '2026-01-01'
                        THEN DATE '2026-12-31' - movement_date + 1 ELSE 365 END) AS unit_days
      FROM m GROUP BY product_id)
SELECT p.product_id, p.product_code, CAST(COALESCE(t.issued_units, 0) AS BIGINT) AS issued_units,
       CAST(COALESCE(t.unit_days, 0) AS DOUBLE) / 365.0 AS avg_on_hand,
       CASE WHEN COALESCE(t.unit_days, 0) > 0
            THEN COALESCE(t.issued_units, 0) / (CAST(t.unit_days AS DOUBLE) / 365.0) END AS turnover
FROM products p LEFT JOIN t ON t.product_id = p.product_id
"""


# Issued value per stored product, ranked, with running share and class.
ABC_CLASSIFICATION_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
u AS (SELECT product_id, SUM(CAST(quantity AS BIGINT)) AS units FROM m WHERE movement_type = 'OUT'
      GROUP BY product_id),
v AS (SELECT p.product_id, p.product_code,
             CAST(CAST(COALESCE(u.units, 0) AS DECIMAL(20,0)) * p.unit_price AS DECIMAL(38,2)) AS issued_value
      FROM products p LEFT JOIN u ON u.product_id = p.product_id),
r AS (SELECT product_id, issued_value,
             SUM(issued_value) OVER (ORDER BY issued_value DESC, product_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS through
      FROM v WHERE issued_value > 0),
t AS (SELECT SUM(issued_value) AS total FROM v WHERE issued_value > 0)
SELECT v.product_id, v.product_code, v.issued_value,
       CAST(r.through AS DOUBLE) / CAST(t.total AS DOUBLE) AS cumulative_share,
       CASE WHEN r.through IS NULL THEN 'C'
            WHEN (r.through - r.issued_value) * 100 < t.total * 80 THEN 'A'
            WHEN (r.through - r.issued_value) * 100 < t.total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM v LEFT JOIN r ON r.product_id = v.product_id CROSS JOIN t
"""

# Stock, recent daily issue rate and days of cover per stored product.
DAYS_OF_COVER_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
s AS (SELECT product_id,
             SUM(CASE WHEN movement_type = 'IN' THEN CAST(quantity AS BIGINT) ELSE -CAST(quantity AS BIGINT) END) AS s
      FROM m GROUP BY product_id),
d AS (SELECT product_id, SUM(CAST(quantity AS BIGINT)) / 90.0 AS rate FROM m
      WHERE movement_type = 'OUT' AND movement_date BETWEEN DATE '2026-10-03' AND DATE '2026-12-31'
      GROUP BY product_id)
SELECT p.product_id, p.product_code, CAST(COALESCE(s.s, 0) AS BIGINT) AS total_stock,
       CAST(COALESCE(d.rate, 0) AS DOUBLE) AS avg_daily_issued,
       CASE WHEN COALESCE(d.rate, 0) > 0 THEN COALESCE(s.s, 0) / CAST(d.rate AS DOUBLE) END AS days_of_cover
FROM products p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN d ON d.product_id = p.product_id
"""
