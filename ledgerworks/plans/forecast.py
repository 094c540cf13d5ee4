"""Forecast daily issued units per product for the weeks after a reporting day.

Issues are intermittent: most products see an issue only every few weeks, so a
day-by-day or weekday pattern is mostly noise. The forecast is how often the product
is issued per day, times its typical issue. Every issue up to ``as_of`` counts; its
weight halves with every ``half_life`` days of age. The typical issue is the mean of the
quartiles, which a mistyped quantity near 2^31 hardly moves. Later movements are not history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger

HALF_LIFE_DAYS = 180
HORIZON_DAYS = 28


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def issues_until(ledger: DataFrame, last: dt.date) -> DataFrame:
    """Distinct exact issues dated up to ``last``."""
    past = ledger.where(mv.is_issue() & (F.col("movement_date") <= F.lit(last)))
    return distinct_movements(past, ["product_id", "quantity", "movement_date"])


def daily_issues(ledger: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``product_id, movement_date, units``: exact issues per product and day in [first, last]."""
    return (issues_until(ledger, last).where(F.col("movement_date") >= F.lit(first)).groupBy("product_id", "movement_date")
            .agg(F.sum(mv.qty64()).alias("units")))


def issue_rates(ledger: DataFrame, as_of, half_life: int = HALF_LIFE_DAYS) -> DataFrame:
    """``product_id, history_units, daily_rate`` from all issues up to ``as_of``.

    One grouped aggregate over the ledger; the exact quartiles keep a count per distinct
    quantity of a product, so a hot product shrinks in every task.
    """
    decay = 2.0 ** (-1.0 / half_life)
    issues = issues_until(ledger, _day(as_of))
    age = F.datediff(F.lit(_day(as_of)), F.col("movement_date"))
    often = F.sum(F.pow(F.lit(decay), age)) * (1 - decay)
    quartiles = F.percentile("quantity", [0.25, 0.5, 0.75])
    typical = F.greatest((quartiles[0] + quartiles[1] + quartiles[2]) / 3, F.lit(0.0))
    return issues.groupBy("product_id").agg(F.sum(mv.qty64()).alias("history_units"),
                                            (often * typical).alias("daily_rate"))


def issue_demand_forecast(ledger: DataFrame, products: DataFrame, as_of="2026-12-31",
                          horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per stored product and future day; 0 units for a product never issued."""
    end = _day(as_of)
    future = F.explode(F.sequence(F.lit(end + dt.timedelta(days=1)),
                                  F.lit(end + dt.timedelta(days=horizon_days))))
    return (products.select("product_id", "product_code").join(issue_rates(ledger, end), "product_id", "left")
            .select("product_id", "product_code", future.alias("forecast_date"),
                    F.coalesce("daily_rate", F.lit(0.0)).alias("forecast_units"),
                    F.coalesce("history_units", F.lit(0)).alias("history_units")))


def issue_demand_forecast_job(spark: SparkSession, root: str, as_of="2026-12-31") -> DataFrame:
    t = Ledger(spark, root)
    return issue_demand_forecast(t.movements, t.products, as_of)
