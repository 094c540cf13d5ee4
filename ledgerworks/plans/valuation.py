"""First-in first-out views: value and age of on-hand stock, and cost of issued stock.

On-hand units of a pair are taken to be those of its latest receipts: the
receipt layers are consumed newest first (by movement_date, then
movement_id, descending) until the on-hand quantity is covered, and each unit
is valued at its layer's cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.plans.common import Ledger

PAIR = ["product_id", "warehouse_id"]
MONEY = "decimal(38,2)"


def _on_hand(ledger: DataFrame) -> DataFrame:
    """``max(0, receipts - issues)`` of every pair with a receipt."""
    d = distinct_movements(ledger, PAIR + ["movement_type", "quantity"])
    return (d.groupBy(*PAIR)
            .agg(F.count(F.when(mv.is_receipt(), 1)).alias("receipts"),
                 F.sum(mv.balance_delta()).alias("net"))
            .where(F.col("receipts") > 0)
            .select(*PAIR, F.greatest(F.col("net"), F.lit(0).cast("long")).alias("on_hand")))


def _layers_on_hand(ledger: DataFrame, per_pair: DataFrame) -> DataFrame:
    """The receipts that the units on hand came from, with the units ``taken`` from each.

    The units of newer layers are computed by an ordered scan in newest-first order (date and
    id negated), so a pair with a huge number of receipts is never gathered into one task.
    """
    layers = (ledger.where(mv.is_receipt() & (F.col("quantity") > 0))
              .select("movement_id", *PAIR, "movement_date", mv.qty64().alias("units"), "unit_cost_at_movement",
                      (-F.datediff("movement_date", F.lit("1970-01-01"))).alias("newest_first"),
                      (-F.col("movement_id")).alias("newest_id")))
    scanned = ordered_scan(layers, PAIR, "newest_first", "newest_id",
                           {"newer_units": ("sum", "units", False)},
                           attrs=per_pair.select(*PAIR, F.col("on_hand").alias("pair_on_hand")), size=ledger.count())
    taken = F.least(F.col("units"),
                    F.greatest(F.col("pair_on_hand") - F.col("newer_units"), F.lit(0).cast("long")))
    return (scanned.select(*PAIR, "movement_date", taken.alias("taken"), "unit_cost_at_movement")
            .where(F.col("taken") > 0))


def fifo_valuation(ledger: DataFrame) -> DataFrame:
    """On-hand units per pair with a receipt, valued first-in first-out.

    The value is null when a layer that supplied units has no cost, and 0 when nothing is
    on hand.
    """
    per_pair = _on_hand(ledger)
    used = _layers_on_hand(ledger, per_pair)
    valued = (used.groupBy(*PAIR)
              .agg(F.sum("taken").alias("units_valued"),
                   F.sum(F.col("taken").cast("decimal(20,0)") * F.col("unit_cost_at_movement"))
                   .alias("value"),
                   F.count(F.when(F.col("unit_cost_at_movement").isNull(), 1)).alias("uncosted")))
    zero = F.lit(0).cast("long")
    value = (F.when(F.col("on_hand") == 0, F.lit(0).cast(MONEY))
             .when(F.col("uncosted") > 0, F.lit(None).cast(MONEY))
             .otherwise(F.coalesce(F.col("value"), F.lit(0)).cast(MONEY)))
    return (per_pair.join(valued, PAIR, "left")
            .select(*PAIR, "on_hand", F.coalesce("units_valued", zero).alias("units_valued"),
                    value.alias("fifo_value")))


def fifo_valuation_job(spark: SparkSession, root: str) -> DataFrame:
    return fifo_valuation(Ledger(spark, root).movements)


FIFO_VALUATION_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
pp AS (SELECT product_id, warehouse_id,
              GREATEST(SUM(CASE WHEN movement_type = 'IN' THEN quantity
                                WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END), 0) AS on_hand
       FROM m GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE movement_type = 'IN') > 0),
l AS (SELECT product_id, warehouse_id, quantity, unit_cost_at_movement,
             COALESCE(SUM(quantity) OVER (PARTITION BY product_id, warehouse_id
                  ORDER BY movement_date DESC, movement_id DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM m WHERE movement_type = 'IN' AND quantity > 0),
t AS (SELECT l.product_id, l.warehouse_id,
             LEAST(l.quantity, GREATEST(pp.on_hand - l.newer, 0)) AS taken, l.unit_cost_at_movement
      FROM l JOIN pp USING (product_id, warehouse_id)),
v AS (SELECT product_id, warehouse_id, SUM(taken) AS units_valued,
             SUM(taken * unit_cost_at_movement) AS value,
             COUNT(*) FILTER (WHERE unit_cost_at_movement IS NULL) AS uncosted
      FROM t WHERE taken > 0 GROUP BY 1, 2)
SELECT pp.product_id, pp.warehouse_id, CAST(pp.on_hand AS BIGINT) AS on_hand,
       CAST(COALESCE(v.units_valued, 0) AS BIGINT) AS units_valued,
       CAST(CASE WHEN pp.on_hand = 0 THEN 0 WHEN v.uncosted > 0 THEN NULL
                 ELSE COALESCE(v.value, 0) END AS DECIMAL(38,2)) AS fifo_value
FROM pp LEFT JOIN v USING (product_id, warehouse_id)
"""


def stock_ageing(ledger: DataFrame, as_of: str = "2026-12-31") -> DataFrame:
    """Units on hand per pair and day of the receipts they came from, and their age in days.

    Movements after ``as_of`` are ignored. Pairs without stock have no row.
    """
    known = ledger.where(F.col("movement_date") <= F.lit(as_of).cast("date"))
    return (_layers_on_hand(known, _on_hand(known))
            .groupBy(*PAIR, F.col("movement_date").alias("received_date")).agg(F.sum("taken").alias("units"))
            .select(*PAIR, "received_date", F.datediff(F.lit(as_of).cast("date"), "received_date").alias("age_days"), "units"))


def stock_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_ageing(Ledger(spark, root).movements)


STOCK_AGEING_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE movement_date <= DATE '2026-12-31'),
pp AS (SELECT product_id, warehouse_id,
              SUM(CASE WHEN movement_type = 'IN' THEN quantity
                       WHEN movement_type = 'OUT' THEN -quantity ELSE 0 END) AS on_hand
       FROM m GROUP BY 1, 2),
l AS (SELECT product_id, warehouse_id, movement_date, quantity,
             COALESCE(SUM(quantity) OVER (PARTITION BY product_id, warehouse_id
                  ORDER BY movement_date DESC, movement_id DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM m WHERE movement_type = 'IN' AND quantity > 0)
SELECT product_id, warehouse_id, movement_date AS received_date,
       CAST(DATE '2026-12-31' - movement_date AS INTEGER) AS age_days,
       CAST(SUM(LEAST(quantity, on_hand - newer)) AS BIGINT) AS units
FROM l JOIN pp USING (product_id, warehouse_id) WHERE on_hand > newer GROUP BY ALL
"""


def fifo_issue_costs(ledger: DataFrame) -> DataFrame:
    """Units issued per pair and month, and their cost: the n-th unit issued is the n-th received.

    The cost of a pair's first ``u`` units is a line that bends where a receipt begins or ends.
    With the bends summed up in order of place, ``u * sum(bend) - sum(bend * place)`` is its
    height at ``u``; the issues of a month cost the difference between two heights. So issues
    and receipts are never joined, and a hot pair is spread over many tasks. ``units_costed``
    leaves out units without a receipt or a cost; without any, ``issue_cost`` is null.
    """
    counted = ledger.where(F.col("quantity") > 0)
    receipts = ordered_scan(
        counted.where(mv.is_receipt()).select("movement_id", *PAIR, "movement_date", mv.qty64().alias("units"),
                                              F.col("unit_cost_at_movement").alias("cost")),
        PAIR, "movement_date", "movement_id", {"place": ("sum", "units", False)}, size=ledger.count())

    def bend(place, sign: int):
        return F.struct(place.alias("place"), (F.col("cost") * sign).alias("cost"), F.lit(sign).alias("costed"))

    bends = (receipts.where(F.col("cost").isNotNull())
             .select(*PAIR, F.explode(F.array(bend(F.col("place"), 1), bend(F.col("place") + F.col("units"), -1))).alias("b"))
             .select(*PAIR, "b.*"))
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    months = (distinct_movements(counted.where(mv.is_issue()), PAIR + ["movement_date", "quantity"])
              .groupBy(*PAIR, F.trunc("movement_date", "month").alias("month"))
              .agg(F.sum(mv.qty64()).alias("units_issued"))
              .withColumn("place", F.sum("units_issued").over(by_month)))
    place = F.col("place").cast("decimal(20,0)")
    points = (bends.unionByName(months, allowMissingColumns=True)
              .withColumns({"cost_place": F.col("cost") * place, "costed_place": F.col("costed") * F.col("place")}))
    sums = {f"s_{c}": ("sum", c, True) for c in ("cost", "costed", "cost_place", "costed_place")}
    heights = (ordered_scan(points, PAIR, "place", "month", sums, dedupe=False, size=2 * ledger.count()).where(F.col("month").isNotNull())
               .select(*PAIR, "month", "units_issued",
                       (F.col("s_cost").cast("decimal(17,2)") * place - F.col("s_cost_place")).alias("cost"),
                       (F.col("s_costed") * F.col("place") - F.col("s_costed_place")).alias("costed")))

    def risen(name: str):
        return F.col(name) - F.coalesce(F.lag(name).over(by_month), F.lit(0))

    return (heights.select(*PAIR, "month", "units_issued", risen("costed").cast("long").alias("units_costed"),
                           risen("cost").cast(MONEY).alias("issue_cost"))
            .withColumn("issue_cost", F.when(F.col("units_costed") > 0, F.col("issue_cost"))))


def fifo_issue_costs_job(spark: SparkSession, root: str) -> DataFrame:
    return fifo_issue_costs(Ledger(spark, root).movements)


FIFO_ISSUE_COSTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE quantity > 0 AND movement_type IN ('IN', 'OUT')),
u AS (SELECT *, SUM(quantity) OVER (PARTITION BY product_id, warehouse_id, movement_type
                                    ORDER BY movement_date, movement_id) AS through FROM m),
i AS (SELECT product_id, warehouse_id, CAST(date_trunc('month', movement_date) AS DATE) AS month,
             SUM(quantity) AS units, MAX(through) AS through
      FROM u WHERE movement_type = 'OUT' GROUP BY ALL),
c AS (SELECT i.product_id, i.warehouse_id, i.month, r.unit_cost_at_movement AS cost,
             LEAST(i.through, r.through) - GREATEST(i.through - i.units, r.through - r.quantity) AS units
      FROM i JOIN u r ON r.product_id = i.product_id AND r.warehouse_id = i.warehouse_id AND r.movement_type = 'IN'
        AND r.through > i.through - i.units AND r.through - r.quantity < i.through
      WHERE r.unit_cost_at_movement IS NOT NULL),
t AS (SELECT product_id, warehouse_id, month, SUM(units) AS costed, SUM(units * cost) AS cost FROM c GROUP BY ALL)
SELECT i.product_id, i.warehouse_id, i.month, CAST(i.units AS BIGINT) AS units_issued,
       CAST(COALESCE(t.costed, 0) AS BIGINT) AS units_costed, CAST(t.cost AS DECIMAL(38,2)) AS issue_cost
FROM i LEFT JOIN t USING (product_id, warehouse_id, month)
"""
