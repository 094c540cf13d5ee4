"""Flag movements whose quantity or timing is unusual for their product and warehouse.

Quantity: per pair and direction (receipts and issues apart), the median and
interquartile range of quantity are learned from the pair's distinct
movements (one mergeable quantile sketch per pair and direction, so a hot pair
costs one sketch per task). A receipt or issue is unusual when it lies more
than ``max_score`` robust standard deviations (IQR / 1.349, at least one unit)
from its direction's median. A pair with few movements says little about what
is usual, so its quartiles are blended with those of the product over all
warehouses, which count like ``product_weight`` movements. Other movement types get no quantity score.

Timing: a movement is unusual when it is dated more than ``max_backdated_days``
before the latest date among the pair's earlier-appended movements (lower
movement_id), leaving out those dated after ``as_of``. That running maximum is an ordered scan in id order cut into
chunks, so no task holds a whole hot pair, and the per-pair statistics ride
along at chunk level instead of being joined on the skewed key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.operators.scans import ordered_scan
from ledgerworks.plans.common import Ledger

PAIR = ["product_id", "warehouse_id"]
MAX_SCORE = 5.0
PRODUCT_WEIGHT = 8
MAX_BACKDATED_DAYS = 30
IQR_TO_SIGMA = 1.349


def unusual_movement_flags(ledger: DataFrame, max_score: float = MAX_SCORE,
                           product_weight: int = PRODUCT_WEIGHT,
                           max_backdated_days: int = MAX_BACKDATED_DAYS,
                           as_of="2026-12-31") -> DataFrame:
    d = distinct_movements(ledger, PAIR + ["movement_type", "movement_date", "quantity"])
    stat_cols = []
    for kind, test in (("in", mv.is_receipt()), ("out", mv.is_issue())):
        q = F.percentile_approx(F.when(test, F.col("quantity")), [0.25, 0.5, 0.75], 10_000)
        stat_cols += [q.alias(f"_q_{kind}"), F.count(F.when(test, True)).alias(f"_n_{kind}")]
    names = ["_q_in", "_n_in", "_q_out", "_n_out"]
    product = d.groupBy("product_id").agg(*stat_cols).withColumnsRenamed({n: f"_p{n}" for n in names})
    stats = d.groupBy(*PAIR).agg(*stat_cols).join(product, "product_id")

    def blended(kind: str) -> Column:
        own, n = F.col(f"_q_{kind}"), F.col(f"_n_{kind}")
        return F.when(n > 0, F.array(*[(n * own[i] + product_weight * F.col(f"_p_q_{kind}")[i]) / (n + product_weight)
                                       for i in range(3)]))

    stats = stats.select(*PAIR, blended("in").alias("_q_in"), blended("out").alias("_q_out"))
    entered = F.when(F.col("movement_date") <= F.lit(str(as_of)).cast("date"), F.col("movement_date"))
    rows = d.withColumns({"_all": F.lit(0), "_entered": entered})
    scanned = ordered_scan(rows, PAIR, "_all", "movement_id",
                           {"_prior_date": ("max", "_entered", False)},
                           dedupe=False, attrs=stats, size=ledger.count())
    quartiles = F.when(mv.is_receipt(), F.col("_q_in")).when(mv.is_issue(), F.col("_q_out"))
    scanned = scanned.select("*", quartiles.alias("_q"))
    typical = F.col("_q")[1]
    sigma = F.greatest((F.col("_q")[2] - F.col("_q")[0]) / F.lit(IQR_TO_SIGMA), F.lit(1.0))
    score = F.abs(F.col("quantity").cast("double") - typical) / sigma
    backdated = F.greatest(F.datediff(F.col("_prior_date"), F.col("movement_date")), F.lit(0))
    flagged = scanned.select(
        "movement_id", *PAIR, "movement_type", "movement_date", "quantity",
        typical.alias("typical_quantity"),
        score.alias("quantity_score"),
        F.coalesce(backdated, F.lit(0)).alias("days_backdated"))
    reasons = F.filter(F.array(
        F.when(F.col("quantity_score") > max_score, F.lit("quantity")),
        F.when(F.col("days_backdated") > max_backdated_days, F.lit("backdated"))),
        lambda r: r.isNotNull())
    return flagged.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def unusual_movement_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_movement_flags(Ledger(spark, root).movements)
