"""Approximate ledger statistics from mergeable sketches.

Each estimate is a partial aggregate: executors build a sketch per key over
their own rows (Apache DataSketches HLL for distinct counts, Greenwald-Khanna
summaries for quantiles) and only the sketches are shuffled and merged, so a
hot key costs one small sketch per task instead of moving its rows.

The DataSketches HLL keeps small sets as exact lists of 26-bit coupons and
switches to registers only as they grow, so small warehouses are counted
exactly; Spark's HyperLogLog++ (``approx_count_distinct``) loses items to
register collisions even at a handful of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.operators.dedup import distinct_movements
from ledgerworks.plans.common import Ledger

# log2 of the HLL register count: relative standard error about 1.04 / 2^(14/2) = 0.8%.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_products_per_warehouse(ledger: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct products per warehouse id occurring in the ledger.

    Copies of a row cannot change a distinct count, so no deduplication is needed.
    """
    sketch = F.hll_sketch_agg("product_id", lg_k)
    return (ledger.groupBy("warehouse_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_products")))


def approx_quantity_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of quantity, per direction."""
    d = distinct_movements(ledger, ["movement_type", "quantity"])
    d = d.where(F.col("movement_type").isin(*S.MOVEMENT_TYPES))
    q = F.percentile_approx("quantity", list(QUANTILES), accuracy)
    per_type = d.groupBy("movement_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_type.select("movement_type", "n",
                           *[F.col("_q")[i].cast("int").alias(name)
                             for i, name in enumerate(("q50", "q90", "q99"))])


def approx_heavy_hitter_products(ledger: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products with at least ``share`` of all distinct movements.

    Per-product counts are partial aggregates (one row per product per task
    before the shuffle), so the counts are exact and a hot product is cheap;
    the per-product table is cached so the total (one number, brought to the
    driver) and the filter read it without a second ledger scan.
    """
    d = distinct_movements(ledger, ["product_id"])
    counts = d.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).cache()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("product_id", F.col("n").cast("double").alias("est_movements")))


def approx_distinct_products_per_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_products_per_warehouse(Ledger(spark, root).movements)


def approx_quantity_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_quantity_quantiles(Ledger(spark, root).movements)


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_hitter_products(Ledger(spark, root).movements)
