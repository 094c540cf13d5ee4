"""Per-pair and per-product stock balances derived from the ledger.

Balances are sums over the distinct movements: an aggregate on the ids, so
map-side partial aggregation shrinks a hot product to one row per map task
before the shuffle, and the dimension attributes are joined only afterwards,
to one row per pair or product instead of one per movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.operators.dedup import distinct_movements


def pair_totals(ledger: DataFrame, extra_aggs: list | None = None,
                extra_columns: list[str] | None = None) -> DataFrame:
    """``product_id, warehouse_id, current_stock`` for every pair in the ledger.

    ``current_stock`` counts exact receipts minus exact issues; any other type
    adds 0. Ids are as stored, with no lookup of products or warehouses.
    """
    columns = ["product_id", "warehouse_id", "movement_type", "quantity"] + list(extra_columns or [])
    d = distinct_movements(ledger, columns)
    aggs = [F.sum(mv.balance_delta()).alias("current_stock")] + list(extra_aggs or [])
    return d.groupBy("product_id", "warehouse_id").agg(*aggs)


def stored_pairs(ledger: DataFrame, products: DataFrame, warehouses: DataFrame,
                 product_columns: list[str], warehouse_columns: list[str],
                 extra_aggs: list | None = None,
                 extra_columns: list[str] | None = None) -> DataFrame:
    """The stock-summary pairs: stored product and stored warehouse with a movement.

    The ledger is aggregated first and the dimensions are inner-joined to the
    aggregate; Spark broadcasts a dimension when its size estimate is below the
    broadcast threshold and shuffles it otherwise.
    """
    totals = pair_totals(ledger, extra_aggs, extra_columns)
    p = products.select("product_id", *[c for c in product_columns if c != "product_id"])
    w = warehouses.select("warehouse_id", *[c for c in warehouse_columns if c != "warehouse_id"])
    return totals.join(p, "product_id", "inner").join(w, "warehouse_id", "inner")


def product_totals(ledger: DataFrame) -> DataFrame:
    """``product_id, total_stock`` over all warehouses, stored or not.

    An exact receipt adds its quantity; every other type subtracts it.
    """
    d = distinct_movements(ledger, ["product_id", "movement_type", "quantity"])
    return d.groupBy("product_id").agg(F.sum(mv.total_delta()).alias("total_stock"))


def products_with_totals(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Every stored product with its total stock (0 when it never moved) and low flag."""
    totals = product_totals(ledger)
    return (products.join(totals, "product_id", "left")
            .withColumn("total_stock", F.coalesce(F.col("total_stock"), F.lit(0).cast("long")))
            .withColumn("is_low", F.col("total_stock") < F.col("reorder_level")))
