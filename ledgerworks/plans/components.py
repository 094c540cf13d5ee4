"""Products linked by being issued under the same customer order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions import movement as mv
from ledgerworks.functions.text import order_number
from ledgerworks.operators.components import bipartite_components
from ledgerworks.plans.common import Ledger


def order_issue_edges(ledger: DataFrame) -> DataFrame:
    """Distinct (order_no, product_id) of exact issues whose note names an order."""
    return (ledger.where(mv.is_issue())
            .select(order_number().alias("order_no"), "product_id")
            .where(F.col("order_no").isNotNull()).distinct())


def co_issued_product_components(ledger: DataFrame) -> DataFrame:
    """Per product with an order-numbered issue: its component and the component's size."""
    comps = bipartite_components(order_issue_edges(ledger), "order_no", "product_id")
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select("product_id", "component_id", "component_size")


def co_issued_product_components_job(spark: SparkSession, root: str) -> DataFrame:
    return co_issued_product_components(Ledger(spark, root).movements)


# Components by transitive closure of products sharing an order (small data only).
CO_ISSUED_PRODUCT_COMPONENTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT * FROM stock_movements),
e AS (SELECT DISTINCT CAST(regexp_extract(trim(reference_note), '^[oO][rR][dD][eE][rR] *#([0-9]+)', 1) AS BIGINT)
             AS order_no, product_id
      FROM m WHERE movement_type = 'OUT'
        AND regexp_matches(trim(reference_note), '^[oO][rR][dD][eE][rR] *#[0-9]+')),
links AS (SELECT DISTINCT a.product_id AS p, b.product_id AS q FROM e a JOIN e b USING (order_no)),
reach(p, q) AS (SELECT p, q FROM links UNION SELECT r.p, l.q FROM reach r JOIN links l ON r.q = l.p)
SELECT p AS product_id, min(q) AS component_id, count(DISTINCT q) AS component_size
FROM reach GROUP BY p
"""
