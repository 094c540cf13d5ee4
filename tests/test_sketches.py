"""Approximate statistics against exact counts on the stored ledger."""

import math

import duckdb
import pytest

from ledgerworks.plans import sketches
from ledgerworks.sources import tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_products_within_five_percent(spark, sf):
    got = {r.warehouse_id: r.est_products for r in
           sketches.approx_distinct_products_per_warehouse(tables.movements(spark, sf)).collect()}
    exact = dict(duckdb.sql(f"SELECT warehouse_id, count(DISTINCT product_id) "
                            f"FROM '{sf}/stock_movements.parquet' GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_rank_tolerance(spark, sf):
    got = {r.movement_type: r for r in
           sketches.approx_quantity_quantiles(tables.movements(spark, sf)).collect()}
    assert set(got) == {"IN", "OUT"}
    for kind, row in got.items():
        values = sorted(q for (q,) in duckdb.sql(
            f"SELECT quantity FROM (SELECT DISTINCT * FROM '{sf}/stock_movements.parquet') "
            f"WHERE movement_type = '{kind}'").fetchall())
        n = len(values)
        assert row.n == n
        for p, value in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf):
    got = {r.product_id: r.est_movements for r in
           sketches.approx_heavy_hitter_products(tables.movements(spark, sf)).collect()}
    counts = dict(duckdb.sql(f"SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM "
                             f"'{sf}/stock_movements.parquet') GROUP BY 1").fetchall())
    n = sum(counts.values())
    assert 1 in got
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
