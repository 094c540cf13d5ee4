"""Properties of the reports on generated ledgers, and checks on their physical plans."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerworks import schema as S
from ledgerworks.plans import (activity, audits, components, history, incoming, loading, planning,
                               reports, rollups, suppliers, valuation)

PRODUCTS = [(i, f"P-{i}", f"Item {i % 3}", None, Decimal("2.50"), 10 * (i % 4)) for i in range(1, 7)]
WAREHOUSES = [(i, f"W{i}", None) for i in range(1, 4)]

movement = st.tuples(st.integers(1, 6), st.integers(1, 3), st.sampled_from(["IN", "OUT"]),
                     st.integers(-5, 2_147_483_647), st.integers(0, 400))


def _ledger(spark, draws, copies=()):
    base = dt.date(2026, 1, 1)
    rows = [(i + 1, p, w, k, q, base + dt.timedelta(days=d), None, None, None)
            for i, (p, w, k, q, d) in enumerate(draws)]
    rows += [rows[i % len(rows)] for i in copies] if rows else []
    return spark.createDataFrame(rows, S.STOCK_MOVEMENTS)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(draws=st.lists(movement, min_size=1, max_size=40), copies=st.lists(st.integers(0, 39), max_size=5),
       parts=st.integers(1, 5))
def test_summary_adds_up_to_product_totals(spark, draws, copies, parts):
    m = _ledger(spark, draws, copies)
    p = spark.createDataFrame(PRODUCTS, S.PRODUCTS)
    w = spark.createDataFrame(WAREHOUSES, S.WAREHOUSES)
    per_product = {}
    for code, _name, _wh, stock in reports.stock_summary(m, p, w).collect():
        per_product[code] = per_product.get(code, 0) + stock
    totals = {r.product_code: r.total_stock for r in reports.total_stock_by_product(m, p).collect()}
    assert all(totals[c] == s for c, s in per_product.items())
    shuffled = m.repartition(parts).sortWithinPartitions("quantity")
    assert reports.stock_summary(shuffled, p, w).collect() == reports.stock_summary(m, p, w).collect()
    # An equal receipt and issue cancel out.
    extra = spark.createDataFrame([(10_000, 1, 1, "IN", 7, dt.date(2026, 5, 1), None, None, None),
                                   (10_001, 1, 1, "OUT", 7, dt.date(2026, 5, 2), None, None, None)],
                                  S.STOCK_MOVEMENTS)
    before = {r.product_code: r.total_stock for r in reports.total_stock_by_product(m, p).collect()}
    after = {r.product_code: r.total_stock
             for r in reports.total_stock_by_product(m.unionByName(extra), p).collect()}
    assert before == after


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(draws=st.lists(movement, min_size=1, max_size=40))
def test_final_running_balance_equals_summary(spark, draws):
    m = _ledger(spark, draws)
    last = {}
    for r in history.running_balance_history(m).collect():
        key = (r.product_id, r.warehouse_id)
        if key not in last or (r.movement_date, r.movement_id) > last[key][0]:
            last[key] = ((r.movement_date, r.movement_id), r.balance_after)
    p = spark.createDataFrame(PRODUCTS, S.PRODUCTS)
    w = spark.createDataFrame(WAREHOUSES, S.WAREHOUSES)
    codes = {pid: code for pid, code, *_ in PRODUCTS}
    names = {wid: name for wid, name, _ in WAREHOUSES}
    summary = {(code, wh): stock for code, _n, wh, stock in reports.stock_summary(m, p, w).collect()}
    assert {(codes[k[0]], names[k[1]]): v for k, (_o, v) in last.items()} == summary


def test_no_python_in_any_plan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    modules = [activity, audits, components, history, incoming, loading, planning, reports, rollups,
               suppliers, valuation]
    for module in modules:
        for attr in dir(module):
            if attr.endswith("_job"):
                plan = getattr(module, attr)(spark, root)._jdf.queryExecution().executedPlan().toString()
                assert "EvalPython" not in plan and "PythonUDF" not in plan, attr


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_columns_are_pruned(spark, data_dir):
    from ledgerworks.sources import tables
    root = f"{data_dir}/sf0.001"
    m, p, w = tables.movements(spark, root), tables.products(spark, root), tables.warehouses(spark, root)
    by_id = _plan(reports.movement_history_by_id(m, w, 1))
    assert "EqualTo(product_id,1)" in by_id
    as_of = _plan(rollups.stock_as_of_date(m, p, w, "2025-12-31"))
    assert "LessThanOrEqual(movement_date,2025-12-31)" in as_of
    summary = _plan(reports.stock_summary(m, p, w))
    ledger_scans = [line for line in summary.split("\n") if "stock_movements" in line]
    assert ledger_scans and all("reference_note" not in line and "supplier_id" not in line
                                for line in ledger_scans)
