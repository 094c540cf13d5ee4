"""Category model, demand forecast and unusual-movement flags."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.plans import anomalies, categories, forecast, planning, transfers
from ledgerworks.sources import tables


def test_category_model_accuracy_and_normalization(spark, data_dir):
    products = tables.products(spark, f"{data_dir}/sf0.01")
    out = categories.infer_missing_category(products)
    joined = out.join(products.select("product_id", "category"), "product_id")
    labelled = joined.where("labelled")
    hits = labelled.where(F.col("category") == F.col("predicted_category")).count()
    assert hits >= 0.8 * labelled.count()
    assert out.count() == products.count()
    assert out.where("predicted_category IS NULL").count() == 0
    variants = spark.createDataFrame([
        (1, "P-1", "Compact Pump", "Machinery", Decimal("1.00"), 1),
        (2, "P-2", "  COMPACT PUMP\t", None, Decimal("1.00"), 1),
        (3, "P-3", "compact pump", None, Decimal("1.00"), 1),
    ], S.PRODUCTS)
    model = categories.train_category_model(products)
    preds = {r.predicted_category for r in categories.infer_missing_category(variants, model).collect()}
    assert len(preds) == 1


def _ledger(spark, rows):
    return spark.createDataFrame(
        [(i + 1, p, w, k, q, d, None, None, None) for i, (p, w, k, q, d) in enumerate(rows)],
        S.STOCK_MOVEMENTS)


def test_forecast_uses_every_issue_and_product(spark):
    as_of = dt.date(2026, 12, 31)
    rows = [(1, 1, "OUT", 7, as_of - dt.timedelta(days=30 * i)) for i in range(40)]
    rows.append((1, 1, "IN", 500, as_of))  # receipts are not demand
    rows.append((1, 2, "OUT", 2147483646, as_of))  # mistyped quantity
    rows.append((1, 1, "OUT", 999, as_of + dt.timedelta(days=1)))  # not yet history
    products = spark.createDataFrame([(1, "P-1", "Pump", None, Decimal("1.00"), 1),
                                      (2, "P-2", "Idle", None, Decimal("1.00"), 5)], S.PRODUCTS)
    ledger = _ledger(spark, rows)
    got = forecast.issue_demand_forecast(ledger, products, as_of).collect()
    assert len(got) == 56
    busy, idle = [[r for r in got if r.product_code == c] for c in ("P-1", "P-2")]
    assert {r.history_units for r in busy} == {40 * 7 + 2147483646}
    assert 7 / 30 * 0.9 < busy[0].forecast_units < 7 / 30 * 1.2
    assert {(r.forecast_units, r.history_units) for r in idle} == {(0.0, 0)}
    proposed = {r.product_code: r.proposed_units for r in planning.reorder_proposal(ledger, products, as_of).collect()}
    assert proposed["P-2"] == 5


def test_forecast_beats_naive_on_held_out_weeks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ledger, products = tables.movements(spark, root), tables.products(spark, root)
    for cut in (dt.date(2026, 12, 3), dt.date(2025, 12, 3)):
        horizon = (cut + dt.timedelta(days=1), cut + dt.timedelta(days=28))
        pred = (forecast.issue_demand_forecast(ledger, products, cut)
                .groupBy("product_id").agg(F.sum("forecast_units").alias("pred")))
        actual = forecast.daily_issues(ledger, *horizon).groupBy("product_id").agg(F.sum("units").alias("act"))
        naive = (forecast.daily_issues(ledger, cut - dt.timedelta(days=27), cut)
                 .groupBy("product_id").agg(F.sum("units").alias("naive")))
        both = pred.join(actual, "product_id", "full").join(naive, "product_id", "full").fillna(0)
        err = both.agg(F.sum(F.abs(F.col("pred") - F.col("act"))).alias("model"),
                       F.sum(F.abs(F.col("naive") - F.col("act"))).alias("naive"),
                       F.sum("pred").alias("pred_total"), F.sum("act").alias("act_total")).first()
        assert err.model < err.naive
        assert abs(err.pred_total - err.act_total) <= 0.25 * err.act_total


def test_unusual_flags(spark):
    base = dt.date(2026, 1, 1)
    rows = [(1, 1, "IN", 400, base + dt.timedelta(days=i)) for i in range(0, 30, 3)]
    rows += [(1, 1, "OUT", 5 + (i % 3), base + dt.timedelta(days=i)) for i in range(30)]
    rows.append((1, 1, "OUT", 500, base + dt.timedelta(days=31)))  # far above the usual issue
    rows.append((1, 1, "OUT", 6, base - dt.timedelta(days=90)))  # appended late, dated back
    rows.append((1, 1, "ADJ", 9000, base + dt.timedelta(days=32)))  # no quantity profile for ADJ
    rows.insert(0, (1, 1, "OUT", 6, dt.date(2028, 1, 1)))  # a date typed wrongly makes nothing backdated
    rows += [(1, 2, "OUT", 9_000, base)]  # the only issue there, but the product tells
    ledger = _ledger(spark, rows)
    flags = {r.movement_id: r.reasons for r in anomalies.unusual_movement_flags(ledger).collect()}
    assert flags == {42: ["quantity"], 43: ["backdated"], 45: ["quantity"]}


def test_turnover_average_equals_day_by_day_balance(spark):
    start, end = dt.date(2026, 1, 1), dt.date(2026, 1, 31)
    rows = [(1, 1, "IN", 100, dt.date(2025, 12, 20)), (1, 2, "IN", 10, dt.date(2026, 1, 1)),
            (1, 1, "OUT", 30, dt.date(2026, 1, 10)), (1, 1, "IN", 50, dt.date(2026, 1, 31)),
            (1, 1, "ADJ", 999, dt.date(2026, 1, 5)), (1, 1, "OUT", 70, dt.date(2026, 2, 3))]
    ledger = _ledger(spark, rows)
    products = spark.createDataFrame([(1, "P-1", "Pump", None, Decimal("1.00"), 1),
                                      (2, "P-2", "Idle", None, Decimal("1.00"), 1)], S.PRODUCTS)
    got = {r.product_code: r for r in planning.stock_turnover(ledger, products, start, end).collect()}
    balances = []
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        balances.append(sum(q if k == "IN" else -q for _p, _w, k, q, d in rows
                            if d <= day and k in ("IN", "OUT")))
    average = sum(balances) / len(balances)
    assert got["P-1"].issued_units == 30
    assert got["P-1"].avg_on_hand == pytest.approx(average)
    assert got["P-1"].turnover == pytest.approx(30 / average)
    assert got["P-2"].issued_units == 0 and got["P-2"].turnover is None


def test_transfers(spark):
    day = lambda n: dt.date(2026, 3, n)
    rows = [(1, 7, 1, 10, "OUT", 20, day(1)), (1, 7, 1, 10, "OUT", 20, day(1)), (2, 7, 1, 10, "OUT", 5, day(9)),
            (3, 7, 1, 11, "IN", 15, day(4)), (4, 7, 1, 11, "IN", 5, day(8)), (5, None, 1, 11, "IN", 5, day(8)),
            (6, 8, 1, 11, "IN", 5, day(8)), (7, 7, 1, 11, "in", 5, day(8))]
    table = spark.createDataFrame(rows, "movement_id long, transfer_id long, product_id long, warehouse_id long, "
                                        "movement_type string, quantity int, movement_date date")
    assert [tuple(r) for r in transfers.stock_in_transit(table).collect()] == [(7, 1, 25, 20, 5, day(1))]
    pairs = {r.received_movement_id: (r.sent_movement_id, r.from_warehouse_id) for r in transfers.transfer_pairs(table).collect()}
    assert pairs == {3: (1, 10), 4: (2, 10)}
