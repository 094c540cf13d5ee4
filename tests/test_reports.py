"""The core reports on the seed and edge ledgers, row for row and in order."""

import datetime as dt

from ledgerworks.plans import reports

from conftest import rows


def test_stock_summary_seed(seed):
    m, p, w = seed
    assert rows(reports.stock_summary(m, p, w)) == [
        ("P-1001", "Wireless Mouse", "Central Warehouse", 70),
        ("P-1002", "Mechanical Keyboard", "Central Warehouse", 40),
        ("P-1002", "Mechanical Keyboard", "North Hub", 40),
        ("P-1003", "USB-C Cable 1m", "Central Warehouse", 150),
        ("P-1003", "USB-C Cable 1m", "South Hub", 100),
        ("P-1004", "Laptop Stand", "North Hub", 5),
        ("P-1005", "27-inch Monitor", "Central Warehouse", 3),
        ("P-1005", "27-inch Monitor", "South Hub", 10),
    ]


def test_movement_history_seed(seed):
    m, p, w = seed
    expected = [
        (dt.date(2026, 1, 5), "Central Warehouse", "IN", 300, "Initial stock"),
        (dt.date(2026, 1, 20), "South Hub", "IN", 100, "Initial stock"),
        (dt.date(2026, 2, 20), "Central Warehouse", "OUT", 150, "Online orders Feb"),
    ]
    assert rows(reports.movement_history(m, p, w, "P-1003")) == expected
    assert rows(reports.movement_history_by_id(m, w, 3)) == expected


def test_low_stock_seed(seed):
    m, p, _ = seed
    assert rows(reports.low_stock(m, p)) == [("P-1004", "Laptop Stand", 10, 5)]


def test_stock_summary_edge(edge):
    m, p, w = edge
    assert rows(reports.stock_summary(m, p, w)) == [
        ("E-3", "Washer", "Alpha", 10),
        ("E-4", "Gear", "Alpha", 0),
        ("E-5", "Gear", "Alpha", -7),
        ("E-6", "Shaft", "Alpha", 6),
        ("E-6", "Shaft", "Beta", 6),
        ("E-7", "Spring", "Alpha", 4),
        ("E-8", "Pin", "Alpha", 4294967295),
        ("E-9", "Clip", "Alpha", 0),
    ]


def test_low_stock_edge(edge):
    m, p, _ = edge
    assert rows(reports.low_stock(m, p)) == [
        ("E-5", "Gear", 10, -7),
        ("E-9", "Clip", 10, -3),
        ("E-1", "Bolt", 10, 0),
        ("E-4", "Gear", 10, 0),
    ]


def test_unknown_code_gives_no_rows(edge):
    m, p, w = edge
    for code in ("E-1", "e-4", "x' OR '1'='1"):
        assert reports.movement_history(m, p, w, code).count() == 0


def test_history_keeps_raw_rows(edge):
    m, p, w = edge
    got = rows(reports.movement_history(m, p, w, "E-4"))
    assert sorted(got, key=lambda r: (r[2], r[3])) == sorted([
        (dt.date(2026, 1, 2), "Alpha", "IN", 10, "delivery"),
        (dt.date(2026, 1, 2), "Alpha", "OUT", 5, None),
        (dt.date(2026, 1, 2), "Alpha", "OUT", 5, None),
    ], key=lambda r: (r[2], r[3]))


def test_summary_per_product_equals_low_stock_totals_on_valid_data(seed):
    m, p, w = seed
    summary = {}
    for code, _name, _wh, stock in rows(reports.stock_summary(m, p, w)):
        summary[code] = summary.get(code, 0) + stock
    totals = {r["product_code"]: r["total_stock"]
              for r in reports.total_stock_by_product(m, p).collect()}
    assert all(totals[c] == s for c, s in summary.items())


def test_copies_of_a_movement_count_once(spark, seed):
    m, p, w = seed
    doubled = m.unionByName(m.where("movement_id = 1"))
    assert rows(reports.stock_summary(doubled, p, w)) == rows(reports.stock_summary(m, p, w))
