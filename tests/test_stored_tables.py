"""Resets, the key register, product changes and loads that leave older files alone."""

import datetime as dt
import glob
import json
from decimal import Decimal

import pytest

from conftest import SEED_MOVEMENTS, SEED_PRODUCTS, SEED_WAREHOUSES
from ledgerworks import schema as S
from ledgerworks.plans import archive, audits, keys, loading, reports, reset, rollups, updates
from ledgerworks.plans.common import Ledger
from ledgerworks.sources import tables
from ledgerworks.sources.buckets import BucketTable


def delivered(spark, payloads, batch=1, day=1):
    rows = [(batch, i, dt.datetime(2026, 5, day), p if isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads, 1)]
    return spark.createDataFrame(rows + rows[:1], S.INCOMING_PRODUCTS)


def line(code, name="Made-up product", price=1, **more):
    return {"product_code": code, "product_name": name, "unit_price": price, **more}


def test_reset_replaces_all_tables_together(spark, seed, tmp_path, monkeypatch):
    root = str(tmp_path)
    movements, products, warehouses = seed
    suppliers = spark.createDataFrame([(7, "Acme", None)], S.SUPPLIERS)
    day = dt.date(2026, 1, 1)
    bad = [(50, 99, 1, "IN", 1, day, None, None, None), (51, 1, 99, "in", 1, day, "x" * 201, None, 8),
           (52, 1, 1, "OUT", -5, dt.date(2999, 1, 1), "é" * 200, None, 7)]
    ledger = movements.unionByName(movements).unionByName(spark.createDataFrame(bad, S.STOCK_MOVEMENTS))
    assert reset.current_root(spark, root) == root
    for _ in range(2):
        loaded = reset.reset_ledger_tables(spark, root, warehouses, products, suppliers, ledger)
        assert sorted(map(tuple, loaded.collect())) == sorted([*SEED_MOVEMENTS, bad[2]])
    now = reset.current_root(spark, root)
    t = Ledger(spark, now)
    assert (t.products.count(), t.warehouses.count(), t.suppliers.count()) == (5, 3, 1)
    audit = audits.audit_stored_ledger(t.movements, t.products, t.warehouses, t.suppliers).collect()
    assert audit and all(r.offending == 0 for r in audit)
    refused = {r.movement_id: {tuple(v) for v in r.violations} for r in spark.read.parquet(f"{now}/quarantine").collect()}
    assert refused == {50: {("reference", "product_id")},
                       51: {("reference", "warehouse_id"), ("reference", "supplier_id"), ("domain", "movement_type"),
                            ("length", "reference_note")}}

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(reset, "check_ledger_rows", stop)
    with pytest.raises(RuntimeError):
        reset.reset_ledger_tables(spark, root, warehouses, products.limit(0), suppliers, ledger)
    assert reset.current_root(spark, root) == now and t.products.count() == 5


def test_a_refused_code_stays_taken(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS).write.parquet(tables.table_path(root, "products"))
    first = delivered(spark, [line("N-1", price="none"), line("N-2")])
    assert [r.product_code for r in loading.load_product_batch(spark, root, first).collect()] == ["N-2"]
    second = delivered(spark, [line("N-1"), line("N-3")], batch=2, day=2)
    for _ in range(2):
        assert [r.product_code for r in loading.load_product_batch(spark, root, second).collect()] == ["N-3"]
    refused = loading.LoadRegister(spark, root, "products").quarantine().where("batch_id = 2").collect()
    assert [(r.line_no, r.rule, r.column_name) for r in refused] == [(1, "unique", "product_code")]


def test_register_does_not_depend_on_the_order_of_deliveries(spark, seed, tmp_path):
    _, products, warehouses = seed
    parts = [keys.delivered_product_codes(delivered(spark, [line("P-1001"), line("N-1"), "[1]", "{", line(5)], 2, 3)),
             keys.delivered_product_codes(delivered(spark, [line("N-1")], 3, 1)),
             keys.delivered_product_codes(delivered(spark, [], 4))]
    found = [keys.register_all(spark, str(tmp_path / str(i)), products, warehouses, order).summary()
             for i, order in enumerate([parts, [*parts[::-1], *parts]])]
    one, two = (sorted(map(tuple, df.collect())) for df in found)
    assert one == two and len(one) == 5 + 3 + 1
    assert ("product_code", "N-1", None, 2, 3, 1) in one and ("product_code", "P-1001", 1, 1, 2, 1) in one


def test_product_changes(spark, tmp_path):
    stored = updates.StoredProducts(spark, str(tmp_path), buckets=16)
    stored.add(spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS))
    before = set(glob.glob(f"{tmp_path}/products/data/*/*/*.parquet"))
    later = delivered(spark, [line("P-1001", "Newest", "2.005"), line("p-1002", "Other code"), line("P-1002", None),
                              line("P-1001", "Newest of all", 3, category=None)], 2, 9)
    earlier = delivered(spark, [line("P-1001", "Older", 9, reorder_level=1), line("P-1003", "Cable", 4, reorder_level=7)], 5, 8)
    for incoming in (later, earlier, later):
        stored.apply(incoming)
    rows = {r.product_code: tuple(r)[2:] for r in stored.read().collect()}
    assert len(rows) == 5 and rows["P-1001"] == ("Newest of all", None, Decimal("3.00"), 20)
    assert rows["P-1003"] == ("Cable", "Accessories", Decimal("4.00"), 7)
    assert rows["P-1002"] == SEED_PRODUCTS[1][2:] and rows["P-1004"] == SEED_PRODUCTS[3][2:]
    assert [tuple(r) for r in stored.refused().collect()] == [(2, 3, "required", "product_name")]
    current = {f.removeprefix("file://") for f in stored._table.read().inputFiles()}
    assert current & before and current - before


def test_an_update_that_stops_changes_nothing(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), S.struct(k=S.T.LongType(), v=S.T.LongType()), ["k"], 4)
    rows = spark.createDataFrame([(i, i) for i in range(50)], table.schema)
    table.update(rows, lambda old, new: new, "first")

    def fail(old, new):
        return new.selectExpr("k", "raise_error('stopped') AS v")
    with pytest.raises(Exception, match="stopped"):
        table.update(rows, fail, "second")
    assert table.read().count() == 50 and table.has("first") and not table.has("second")


def test_loads_do_not_open_files_of_other_batches(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(SEED_WAREHOUSES, S.WAREHOUSES).write.parquet(tables.table_path(root, "warehouses"))
    spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS).write.parquet(tables.table_path(root, "products"))
    tables.create_ledger_tables(spark, f"{root}/empty")
    spark.createDataFrame([], S.STOCK_MOVEMENTS).write.parquet(tables.table_path(root, "stock_movements"))

    def load(batch):
        row = (batch, 1, dt.datetime(2026, 5, 1), "1", "1", "IN", "5", "2026-05-01", None, None, None)
        bad = (*row[:1], 2, *row[2:6], "five", *row[7:])
        return loading.load_movement_batch(spark, root, spark.createDataFrame([row, bad], S.INCOMING_MOVEMENTS)).collect()

    assert [load(b)[0].movement_id for b in (1, 2, 3)] == [1, 2, 3]
    # The stored lines of the earlier loads are made unreadable, so reading them would fail.
    for path in glob.glob(f"{root}/_loads/stock_movements/[aq]*/*/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"unreadable")
    for path in glob.glob(f"{root}/_loads/stock_movements/[aq]*/*/.*.crc"):
        with open(path, "wb") as file:
            file.write(b"")
    assert [r.movement_id for r in load(4)] == [4]


def test_archiving_keeps_every_balance(spark, edge, tmp_path, monkeypatch):
    ledger, products, warehouses = edge
    kept = archive.LedgerArchive(spark, str(tmp_path), ledger.unionByName(ledger))
    balances = lambda m: [sorted(map(tuple, df.collect())) for df in (
        reports.stock_summary(m, products, warehouses), reports.low_stock(m, products),
        rollups.stock_as_of_date(m, products, warehouses, dt.date(2026, 1, 5)))]
    expected, movements = balances(ledger), {tuple(r) for r in ledger.collect()}
    assert kept.archived().count() == 0
    for day in (3, 3, 6):  # once more for the same day, then for a later one
        keep_from = dt.date(2026, 1, day)
        live = kept.archive(keep_from).collect()
        assert balances(kept.live()) == expected
        old = {m for m in movements if m[5] < keep_from}
        assert sorted(map(tuple, kept.archived().collect())) == sorted(old)
        assert {tuple(r)[:9] for r in live if not r.archived_movements} == movements - old
        carried = {(r.product_id, r.warehouse_id, r.movement_type): r for r in live if r.archived_movements}
        assert sum(r.archived_movements for r in carried.values()) == len(old)
        both = carried[4, 1, "OUT"]
        assert (both.movement_id, both.quantity, both.archived_movements) == (3, 10, 2)
        assert both.movement_date == keep_from - dt.timedelta(days=1)

    # A stop after the archive is written leaves the earlier state.
    before = sorted(map(tuple, kept.archived().collect()))

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(archive.F, "greatest", stop)
        with pytest.raises(RuntimeError):
            kept.archive(dt.date(2026, 1, 9))
    assert sorted(map(tuple, kept.archived().collect())) == before and balances(kept.live()) == expected
