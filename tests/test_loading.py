"""Load rules on raw lines, and loads that are safe to repeat.

The raw lines below are made up for the tests: each carries one kind of fault.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.plans import loading
from ledgerworks.sources import tables

from conftest import SEED_MOVEMENTS, SEED_PRODUCTS, SEED_WAREHOUSES

AT = dt.datetime(2026, 3, 1, 8, 0)
LATER = dt.datetime(2026, 3, 2, 8, 0)


def _line(line_no, pid="1", wid="1", kind="IN", qty="5", day="2026-02-27", note=None,
          cost=None, supplier=None, batch=1, at=AT):
    return (batch, line_no, at, pid, wid, kind, qty, day, note, cost, supplier)


MOVEMENT_LINES = [
    _line(1),
    _line(2, qty="1.5"),
    _line(3, qty=" 7"),
    _line(4, qty="2147483648"),
    _line(5, day="2026-02-30"),
    _line(6, day="2026"),
    _line(7, day="2026-1-5"),
    _line(8, kind="in"),
    _line(9, kind=""),
    _line(10, pid="99"),
    _line(11, pid=None, kind=None),
    _line(12, note="x" * 201),
    _line(13, cost="1.005"),
    _line(14, cost="n/a"),
    _line(15, qty="0"),
    _line(16, qty="-5", kind="OUT"),
    _line(17, qty="+5"),
    _line(18, qty="7\n"),
    _line(1, batch=2, at=LATER),
    _line(1, batch=2, at=LATER),
]


@pytest.fixture
def ledger_root(spark, tmp_path):
    root = str(tmp_path / "ledger")
    spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS).write.parquet(tables.table_path(root, "products"))
    spark.createDataFrame(SEED_WAREHOUSES, S.WAREHOUSES).write.parquet(tables.table_path(root, "warehouses"))
    spark.createDataFrame(SEED_MOVEMENTS, S.STOCK_MOVEMENTS).write.parquet(
        tables.table_path(root, "stock_movements"))
    return root


def _violations(spark, root, lines):
    incoming = spark.createDataFrame(lines, S.INCOMING_MOVEMENTS)
    got = loading.movement_batch_violations(incoming, tables.products(spark, root),
                                            tables.warehouses(spark, root))
    return {(r.line_no, r.rule, r.column_name) for r in got.where("batch_id = 1").collect()}


def test_movement_rules(spark, ledger_root):
    got = _violations(spark, ledger_root, MOVEMENT_LINES)
    assert got == {
        (2, "type", "quantity"), (3, "type", "quantity"), (4, "type", "quantity"),
        (5, "type", "movement_date"), (6, "type", "movement_date"), (7, "type", "movement_date"),
        (8, "domain", "movement_type"), (9, "domain", "movement_type"),
        (10, "reference", "product_id"),
        (11, "required", "product_id"), (11, "required", "movement_type"),
        (12, "length", "reference_note"), (14, "type", "unit_cost_at_movement"),
        (18, "type", "quantity"),
    }


def test_load_numbers_after_stored_and_is_idempotent(spark, ledger_root):
    incoming = spark.createDataFrame(MOVEMENT_LINES, S.INCOMING_MOVEMENTS)
    first = loading.load_movement_batch(spark, ledger_root, incoming)
    loaded = {r.movement_id: r for r in first.collect()}
    # Lines 1, 13, 15, 16, 17 of batch 1 and the twice-delivered line of batch 2.
    assert sorted(loaded) == [14, 15, 16, 17, 18, 19]
    assert loaded[15].unit_cost_at_movement == Decimal("1.01")
    assert loaded[17].quantity == -5 and loaded[18].quantity == 5
    assert loaded[19].movement_date == dt.date(2026, 2, 27)
    again = loading.load_movement_batch(spark, ledger_root, incoming)
    assert sorted(r.movement_id for r in again.collect()) == sorted(loaded)
    stored = tables.movements(spark, ledger_root)
    assert stored.count() == 13 + 6
    assert stored.groupBy("movement_id").count().where("count > 1").count() == 0
    quarantine = loading.LoadRegister(spark, ledger_root, "stock_movements").quarantine()
    assert quarantine.select("batch_id", "line_no").distinct().count() == 13


def test_a_load_checks_each_line_once(spark, ledger_root):
    read = spark.sparkContext.accumulator(0)

    def note(text):
        read.add(1)
        return text

    lines = [_line(n, qty="5" if n % 3 else "x", note="made up") for n in range(1, 31)]
    incoming = spark.createDataFrame(lines, S.INCOMING_MOVEMENTS).withColumn("reference_note", F.udf(note)("reference_note"))
    assert loading.load_movement_batch(spark, ledger_root, incoming).count() == 20
    assert read.value == 30


def test_stopped_load_is_completed_by_rerun(spark, ledger_root):
    """A run that registered its rows but stopped before appending them."""
    incoming = spark.createDataFrame(MOVEMENT_LINES, S.INCOMING_MOVEMENTS)
    register = loading.LoadRegister(spark, ledger_root, "stock_movements")
    checked = loading.check_movement_lines(incoming, tables.products(spark, ledger_root),
                                           tables.warehouses(spark, ledger_root))
    accepted = loading.accepted_movement_lines(incoming, tables.products(spark, ledger_root),
                                               tables.warehouses(spark, ledger_root))
    numbered = loading.number_movement_lines(accepted, 13)
    register.register(numbered, loading._explode(checked), "stopped-run")
    assert tables.movements(spark, ledger_root).count() == 13
    loading.load_movement_batch(spark, ledger_root, incoming)
    stored = tables.movements(spark, ledger_root)
    assert stored.count() == 19
    assert stored.agg(F.max("movement_id")).first()[0] == 19


def test_product_rules_and_defaults(spark, tmp_path):
    root = str(tmp_path / "ledger")
    spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS).write.parquet(tables.table_path(root, "products"))
    payloads = [
        '{"product_code": "P-2001", "product_name": "Hinge", "unit_price": 3.5}',
        '{"product_code": "P-2002", "product_name": "Latch", "unit_price": 2, "reorder_level": null}',
        '{"product_code": "P-1001", "product_name": "Again", "unit_price": 1}',
        '{"product_code": "p-1001", "product_name": "Case variant", "unit_price": "1.005", "reorder_level": 4}',
        '{"product_code": "P-2003", "product_name": "Big", "unit_price": 100000000}',
        '{"product_code": "P-20040000000000000000", "product_name": "Long code", "unit_price": 1}',
        '{"product_code": "P-2005", "product_name": "Half", "unit_price": 1, "reorder_level": 12.5}',
        '{"product_code": "P-2006", "product_name": "Cut',
        '{"product_code": "P-2007", "product_name": "Twice", "unit_price": 1}',
        '{"product_code": "P-2007", "product_name": "Twice again", "unit_price": 1}',
        '{"product_code": "P-2008", "product_name": "Extra", "unit_price": 1, "colour": "red"}',
    ]
    lines = [(1, i + 1, AT, text) for i, text in enumerate(payloads)]
    incoming = spark.createDataFrame(lines, S.INCOMING_PRODUCTS)
    got = {(r.line_no, r.rule, r.column_name) for r in
           loading.product_batch_violations(incoming, tables.products(spark, root)).collect()}
    assert got == {
        (2, "required", "reorder_level"), (3, "unique", "product_code"), (5, "type", "unit_price"),
        (6, "length", "product_code"), (7, "type", "reorder_level"), (8, "parse", "payload"),
        (9, "unique", "product_code"), (10, "unique", "product_code"),
    }
    loaded = {r.product_code: r for r in loading.load_product_batch(spark, root, incoming).collect()}
    assert sorted(loaded) == ["P-2001", "P-2008", "p-1001"]
    assert loaded["P-2001"].reorder_level == 10 and loaded["P-2001"].product_id == 6
    assert loaded["p-1001"].unit_price == Decimal("1.01") and loaded["p-1001"].product_id == 7


def test_warehouse_rules(spark, tmp_path):
    root = str(tmp_path / "ledger")
    spark.createDataFrame(SEED_WAREHOUSES, S.WAREHOUSES).write.parquet(tables.table_path(root, "warehouses"))
    lines = [(1, 1, AT, "East Hub", "Pune"), (1, 2, AT, "North Hub", None), (1, 3, AT, "north hub", None),
             (1, 4, AT, "North Hub ", None), (1, 5, AT, None, "Goa"), (1, 6, AT, "W" * 101, None),
             (1, 7, AT, "Twin", None), (1, 8, AT, "Twin", None)]
    incoming = spark.createDataFrame(lines, S.INCOMING_WAREHOUSES)
    got = {(r.line_no, r.rule) for r in
           loading.warehouse_batch_violations(incoming, tables.warehouses(spark, root)).collect()}
    assert got == {(2, "unique"), (5, "required"), (6, "length"), (7, "unique"), (8, "unique")}
    loaded = sorted((r.warehouse_id, r.warehouse_name)
                    for r in loading.load_warehouse_batch(spark, root, incoming).collect())
    assert loaded == [(4, "East Hub"), (5, "north hub"), (6, "North Hub ")]


def test_every_line_is_either_accepted_or_listed(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    p, w = tables.products(spark, root), tables.warehouses(spark, root)
    cases = [
        (tables.read_table(spark, root, "incoming_movements"),
         lambda i: loading.movement_batch_violations(i, p, w),
         lambda i: loading.accepted_movement_lines(i, p, w)),
        (tables.read_table(spark, root, "incoming_products"),
         lambda i: loading.product_batch_violations(i, p),
         lambda i: loading.accepted_product_lines(i, p)),
        (tables.read_table(spark, root, "incoming_warehouses"),
         lambda i: loading.warehouse_batch_violations(i, w),
         lambda i: loading.accepted_warehouse_lines(i, w)),
    ]
    for incoming, violations, accepted in cases:
        lines = {tuple(r) for r in incoming.select("batch_id", "line_no").distinct().collect()}
        rejected = {tuple(r) for r in violations(incoming).select("batch_id", "line_no").distinct().collect()}
        kept = [tuple(r) for r in accepted(incoming).select("batch_id", "line_no").collect()]
        assert len(kept) == len(set(kept))
        assert rejected.isdisjoint(kept) and rejected | set(kept) == lines


def test_supplier_lines_are_loaded_once_and_names_may_repeat(spark, tmp_path):
    root = str(tmp_path / "ledger")
    spark.createDataFrame([(7, "Acme", "PERU")], S.SUPPLIERS).write.parquet(tables.table_path(root, "suppliers"))
    lines = [(1, 1, AT, "Acme", 1), (2, 1, AT, None, 1), (3, 1, AT, "", None), (4, 1, AT, "Bolt", 9), (5, 1, AT, "Acme", 1)]
    incoming = spark.createDataFrame(lines, "batch_id long, line_no int, received_at timestamp, supplier_name string, country_code int")
    countries = spark.createDataFrame([(1, "PERU")], "country_code int, country string")
    for _ in range(2):
        got = loading.load_supplier_batch(spark, root, incoming, countries)
        assert sorted(map(tuple, got.collect())) == [(8, "Acme", "PERU"), (9, "", None), (10, "Acme", "PERU")]
    assert tables.suppliers(spark, root).count() == 4
