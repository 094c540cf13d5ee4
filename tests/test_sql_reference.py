"""Each report against its reference SQL, run by DuckDB over the same Parquet tables.

A job ``name_job`` in a plans module is compared with the module's
``NAME_SQL`` constant, as unordered rows with the same column names.
"""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from ledgerworks.plans import (activity, archive, audits, components, costs, history, incoming, keys, loading,
                               orders, planning, rebalancing, reports, reset, rollups, snapshots, suppliers, valuation)
from ledgerworks.session import scratch_folder
from ledgerworks.sources import tables

MODULES = [activity, archive, audits, components, costs, history, incoming, loading, orders, planning, rebalancing,
           reports, rollups, snapshots, suppliers, valuation, tables]
TABLES = ["warehouses", "suppliers", "products", "stock_movements", "incoming_movements",
          "incoming_products", "incoming_warehouses", "open_order_lines"]


def _pairs():
    found = []
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                name = attr[:-4]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                if sql is not None:
                    found.append(pytest.param(getattr(module, attr), sql, id=name))
    return found


def _previews():
    def movements(spark, root):
        return loading.movement_batch(tables.read_table(spark, root, "incoming_movements"),
                                      tables.products(spark, root), tables.warehouses(spark, root),
                                      tables.movements(spark, root))

    def products(spark, root):
        return loading.product_batch(tables.read_table(spark, root, "incoming_products"),
                                     tables.products(spark, root))

    def warehouses(spark, root):
        return loading.warehouse_batch(tables.read_table(spark, root, "incoming_warehouses"),
                                       tables.warehouses(spark, root))

    def reset_ledger(spark, root):
        dimensions = [tables.read_table(spark, root, name) for name in ("warehouses", "products", "suppliers")]
        return reset.reset_ledger_tables(spark, scratch_folder(spark, "reset"), *dimensions, tables.movements(spark, root))

    def key_register(spark, root):
        delivered = [keys.delivered_product_codes(tables.read_table(spark, root, "incoming_products")),
                     keys.delivered_warehouse_names(tables.read_table(spark, root, "incoming_warehouses"))]
        return keys.register_all(spark, scratch_folder(spark, "keys"), tables.products(spark, root),
                                 tables.warehouses(spark, root), delivered).summary()

    def by_reference(spark, root):
        return tables.movements_by_reference(tables.movements(spark, root))

    return [pytest.param(reset_ledger, reset.RELOADED_LEDGER_SQL, id="reset_ledger"),
            pytest.param(key_register, keys.KEY_REGISTER_SQL, id="key_register"),
            pytest.param(by_reference, tables.MOVEMENTS_BY_REFERENCE_SQL, id="by_reference"),
            pytest.param(movements, loading.LOAD_MOVEMENT_BATCH_SQL, id="movement_batch"),
            pytest.param(products, loading.LOAD_PRODUCT_BATCH_SQL, id="product_batch"),
            pytest.param(warehouses, loading.LOAD_WAREHOUSE_BATCH_SQL, id="warehouse_batch")]


def _value(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(root):
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return c


@pytest.mark.parametrize("job,sql", _pairs() + _previews())
def test_matches_reference_sql(spark, root, con, job, sql):
    got = job(spark, root)
    expected = con.sql(sql)
    assert got.columns == expected.columns
    spark_rows = sorted((tuple(_value(v) for v in r) for r in got.collect()), key=_key)
    duck_rows = sorted((tuple(_value(v) for v in r) for r in expected.fetchall()), key=_key)
    assert spark_rows == duck_rows
