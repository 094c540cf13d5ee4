import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from ledgerworks import schema as S
from ledgerworks.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[4]").appName("ledgerworks-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def _d(text):
    return dt.date.fromisoformat(text)


def _m(mid, pid, wid, kind, qty, day, note=None, cost=None, supplier=None):
    return (mid, pid, wid, kind, qty, _d(day), note, cost, supplier)


SEED_WAREHOUSES = [(1, "Central Warehouse", "Nellore"), (2, "North Hub", "Hyderabad"),
                   (3, "South Hub", "Chennai")]
SEED_PRODUCTS = [
    (1, "P-1001", "Wireless Mouse", "Electronics", Decimal("450.00"), 20),
    (2, "P-1002", "Mechanical Keyboard", "Electronics", Decimal("2200.00"), 15),
    (3, "P-1003", "USB-C Cable 1m", "Accessories", Decimal("150.00"), 50),
    (4, "P-1004", "Laptop Stand", "Accessories", Decimal("900.00"), 10),
    (5, "P-1005", "27-inch Monitor", "Electronics", Decimal("14500.00"), 5),
]
SEED_MOVEMENTS = [
    _m(1, 1, 1, "IN", 100, "2026-01-05", "Initial stock"),
    _m(2, 1, 1, "OUT", 30, "2026-02-10", "Bulk order #A101"),
    _m(3, 2, 1, "IN", 60, "2026-01-08", "Initial stock"),
    _m(4, 2, 2, "IN", 40, "2026-01-15", "Transfer-in"),
    _m(5, 2, 1, "OUT", 20, "2026-03-02", "Retail sale batch"),
    _m(6, 3, 1, "IN", 300, "2026-01-05", "Initial stock"),
    _m(7, 3, 1, "OUT", 150, "2026-02-20", "Online orders Feb"),
    _m(8, 3, 3, "IN", 100, "2026-01-20", "Initial stock"),
    _m(9, 4, 2, "IN", 50, "2026-01-10", "Initial stock"),
    _m(10, 4, 2, "OUT", 45, "2026-03-15", "Corporate order"),
    _m(11, 5, 1, "IN", 20, "2026-01-12", "Initial stock"),
    _m(12, 5, 1, "OUT", 17, "2026-02-28", "Office setup batch"),
    _m(13, 5, 3, "IN", 10, "2026-01-25", "Initial stock"),
]

# Edge cases: unmoved products, stock exactly at its level through a
# future-dated receipt, same-day netting to zero, overdraft, shared names,
# unknown warehouse, product and type, and 32-bit extremes.
EDGE_WAREHOUSES = [(1, "Alpha", "Oslo"), (2, "Beta", None), (3, "Idle", "Lima")]
EDGE_PRODUCTS = [
    (1, "E-1", "Bolt", None, Decimal("1.00"), 10),
    (2, "E-2", "Nut", "Parts", Decimal("1.00"), 0),
    (3, "E-3", "Washer", "Parts", Decimal("1.00"), 10),
    (4, "E-4", "Gear", "Parts", Decimal("1.00"), 10),
    (5, "E-5", "Gear", "Parts", Decimal("1.00"), 10),
    (6, "E-6", "Shaft", "Parts", Decimal("1.00"), 10),
    (7, "E-7", "Spring", "Parts", Decimal("1.00"), 10),
    (8, "E-8", "Pin", "Parts", Decimal("1.00"), 10),
    (9, "E-9", "Clip", "Parts", Decimal("1.00"), 10),
]
EDGE_MOVEMENTS = [
    _m(1, 3, 1, "IN", 10, "2999-01-01"),
    _m(13, 4, 1, "OUT", 5, "2026-01-02"),
    _m(3, 4, 1, "OUT", 5, "2026-01-02"),
    _m(2, 4, 1, "IN", 10, "2026-01-02", "delivery"),
    _m(4, 5, 1, "OUT", 7, "2026-01-03"),
    _m(5, 6, 2, "IN", 6, "2026-01-04"),
    _m(6, 6, 1, "IN", 6, "2026-01-04"),
    _m(7, 7, 1, "IN", 4, "2026-01-05"),
    _m(8, 7, 99, "IN", 20, "2026-01-05"),
    _m(9, 8, 1, "IN", 2147483647, "2026-01-06"),
    _m(10, 8, 1, "OUT", -2147483648, "2026-01-06"),
    _m(11, 99, 1, "IN", 1, "2026-01-07"),
    _m(12, 9, 1, "MOVE", 3, "2026-01-08"),
]


@pytest.fixture(scope="session")
def seed(spark):
    return (spark.createDataFrame(SEED_MOVEMENTS, S.STOCK_MOVEMENTS),
            spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS),
            spark.createDataFrame(SEED_WAREHOUSES, S.WAREHOUSES))


@pytest.fixture(scope="session")
def edge(spark):
    return (spark.createDataFrame(EDGE_MOVEMENTS, S.STOCK_MOVEMENTS),
            spark.createDataFrame(EDGE_PRODUCTS, S.PRODUCTS),
            spark.createDataFrame(EDGE_WAREHOUSES, S.WAREHOUSES))


def rows(df):
    return [tuple(r) for r in df.collect()]
