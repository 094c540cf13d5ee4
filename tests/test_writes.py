"""Jobs that write: dated partitions, balance merges, streams, mixed-schema and JDBC reads."""

import datetime as dt
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.plans import merge, reports, snapshots
from ledgerworks.sources import tables
from ledgerworks.streaming import loader, stock

from conftest import SEED_MOVEMENTS, SEED_PRODUCTS, SEED_WAREHOUSES, rows


def test_snapshot_rerun_replaces_only_its_date(spark, seed, tmp_path):
    m, _, _ = seed
    path = str(tmp_path / "snapshots")
    snapshots.write_stock_snapshot(m, path, "2026-01-31")
    snapshots.write_stock_snapshot(m, path, "2026-02-28")
    snapshots.write_stock_snapshot(m.where("movement_id <> 1"), path, "2026-01-31")
    stored = spark.read.schema(snapshots.SNAPSHOT_SCHEMA).parquet(path)
    jan = {(r.product_id, r.warehouse_id): r.stock
           for r in stored.where(F.col("snapshot_date") == dt.date(2026, 1, 31)).collect()}
    feb = {(r.product_id, r.warehouse_id): r.stock
           for r in stored.where(F.col("snapshot_date") == dt.date(2026, 2, 28)).collect()}
    assert (1, 1) not in jan and jan[(3, 1)] == 300
    assert feb[(1, 1)] == 70 and feb[(3, 1)] == 150


def test_alert_rerun_replaces_only_its_date(spark, seed, tmp_path):
    m, p, _ = seed
    path = str(tmp_path / "alerts")
    snapshots.write_low_stock_alert(m, p, path, "2026-03-01")
    snapshots.write_low_stock_alert(m.where("movement_id <> 10"), p, path, "2026-03-02")
    again = snapshots.write_low_stock_alert(m, p, path, "2026-03-02")
    assert rows(again) == [(dt.date(2026, 3, 2), "P-1004", "Laptop Stand", 10, 5)]
    stored = spark.read.schema(snapshots.ALERT_SCHEMA).parquet(path)
    assert stored.count() == 2


def test_merge_twice_is_a_no_op(spark, seed, tmp_path):
    m, _, _ = seed
    path = str(tmp_path / "balances")
    assert merge.merge_increment(spark, path, m.where("movement_id <= 6"), "a")
    assert merge.merge_increment(spark, path, m.where("movement_id > 6"), "b")
    assert not merge.merge_increment(spark, path, m.where("movement_id > 6"), "b")
    got = {(r.product_id, r.warehouse_id): (r.current_stock, r.movements, r.last_movement_id)
           for r in merge.read_balances(spark, path).collect()}
    assert got[(1, 1)] == (70, 2, 2) and got[(5, 1)] == (3, 2, 12) and len(got) == 8


def _write_parts(df, folder, parts):
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_summary_resumes_without_double_counting(spark, seed, tmp_path):
    m, p, w = seed
    source, out, ckpt = (str(tmp_path / n) for n in ("ledger", "out", "ckpt"))
    # A retried append stores movement 2 twice, in two different files.
    _write_parts(m, source, ["movement_id <= 5"])
    q = stock.start_stock_summary(stock.ledger_stream(spark, source, 1), p, w, out, ckpt, True)
    q.awaitTermination()
    _write_parts(m, source, ["movement_id > 5", "movement_id = 2"])
    q = stock.start_stock_summary(stock.ledger_stream(spark, source, 1), p, w, out, ckpt, True)
    q.awaitTermination()
    got = stock.read_published(spark, out, reports.stock_summary(m, p, w).schema)
    assert sorted(rows(got)) == sorted(rows(reports.stock_summary(m, p, w)))


def test_streaming_low_stock_counts_unmoved_products(spark, edge, tmp_path):
    m, p, _ = edge
    source, out, ckpt = (str(tmp_path / n) for n in ("ledger", "out", "ckpt"))
    _write_parts(m, source, ["movement_id <= 6", "movement_id > 6"])
    q = stock.start_low_stock(stock.ledger_stream(spark, source, 1), p, out, ckpt, True)
    q.awaitTermination()
    got = stock.read_published(spark, out, reports.low_stock(m, p).schema)
    assert sorted(rows(got)) == sorted(rows(reports.low_stock(m, p)))


def test_stream_loader_resumes_and_skips_late_copies(spark, tmp_path):
    root = str(tmp_path / "ledger")
    spark.createDataFrame(SEED_PRODUCTS, S.PRODUCTS).write.parquet(tables.table_path(root, "products"))
    spark.createDataFrame(SEED_WAREHOUSES, S.WAREHOUSES).write.parquet(tables.table_path(root, "warehouses"))
    spark.createDataFrame(SEED_MOVEMENTS, S.STOCK_MOVEMENTS).write.parquet(
        tables.table_path(root, "stock_movements"))
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    lines = spark.createDataFrame([
        (1, 1, t1, "1", "1", "IN", "5", "2026-02-28", None, None, None),
        (1, 2, t1, "2", "1", "OUT", "ten", "2026-02-28", None, None, None),
        (2, 1, t2, "3", "2", "OUT", "4", "2026-03-01", "Order #7", None, None),
    ], S.INCOMING_MOVEMENTS)
    source, ckpt = str(tmp_path / "incoming"), str(tmp_path / "ckpt")
    _write_parts(lines, source, ["batch_id = 1"])
    loader.start_movement_loader(spark, root, loader.incoming_stream(spark, source), ckpt, True).awaitTermination()
    # After a stop: the next batch arrives, and so does a copy of batch 1.
    _write_parts(lines, source, ["batch_id = 2", "batch_id = 1"])
    loader.start_movement_loader(spark, root, loader.incoming_stream(spark, source), ckpt, True).awaitTermination()
    got = sorted((r.movement_id, r.product_id, r.quantity) for r in loader.loaded_rows(spark, root).collect())
    assert got == [(14, 1, 5), (15, 3, 4)]
    assert tables.movements(spark, root).count() == 15


def test_mixed_schema_ledger(spark, seed, tmp_path):
    m, _, _ = seed
    folder = str(tmp_path / "ledger")
    m.where("movement_id < 7").select(*S.MOVEMENT_BASE_COLUMNS).write.mode("append").parquet(folder)
    m.where("movement_id >= 7").write.mode("append").parquet(folder)
    got = tables.read_ledger_folder(spark, folder)
    assert got.count() == 13 and got.columns == S.STOCK_MOVEMENTS.fieldNames()
    bad = str(tmp_path / "bad")
    m.write.parquet(bad)
    m.select(*[F.col(c).cast("string") if c == "quantity" else F.col(c) for c in m.columns]) \
        .write.mode("append").parquet(bad)
    with pytest.raises(tables.SchemaMismatch, match="quantity"):
        tables.read_ledger_folder(spark, bad)


def test_create_tables_then_load_from_empty(spark, tmp_path):
    root = str(tmp_path / "ledger")
    tables.create_ledger_tables(spark, root)
    with pytest.raises(Exception):
        tables.create_ledger_tables(spark, root)
    counts = {r.table_name: r.rows for r in tables.read_ledger_tables(spark, root).collect()}
    assert counts == {"warehouses": 0, "products": 0, "stock_movements": 0, "suppliers": 0}
    at = dt.datetime(2026, 3, 1)
    lines = spark.createDataFrame([(1, 1, at, "Central Warehouse", "Nellore"),
                                   (1, 2, at, "North Hub", "Hyderabad")], S.INCOMING_WAREHOUSES)
    from ledgerworks.plans import loading
    got = sorted((r.warehouse_id, r.warehouse_name) for r in
                 loading.load_warehouse_batch(spark, root, lines).collect())
    assert got == [(1, "Central Warehouse"), (2, "North Hub")]


def test_clustered_ledger_spreads_a_hot_product_and_serves_lookups(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    m, p, w = tables.movements(spark, root), tables.products(spark, root), tables.warehouses(spark, root)
    path = str(tmp_path / "clustered")
    tables.write_clustered_ledger(m, path, files=40)  # about 125 rows a file; the hot product has ~500
    clustered = spark.read.schema(S.STOCK_MOVEMENTS).parquet(path)
    assert sorted(rows(clustered)) == sorted(rows(m))
    spans = sorted((r[0], r[1]) for r in clustered.groupBy(F.input_file_name())
                   .agg(F.min("product_id"), F.max("product_id")).select("min(product_id)", "max(product_id)")
                   .collect())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    hot_files = clustered.where("product_id = 1").select(F.input_file_name()).distinct().count()
    assert hot_files >= 2
    code = p.where("product_id = 1").first()["product_code"]
    history = reports.movement_history(clustered, p, w, code)
    assert rows(history) == rows(reports.movement_history(m, p, w, code))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id), In(product_id, [1])]" in plan \
        or "EqualTo(product_id,1)" in plan


def test_read_ledger_tables_refuses_wrong_column_type(spark, seed, tmp_path):
    m, p, w = seed
    root = str(tmp_path / "ledger")
    w.write.parquet(tables.table_path(root, "warehouses"))
    p.withColumn("reorder_level", F.col("reorder_level").cast("string")).write.parquet(
        tables.table_path(root, "products"))
    with pytest.raises(tables.SchemaMismatch, match="reorder_level"):
        tables.read_checked(spark, root, "products")


def test_missing_table_is_named_as_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables.verify_schema(spark, str(tmp_path / "absent.parquet"), "products", S.PRODUCTS)
