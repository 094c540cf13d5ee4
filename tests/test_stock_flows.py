"""Transfers, recalls, costs and lookups against plain versions on small data."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerworks import schema as S
from ledgerworks.plans.extracts import ledger_extract_changes
from ledgerworks.plans.names import similar_product_names
from ledgerworks.plans.rebalancing import supplier_recall_trace
from ledgerworks.plans.transfers import transfer_pairs
from ledgerworks.sources import tables
from ledgerworks.streaming import transfers

TRANSFERS = S.T.StructType([*S.STOCK_MOVEMENTS.fields[:1], S.T.StructField("transfer_id", S.T.LongType()),
                            *S.STOCK_MOVEMENTS.fields[1:6]])


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_similar_names_equal_all_pairs(spark, most):
    pick = random.Random(5)
    names = ["", "a", "B", "é", "xy", " Bolt M8", "bolt m8 ", "bolt m6", "😀 bolt", "x" * 150, "x" * 148 + "yz"]
    names += ["".join(pick.choice("abé ") for _ in range(pick.randint(0, 9))) + "." for _ in range(80)]
    products = spark.createDataFrame([(n,) for n in names], "product_name string")
    plain = defaultdict(int)
    for n in names:
        plain[n.strip().lower()] += 1
    expected = {(a, b, distance(a, b), plain[a], plain[b]) for a in plain for b in plain
                if a.encode() < b.encode() and distance(a, b) <= most}
    got = [tuple(r) for r in similar_product_names(products, most).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_signatures_of_names_are_not_broadcast(spark, capsys):
    similar_product_names(spark.createDataFrame([("bolt m8",), ("bolt m6",)], "product_name string")).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def moved(spark):
    """Made-up transfers among five warehouses, some back to where they came from."""
    pick, rows = random.Random(9), []
    for transfer in range(120):
        product, day = pick.randint(1, 3), dt.date(2026, 1, 1) + dt.timedelta(pick.randint(0, 90))
        a, b = pick.sample(range(1, 6), 2)
        rows.append((len(rows), transfer, product, a, "OUT", pick.randint(1, 9), day))
        if pick.random() < 0.8:
            rows.append((len(rows), transfer, product, b, "IN", pick.randint(0, 9), day + dt.timedelta(pick.randint(-3, 30))))
    return spark.createDataFrame(rows + rows[:5], TRANSFERS)


def test_recall_equals_a_plain_trace(spark, moved):
    pick, day = random.Random(2), dt.date(2026, 1, 1)
    rows = [(i, pick.randint(1, 3), pick.randint(1, 6), pick.choice(["IN", "IN", "OUT"]), pick.randint(0, 20),
             day + dt.timedelta(pick.randint(0, 60)), None, None, pick.choice([None, 1, 2, 3])) for i in range(14)]
    ledger = spark.createDataFrame(rows + rows[:3], S.STOCK_MOVEMENTS)
    direct, first = defaultdict(int), {}
    for _, product, place, kind, units, on, _, _, supplier in rows:
        if kind == "IN" and units > 0 and supplier:
            direct[supplier, product, place] += units
            first[supplier, product, place] = min(on, first.get((supplier, product, place), on))
    pairs = [r for r in transfer_pairs(moved).collect() if r.received_quantity > 0]
    units = None
    while units is None or changed:
        changed, units = False, defaultdict(int)
        for (supplier, product, place), since in list(first.items()):
            for r in pairs:
                if (r.product_id, r.from_warehouse_id) == (product, place) and since <= r.sent_date:
                    to, arrival = (supplier, product, r.to_warehouse_id), max(r.sent_date, r.received_date)
                    units[to] += r.received_quantity
                    if arrival < first.get(to, dt.date.max):
                        first[to], changed = arrival, True
    supplied = defaultdict(int)
    for (supplier, product, _), n in direct.items():
        supplied[supplier, product] += n
    expected = {(*k, on, direct.get(k, 0), units[k], min(direct.get(k, 0) + units[k], supplied[k[:2]])) for k, on in first.items()}
    assert {tuple(r) for r in supplier_recall_trace(ledger, moved).collect()} == expected
    assert any(n == 0 for *_, n, _, _ in expected)


def test_overdue_transfers_are_reported_once_across_a_restart(spark, moved, tmp_path):
    rows = sorted({tuple(r) for r in moved.collect()}, key=lambda r: (r[6], r[0]))
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    for part in range(3):
        slice_ = rows[part * len(rows) // 3:(part + 1) * len(rows) // 3]
        spark.createDataFrame(slice_ + slice_[:2], TRANSFERS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(TRANSFERS).parquet(source)
        transfers.start_overdue_transfers(stream, out, state, days=10, available_now=True).awaitTermination()
    last = rows[-1][6]
    expected = {r[0] for r in rows if r[4] == "OUT" and r[6] + dt.timedelta(10) < last and not any(
        o[4] == "IN" and o[1:3] == r[1:3] and o[6] <= r[6] + dt.timedelta(10) for o in rows)}
    got = [r.movement_id for r in transfers.read_overdue(spark, out).collect()]
    assert expected and sorted(got) == sorted(expected)


def test_equal_ranges_are_not_compared(spark):
    old = spark.range(40_000).select(F.col("id").alias("movement_id"), F.lit(None).cast("string").alias("a"), (F.col("id") % 7).alias("b"))
    new = (old.where("movement_id != 5").withColumn("a", F.when(F.col("movement_id") == 6, "x"))
           .unionByName(spark.createDataFrame([(99_999, None, None)], old.schema)))
    assert sorted(map(tuple, ledger_extract_changes(old, new).collect())) == [
        (5, "delete", None, 5), (6, "update", "x", 6), (99_999, "insert", None, None)]
    assert ledger_extract_changes(old, old).collect() == []
    moved = old.withColumn("a", F.col("b").cast("string")).withColumn("b", F.lit(None).cast("long"))
    assert ledger_extract_changes(old, moved, width=64).count() == 40_000


def test_lookup_by_reference_skips_row_groups(spark, tmp_path):
    path = str(tmp_path / "ledger")
    row = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in S.STOCK_MOVEMENTS.fields])
    ledger = (spark.range(0, 200_000, 1, 8).select("id", row.alias("row")).select("id", "row.*")
              .withColumn("movement_id", F.col("id")).withColumn("reference_note", F.concat(F.lit("PO-"), F.hash("id").cast("string")))
              .drop("id"))
    tables.write_referenced_ledger(ledger, path)
    wanted = ledger.where("movement_id = 77").first().reference_note
    stored = spark.read.schema(S.STOCK_MOVEMENTS).parquet(path)

    def rows_read(note):
        found = stored.where(F.col("reference_note") == note)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = found._jdf.queryExecution().executedPlan()
        found._jdf.queryExecution().toRdd().count()
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        return plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    assert [r.movement_id for r in tables.movements_by_reference(stored, wanted).collect()] == [77]
    assert 0 < rows_read(wanted) <= 50_000 and rows_read("PO-5 ") == 0
