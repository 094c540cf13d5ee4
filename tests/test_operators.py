"""Distributed building blocks against brute-force versions on small rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerworks.functions.text import order_number
from ledgerworks.operators import membership, sizing
from ledgerworks.operators.components import bipartite_components
from ledgerworks.operators.numbering import number_rows
from ledgerworks.operators.scans import ordered_scan


def test_ordered_scan_equals_plain_window(spark):
    rng = random.Random(7)
    data = []
    for i in range(1, 400):
        key = 1 if i % 3 else rng.randint(2, 5)  # one hot key
        data.append((key, rng.randint(0, 20), i, rng.randint(-10, 10)))
    data.append(data[5])  # an exact copy
    df = spark.createDataFrame(data, "k long, day int, id long, v long")
    got = ordered_scan(df, ["k"], "day", "id", {"run": ("sum", "v", True),
                                               "peak_before": ("max", "v", False)})
    w = Window.partitionBy("k").orderBy("day", "id")
    expected = df.dropDuplicates(["id"]).select(
        "id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("peak_before"))
    assert sorted(map(tuple, got.select("id", "run", "peak_before").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_ordered_scan_adds_tasks_for_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 2_000)
    rows = spark.range(200_000).select(F.floor(F.col("id") / 10**9).alias("k"), F.col("id").alias("day"), "id", F.lit(1).cast("long").alias("one"))
    got = ordered_scan(rows, ["k"], "day", "id", {"nth": ("sum", "one", True)}, size=200_000)
    assert got.where("nth = id + 1").count() == 200_000
    assert max(r[1] for r in got.groupBy(F.spark_partition_id()).count().collect()) < 15_000


def test_ordered_scan_with_a_constant_key(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.lit(0).alias("day"), "id", F.lit(1).cast("long").alias("one"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ordered_scan(rows, ["k"], "day", "id", {"nth": ("sum", "one", True)})
        assert got.where("nth = id + 1").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = number_rows(df, ["k"], "rank", start=100)
    pairs = sorted((r.k, r.rank) for r in got.collect())
    assert [r for _, r in pairs] == list(range(101, 601))


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for g, item in edges:
        by_group.setdefault(g, []).append(item)
        find(item)
    for items in by_group.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for item in parent:
        members.setdefault(find(item), set()).add(item)
    return {item: min(ms) for ms in members.values() for item in ms}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(g, rng.randint(1, 120)) for g in range(200) for _ in range(rng.randint(1, 3))]
    # A long chain: 500-501, 501-502, ... linked one group at a time.
    edges += [(1000 + i, 500 + i) for i in range(40)] + [(1000 + i, 501 + i) for i in range(40)]
    edges += [(5000, 900)]  # a product alone in its order
    df = spark.createDataFrame(edges, "g long, item long")
    got = {r.item: r.component_id for r in bipartite_components(df, "g", "item").collect()}
    assert got == _brute_components(edges)


def test_long_descending_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, 300 - i) for i in range(300)] + [(i + 1, 300 - i) for i in range(300)],
                                  "g long, item long")
    got = bipartite_components(chain, "g", "item").collect()
    assert len(got) == 300 and {r.component_id for r in got} == {1}


def test_order_numbers_of_any_length(spark):
    notes = ["Order #12", "order #12345678901234567890", "Order #" + "9" * 45, "order # 3", None]
    df = spark.createDataFrame([(n,) for n in notes], "reference_note string")
    assert [r[0] for r in df.select(order_number()).collect()] == [12, None, None, None, None]


def test_rows_are_kept_and_dropped_by_long_lists(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"text {i}") for i in [*range(3_000), 5, 6, None]], "id long, text string")
    ids = spark.range(0, 6_000, 5)
    listed = sorted(r.text for r in rows.collect() if r.id is not None and r.id % 5 == 0)
    others = sorted(r.text for r in rows.collect() if r.id is None or r.id % 5)
    for bits in (membership.MOST_BITS, 1):  # with one bit, every row may be listed
        monkeypatch.setattr(membership, "MOST_BITS", bits)
        assert sorted(r.text for r in membership.keep_listed(rows, ids, "id").collect()) == listed
        assert sorted(r.text for r in membership.drop_listed(rows, ids, "id").collect()) == others
    assert membership.drop_listed(rows, ids.limit(0), "id").count() == rows.count()


def test_few_unlisted_rows_are_shuffled(spark):
    rows, ids = spark.range(20_000), spark.range(0, 20_000, 50)
    assert membership._marked(rows, ids, "id").where("_listed").count() < 2_500
