from pyspark.sql import functions as F

from ledgerworks.llm.sharding import shard_along_curve


def test_sources_that_begin_alike_are_kept_apart(spark):
    """Most shards hold few of the made-up sources, so a reader of one source can skip the others."""
    source = F.concat(F.lit("https://archive.example.org/crawl/2024/part-"), (F.col("id") % 16).cast("string"))
    rows = spark.range(3_200).select("id", F.when(F.col("id") % 50 > 0, source).alias("source"),
                                     (F.hash("id") % 1_000).alias("size"), F.lit(1).alias("shard"))
    placed = shard_along_curve(rows, ["source", "size"], ["id"], n_shards=16).cache()
    shards = placed.groupBy("shard").agg(F.count("*").alias("rows"), F.countDistinct("source").alias("sources")).collect()
    assert [r["rows"] for r in shards] == [200] * 16 and sorted(placed.columns) == ["id", "shard", "size", "slot", "source"]
    assert sum(r.sources for r in shards) <= 16 * 6
    assert placed.select("id").distinct().count() == 3_200
    placed.unpersist()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "id long, source string, size long")
    assert shard_along_curve(empty, ["source", "size"], ["id"]).collect() == []
