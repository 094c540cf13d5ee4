"""Product names that differ by a character or two, which may be misspellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.text import normalized_name
from ledgerworks.sources import tables


def _without_one(text: Column) -> Column:
    """``text`` with each of its characters left out in turn."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1),
                                                  F.substring(text, i + 1, F.char_length(text))))


def similar_product_names(products: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different normalized names at an edit distance of ``max_distance`` or less.

    Two such names become equal when at most that many characters are left out of each. So every
    name signs with all it can become that way, and only names that share a signature are
    compared. Few others share one, so the work follows the number of pairs found. A name has as
    many signatures as it has choices of characters: about 200 for a usual one, and some 11,000
    for the longest allowed. There are far more of them than names, so both sides of the join are
    shuffled and sorted; a copy for every task would not fit.
    """
    # A number of tasks is given, since few names would otherwise be signed in a single one.
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = (products.select(normalized_name().alias("name")).where("name IS NOT NULL")
             .repartition(tasks, "name").groupBy("name").agg(F.count("*").alias("products")))
    variants = F.array("name")
    for _ in range(max_distance):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, _without_one))))
    signed = names.select("name", "products", F.explode(F.transform(variants, lambda v: F.xxhash64(v))).alias("signature"))
    pairs = (signed.alias("a").hint("merge").join(signed.alias("b").hint("merge"), "signature").where("a.name < b.name")
             .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                     F.col("a.products").alias("products_a"), F.col("b.products").alias("products_b")).distinct())
    return (pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= max_distance)
            .select("name_a", "name_b", "distance", "products_a", "products_b"))


def similar_product_names_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_product_names(tables.products(spark, root))
