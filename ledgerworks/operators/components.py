"""Connected components of large graphs, given as links between ids.

Two steps alternate until every id is linked to the smallest of its component alone; links that
come in that form need no round. The large star links every node above ``u`` to
the smallest neighbour of ``u``; the small star links the nodes below. Both keep the graph
connected and never add links, and the rounds grow with the logarithm of the longest chain,
whatever the order of its ids. Each step is a grouped minimum, which partial aggregation
keeps cheap for hot nodes, and a join. Links are checkpointed every round, so lineage stays
short and a lost executor costs one round at most. Links are few bytes each, so they are kept
in as many files as the cluster has cores, or more where a file would hold too many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.session import ensure_checkpoint_dir

#: Links in one file between rounds, about, where there are more than the cores hold.
LINKS_PER_FILE = 1_000_000


def _only_stars(links: DataFrame) -> bool:
    """Whether every id has either one link to a smaller id or only links to larger ones."""
    ends = links.select(F.col("hi").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("lo").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    counted = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return counted.where("down > 1 OR down = 1 AND up = 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component_id`` (smallest id reachable) for every id in a link.

    Links have no direction and may repeat; one with a null end counts for nothing, one from
    an id to itself only names the id.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    named = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    alone = named.where("hi = lo").select("hi", "lo")
    files = max(links.sparkSession.sparkContext.defaultParallelism, named.count() // LINKS_PER_FILE)
    stars = named.where("hi > lo").coalesce(files)
    while not _only_stars(stars):
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        below = large.join(lowest, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = below.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct().coalesce(files).checkpoint()
    roots = stars.select(F.col("lo").alias("hi"), "lo").distinct()
    return (stars.unionByName(roots).unionByName(alone).groupBy(F.col("hi").alias("id"))
            .agg(F.min("lo").alias("component_id")))


def bipartite_components(edges: DataFrame, group_col: str, item_col: str) -> DataFrame:
    """``item, component_id`` (smallest item id of its component) for every item in ``edges``.

    Items are linked when some group names both. Each item is linked to the smallest item of
    its group, so a group adds one link per item and not one per pair.
    """
    e = (edges.select(F.col(group_col).alias("g"), F.col(item_col).alias("item"))
         .where(F.col("g").isNotNull() & F.col("item").isNotNull()).distinct())
    links = e.join(e.groupBy("g").agg(F.min("item").alias("first")), "g")
    return connected_components(links, "item", "first").withColumnRenamed("id", item_col)
