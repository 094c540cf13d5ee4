"""Near-duplicate vectors: every link between vectors of the same label, however large the table.

Each vector lives in the cell of its nearest centroid, and cells with many vectors of a label
are split into blocks. A vector visits another cell only if a vector within the range can live
there: the planes halfway between centroids show which cells are too far away. Of two blocks
one visits the other, so no pair is missed and none is compared twice. Single precision decides
clear cases, double precision the close ones. Equal vectors are one vector until the end.

Links never leave their task as pairs: each vector sends how many it has and the smallest
vector that it reaches. Where centroids part the vectors badly, the work grows with the square
of a label's size, in tasks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.operators.components import connected_components
from ledgerworks.session import ensure_checkpoint_dir

MIN_COSINE = 0.93
#: Share of a sample's links that a job must find; what is left is for rounding at the limit.
MIN_RECALL = 0.999
#: Distinct vectors of a label that live in one block, about; also those expected for one centroid.
BLOCK_ROWS = 4_096
#: Blocks whose vectors visit a block in one task, about.
_VISITORS = 16
_QUERIES = 512
# Cosines computed in double precision at once, and how close to the limit they are needed.
_EXACT = 1 << 15
_CLOSE = 1e-5


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(x: np.ndarray, copies: np.ndarray, lives: np.ndarray, ask: np.ndarray,
            least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between the vectors that ``ask`` and those that live here.

    For each vector the copies of all that it links to, and the first one that links reach.
    """
    here, single = np.flatnonzero(lives), x.astype(np.float32)
    others, first = np.zeros(len(x), np.int64), np.arange(len(x))
    for a in range(0, len(ask), _QUERIES):
        q = ask[a:a + _QUERIES]
        cosine = single[q] @ single[here].T
        near = cosine >= least
        close = np.nonzero(np.abs(cosine - least) < _CLOSE)
        for i in range(0, len(close[0]), _EXACT):
            r, c = close[0][i:i + _EXACT], close[1][i:i + _EXACT]
            near[r, c] = (x[q[r]] * x[here[c]]).sum(axis=1) >= least
        near &= q[:, None] != here
        others[q] += near @ copies[here]
        visits = ~lives[q]
        others[here] += copies[q[visits]] @ near[visits]
        for i in np.flatnonzero(near.any(axis=1)):
            reached = np.append(first[here[near[i]]], first[q[i]])
            if reached.min() < reached.max():
                first[np.isin(first, reached)] = reached.min()
    return others, first


def _usable(embedding: str) -> Column:
    """Not null, no null or non-finite part, and not all zero."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.forall(embedding, finite) & F.exists(embedding, lambda v: v != 0)


def _centroids(distinct: DataFrame, count: int) -> np.ndarray:
    """About ``count`` of the vectors, spread by a few rounds of k-means over a bounded sample."""
    share = min(1.0, 20 * count / max(distinct.count(), 1))
    rows = (distinct.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
            .select("rep", "embedding").toPandas().sort_values("rep"))
    x = np.stack(rows["embedding"].to_numpy()).astype(float) if len(rows) else np.zeros((0, 1))
    x /= np.linalg.norm(x, axis=1, keepdims=True) if len(x) else 1
    centers = x[:: max(1, len(x) // count)][:count]
    for _ in range(5):
        nearest = np.argmax(x @ centers.T, axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 0, sums / np.maximum(size, 1e-12), centers)
    return centers


def near_links(distinct: DataFrame, least: float = MIN_COSINE, block: int = BLOCK_ROWS) -> DataFrame:
    """``rep, others, first`` for vectors with links (``rep, label, embedding, copies``), by task.

    ``others`` counts the copies of the vectors of its label within the range, each in one
    task only; ``first`` is the smallest ``rep`` that links reach in the task. All vectors must
    have the same length.
    """
    total = distinct.count()
    if not total:
        return distinct.select("rep", F.col("copies").alias("others"), F.col("rep").alias("first"))
    labels = distinct.select("label").distinct().count()
    centers = _centroids(distinct, int(total / labels // block) + 1)
    reach = np.sqrt(max(2 - 2 * least, 0)) + 1e-6

    @F.pandas_udf("home int, cells array<int>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_numpy()).astype(float)
        to = x / np.linalg.norm(x, axis=1, keepdims=True) @ centers.T
        home = np.argmax(to, axis=1)
        squares = (centers ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[home][:, None] + squares - 2 * centers[home] @ centers.T, 0))
        # A vector of another cell is on the far side of the plane between the two centroids.
        may = to.max(axis=1, keepdims=True) - to <= reach * apart + 1e-6
        return pd.DataFrame({"home": home.astype(np.int32), "cells": [np.flatnonzero(m).astype(np.int32) for m in may]})

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("rep")
        ids, lives = group["rep"].to_numpy(), group["lives"].to_numpy()
        ask = np.flatnonzero(~lives | (group["visitors"][0].as_py() == 0))
        others, first = _linked(_matrix(group["embedding"]), group["copies"].to_numpy(), lives, ask, least)
        return pa.table({"rep": ids, "others": others, "first": ids[first]}).filter(pa.array(others > 0))

    placed = distinct.withColumn("p", place("embedding")).select(*distinct.columns, "p.home", "p.cells").checkpoint()
    # Only cells and labels that need splitting are listed, so both lists stay short.
    split = lambda keys, rows, name: F.broadcast(
        placed.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias(name)).where(F.col(name) > 1))
    blocks, parts = split(["label", "home"], block, "blocks"), split(["label"], _VISITORS * block, "parts")
    some = lambda name: F.coalesce(name, F.lit(1))
    dealt = (placed.join(blocks, ["label", "home"], "left").join(parts, "label", "left")
             .withColumn("own", F.pmod(F.xxhash64("rep"), some("blocks"))).drop("blocks")
             .withColumn("cell", F.explode("cells")).drop("cells")
             .join(blocks.withColumnRenamed("home", "cell"), ["label", "cell"], "left")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), some("blocks") - 1))))
    home, other = F.struct(F.col("home"), F.col("own")), F.struct(F.col("cell"), F.col("block"))
    even = (F.col("home") + F.col("own") + F.col("cell") + F.col("block")) % 2 == 0
    last = some("parts") - 1
    dealt = (dealt.withColumn("lives", home == other).where(F.col("lives") | ((home < other) == even))
             .withColumn("visitors", F.explode(F.when(F.col("lives"), F.sequence(F.lit(0).cast("long"), last))
                                               .otherwise(F.array(F.pmod(F.xxhash64("rep", F.lit(1)), last + 1))))))
    return (dealt.select("label", "cell", "block", "visitors", "lives", "rep", "embedding", "copies")
            .groupBy("label", "cell", "block", "visitors").applyInArrow(compare, "rep long, others long, first long"))


def near_duplicate_vectors(vectors: DataFrame, least: float = MIN_COSINE, block: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for rows of ``vec_id, embedding, label``.

    Vectors link if their labels are equal and their cosine is ``least`` or more. Null labels,
    and vectors that are null, zero or hold a null or non-finite part, link with nothing.
    ``component_id`` is the smallest id reachable by links; only that vector is ``kept``. Ids
    must be unique integers. Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    good = v.where(F.col("label").isNotNull() & _usable("embedding"))
    distinct = (good.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
                .checkpoint())
    links = near_links(distinct, least, block).checkpoint()
    linked = links.groupBy("rep").agg(F.sum("others").alias("others"))
    found = (connected_components(links.where("rep > first"), "rep", "first")
             .select(F.col("id").alias("rep"), "component_id"))
    known = (distinct.join(linked, "rep", "left").join(found, "rep", "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "rep").alias("component_id")))
    placed = good.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return (v.select("vec_id").join(placed, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_recall(vectors: DataFrame, result: DataFrame, least: float = MIN_COSINE, sample: int = 200) -> float:
    """The share of all true links of a bounded sample of vectors that ``result`` counts."""
    good = vectors.where(F.col("label").isNotNull() & _usable("embedding")).select("vec_id", "embedding", "label")
    asked = good.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    if asked.empty:
        return 1.0
    x = np.stack(asked["embedding"].to_numpy()).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = asked["label"].to_numpy()

    def count(batches):
        for batch in batches:
            near = (_matrix(batch["embedding"]) @ x.T >= least) & (np.array(batch["label"])[:, None] == labels)
            yield pa.RecordBatch.from_arrays([pa.array([int(near.sum())])], ["n"])

    true = good.mapInArrow(count, "n long").agg(F.sum("n")).first()[0] - len(asked)
    ids = vectors.sparkSession.createDataFrame([(int(i),) for i in asked["vec_id"]], "vec_id long")
    found = result.join(F.broadcast(ids), "vec_id").agg(F.sum("n_links")).first()[0]
    return found / true if true else 1.0


def vector_near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors, with the links of a sample counted again."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    found = near_duplicate_vectors(vectors).checkpoint()
    recall = link_recall(vectors, found)
    if recall < MIN_RECALL:
        raise RuntimeError(f"only {recall:.1%} of the links of a sample of vectors were found")
    return found
