"""Drop lines that recur across many documents, such as banners and licence lines.

Lines are exploded with their position and reduced to a 128-bit hash of their key
(outer ASCII white space stripped, A-Z lower-cased). A grouped count finds the keys
held by several documents; the largest document id keeps its lines. The positions to
drop go back to their documents, which are put together again by position. Only hashes
and positions are shuffled for the count, and a very common line is pre-aggregated in
every task. The list of repeated keys is checkpointed, so the join back to the lines has
a shuffle on both sides and adaptive execution can split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.text import ASCII_SPACE, ascii_lower, hash_pair, text_or_empty
from ledgerworks.session import ensure_checkpoint_dir

MIN_CHARS = 20
MIN_DOCS = 3


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` characters in at least ``min_docs`` documents keeps its
    lines only in the largest ``doc_id`` holding it. Null or empty text is one empty line and
    comes back empty; white space around a kept line is kept. Rows repeating a doc_id count
    as one document; rows without a doc_id count for nothing and stay whole. Input columns
    named ``n_lines`` or ``n_dropped`` are replaced, all others pass through.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .select("doc_id", "pos", ascii_lower(F.btrim("line", F.lit(ASCII_SPACE))).alias("key"))
             .where(F.char_length("key") >= min_chars))
    h1, h2 = hash_pair(F.col("key"))
    keyed = lines.select("doc_id", "pos", h1.alias("h1"), h2.alias("h2"))
    repeated = (keyed.groupBy("h1", "h2")
                .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_docs).drop("n").checkpoint())
    dropped = (keyed.join(repeated, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id").agg(F.collect_set("pos").alias("_dropped")))

    rest = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    split = docs.select(*[F.split(text_or_empty(), "\n").alias("text") if c == "text" else F.col(c)
                          for c in rest])
    joined = split.join(dropped, "doc_id", "left")
    count = F.size("text")
    # array_except on integers is a hash lookup and keeps the order of the positions.
    kept = F.array_except(F.sequence(F.lit(0), count - 1), F.col("_dropped"))
    text = (F.when(F.col("_dropped").isNull(), F.concat_ws("\n", "text"))
            .otherwise(F.concat_ws("\n", F.transform(kept, lambda p: F.col("text")[p]))))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in rest],
                         count.cast("long").alias("n_lines"),
                         F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: line counts and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
