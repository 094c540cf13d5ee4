"""Clean a corpus and pack it for training.

Documents without a recognisable language go, then lines repeated across documents, then all
but one of each group of near copies, then long passages that an earlier document has. What is
left is packed into token sequences. Every stage is written out and read again by the next.
Repeated rows count once, and every document has an id of its own from the first stage on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.jaccard import similar_documents
from ledgerworks.llm.language import UNKNOWN, identify_language, train_language_model
from ledgerworks.llm.line_dedup import drop_repeated_lines
from ledgerworks.llm.packing import packed_pieces
from ledgerworks.llm.substrings import remove_repeated_passages
from ledgerworks.operators.membership import drop_listed
from ledgerworks.session import ensure_checkpoint_dir, scratch_folder

#: Below this score the language was little more than a guess at both steps.
MIN_LANGUAGE_SCORE = 0.35


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns, with a new text and its length."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and text, each with a different id.

    Rows without an id, and all but one of the different texts under the same id, get a large id
    made from what they hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    made = lambda *held: F.lit(1 << 62) + F.xxhash64(*held).bitwiseAND(F.lit((1 << 62) - 1))
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made("text")))
    repeated = (docs.groupBy("doc_id").agg(F.count("*").alias("_rows"), F.min(F.xxhash64("text")).alias("_first"))
                .where("_rows > 1").checkpoint())
    if repeated.isEmpty():
        return docs
    again = docs.join(repeated, "doc_id")
    own = F.when(F.xxhash64("text") == F.col("_first"), F.col("doc_id")).otherwise(made("doc_id", "text"))
    return (docs.join(repeated, "doc_id", "left_anti")
            .unionByName(again.withColumn("doc_id", own).select(docs.columns).dropDuplicates(["doc_id"])))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, and documents that have no letters or fit none of the corpus's languages."""
    docs = with_own_ids(docs)
    found = identify_language(docs, train_language_model(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share from all but one of them."""
    return _with_text(drop_repeated_lines(docs), F.col("text"), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").checkpoint()
    return drop_listed(docs, others, "doc_id")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; characters cut in two go as well."""
    cut = remove_repeated_passages(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    whole = F.when(F.col("n_removed") > 0, F.replace(text, F.lit("�"), F.lit(""))).otherwise(text)
    return _with_text(cut, whole, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of tokens."""
    return packed_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_common_lines),
    ("near copies", keep_one_of_near_copies),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
