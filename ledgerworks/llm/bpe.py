"""Encode documents with a byte-level BPE vocabulary, each distinct word only once.

Documents are grouped into blocks. A block sends its distinct words, split by a hash of the
word, to the tasks that encode them; a word common to many blocks is encoded once there. The
ids come back to the block in the order the words were sent, and every document is put
together from them by position. So what is shuffled besides the texts is one entry per
distinct word and block, however often the word occurs. Decoding looks the ids up in the
table of token bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.llm.batches import by_text_size
from ledgerworks.llm.tokens import (default_ranks, encode_words, ids_of_texts, load_encoding, load_ranks,
                                    split_words)

#: Text bytes in a block; the memory of one task follows it.
BLOCK_BYTES = 20 << 20
_DECODED_IDS = 1 << 20
# A byte that UTF-8 never uses, between the words of a list.
_SEPARATOR = b"\xff"


def _free_memory() -> None:
    """Give back what Arrow keeps for later: several Python workers share an executor's memory."""
    pa.default_memory_pool().release_unused()


def _packed(data: bytes) -> bytes:
    return zstandard.compress(data, 9)


def _unpacked(data: pa.Scalar) -> bytes:
    return zstandard.decompress(data.as_py())


def _word_order(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each word, and an order by bucket and word that depends on nothing else."""
    bucket = np.fromiter((zlib.crc32(w) % buckets for w in words.to_pylist()), np.int64, len(words))
    by_word = pc.array_sort_indices(words).to_numpy()
    return bucket, by_word[np.argsort(bucket[by_word], kind="stable")]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, as an array.

    Null or empty text has no ids. Rows repeating a doc_id are encoded each. Other input
    columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    blocked = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    width = np.dtype("<u2" if max(load_ranks(ranks).values()) < 1 << 16 else "<i4")

    def send(group: pa.Table) -> pa.Table:
        words = split_words(group["text"].combine_chunks()).flatten().unique()
        bucket, order = _word_order(words, blocks)
        words = words.take(pa.array(order)).to_pylist()
        ends = np.searchsorted(bucket[order], np.arange(blocks + 1))
        rows = [(i, _packed(_SEPARATOR.join(words[a:b]))) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        _free_memory()
        return pa.table({"block": pa.array([group["block"][0].as_py()] * len(rows), pa.int64()),
                         "bucket": pa.array([i for i, _ in rows], pa.int64()),
                         "words": pa.array([x for _, x in rows], pa.binary())})

    def encode(group: pa.Table) -> pa.Table:
        words = pc.split_pattern(pa.array(map(_unpacked, group["words"]), pa.binary()), _SEPARATOR)
        coded = words.flatten().dictionary_encode()
        ids = encode_words(coded.dictionary, load_encoding(ranks)).take(coded.indices)
        sizes, at, values = pc.list_value_length(ids).to_numpy(), ids.offsets.to_numpy(), ids.values.to_numpy()
        ends = words.offsets.to_numpy()
        return pa.table({
            "block": group["block"], "bucket": group["bucket"],
            "sizes": pa.array([_packed(sizes[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.binary()),
            "ids": pa.array([_packed(values[at[a]:at[b]].astype(width).tobytes()) for a, b in zip(ends, ends[1:])], pa.binary())})

    def assemble(group: pa.Table, answers: pa.Table) -> pa.Table:
        words = split_words(group["text"].combine_chunks())
        coded = words.flatten().dictionary_encode()
        order = _word_order(coded.dictionary, blocks)[1]
        answers = answers.sort_by("bucket")
        sizes = np.frombuffer(b"".join(map(_unpacked, answers["sizes"])), np.int32)
        ids = np.frombuffer(b"".join(map(_unpacked, answers["ids"])), width).astype(np.int32)
        sent = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(ids))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        index = pa.array(place[coded.indices.to_numpy()])
        ids = ids_of_texts(words, index, sent)
        del words, coded, sent, index
        _free_memory()
        return pa.table({"doc_id": group["doc_id"], "ids": ids})

    kind = dict(docs.dtypes)["doc_id"]
    encoded = (blocked.groupBy("block").applyInArrow(send, "block long, bucket long, words binary")
               .groupBy("bucket").applyInArrow(encode, "block long, bucket long, sizes binary, ids binary"))
    return (blocked.groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(assemble, f"doc_id {kind}, ids array<int>"))


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` plus ``bytes``, what the token ids in ``ids`` stand for (null: none)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_ranks(ranks)
        tokens = pa.array(sorted(table, key=table.get), pa.binary())
        for batch in by_text_size(batches, "ids", _DECODED_IDS):
            ids = pc.fill_null(batch["ids"], pa.scalar([], pa.list_(pa.int32())))
            pieces = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy() - ids.offsets[0].as_py()),
                                              tokens.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.binary_join(pieces, b"")],
                                             [*batch.schema.names, "bytes"])
            del ids, pieces
            _free_memory()

    encoded = encoded.drop("bytes")
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("bytes", T.BinaryType())]))


def bpe_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: token count, a digest of its ids and a digest of the text decoded from them."""
    ranks = default_ranks()
    encoded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
