"""Pack documents into token sequences of fixed length, similar documents side by side.

Each document's tokens are counted into a hashed vector, which a fixed random projection
takes to three dimensions. Documents are range-sorted by their Hilbert key there and laid
end to end, so neighbours on the curve share sequences, and only the very last sequence of
the corpus is padded. Tokens are written once to the shared folder; the sort moves only
sizes and keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.batches import by_text_size
from ledgerworks.llm.curves import with_curve_key
from ledgerworks.llm.tokens import default_ranks, encode_texts, load_encoding, load_ranks
from ledgerworks.operators.numbering import running_totals
from ledgerworks.session import scratch_folder

SEQUENCE_TOKENS = 1024
_HASHED = 4096
_AXES = ["x0", "x1", "x2"]
_CURVE_BITS = 8
# Texts encoded together; more of them share more words, but take more memory.
_TEXT_BYTES = 12 << 20


def _encoded(docs: pa.RecordBatch, ranks: str, end: int, width: int, axes: np.ndarray) -> pa.RecordBatch:
    """The rows of ``tokenize`` for some documents."""
    coded = encode_texts(docs["text"], load_encoding(ranks))
    values, at = coded.values.to_numpy(), coded.offsets.to_numpy()
    places, ids = np.zeros((len(coded), len(axes[0]))), []
    for i, (a, b) in enumerate(zip(at, at[1:])):
        own = np.append(values[a:b], end)
        places[i] = np.bincount(own % _HASHED, minlength=_HASHED) @ axes / len(own)
        ids.append(own.astype(f"<u{width}").tobytes())
    return pa.RecordBatch.from_arrays(
        [docs["doc_id"], pa.array(ids, pa.binary()), pa.array(np.diff(at) + 1, pa.int64()),
         pa.array([width] * len(ids), pa.int32()), *[pa.array(x) for x in np.ascontiguousarray(places.T)]],
        ["doc_id", "ids", "n_tokens", "width", *_AXES])


def tokenize(docs: DataFrame, ranks: str, end: int = 0) -> DataFrame:
    """``doc_id``, its token ids with ``end`` after them, their count, and the projected vector."""
    width = 2 if max(end, max(load_ranks(ranks).values())) < 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = np.random.default_rng(11).standard_normal((_HASHED, len(_AXES)))
        for batch in by_text_size(batches, limit=_TEXT_BYTES):
            # Nothing of one batch is held while the next is encoded.
            yield _encoded(batch, ranks, end, width, axes)
            pa.default_memory_pool().release_unused()

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids binary, n_tokens long, width int, " + ", ".join(f"{x} double" for x in _AXES))


def pack(docs: DataFrame, ranks: str, length: int = SEQUENCE_TOKENS, end: int = 0) -> DataFrame:
    """One row per piece of a document: its tokens and their place in a sequence.

    ``ids`` are the piece's tokens as little-endian 32-bit integers, ``start`` the document's
    tokens before it, ``sequence_id`` and ``offset`` its place. Every document ends with the
    token ``end``, so null or empty text is one token. Rows repeating a doc_id are packed
    each. Other input columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_folder(spark, "tokens")
    (tokenize(docs, ranks, end).withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    tokens = spark.read.parquet(path)
    placed = running_totals(with_curve_key(tokens.select("row", "n_tokens", *_AXES), _AXES, _CURVE_BITS, "curve"),
                            ["curve", "row"], "n_tokens", "place").select("row", "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "ids", _TEXT_BYTES):
            rows = []
            for doc_id, data, width, place in zip(*[batch[c].to_pylist() for c in ("doc_id", "ids", "width", "place")]):
                ids = np.frombuffer(data, f"<u{width}").astype("<u4")
                ends = [*range(length - place % length, len(ids), length), len(ids)]
                for a, b in zip([0, *ends], ends):
                    rows.append((doc_id, a, b - a, ids[a:b].tobytes(), len(ids),
                                 (place + a) // length, (place + a) % length))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=names), preserve_index=False)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = dict(docs.dtypes)["doc_id"]
    return (tokens.select("row", "doc_id", "ids", "width").join(placed, "row")
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum in place of their tokens."""
    return pack(docs, default_ranks()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into sequences of 1024 tokens."""
    return packed_pieces(spark.read.parquet(f"{root}/documents.parquet"))
