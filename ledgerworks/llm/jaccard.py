"""Groups of documents whose word shingles overlap by a given Jaccard similarity.

Two similar sets of about the same size differ in a bounded number of elements. So when the
hash domain is cut into a few more parts than that bound, some part holds exactly the same
elements in both, and the hash of that part is a signature they share. Sizes are handled in
bands, each with its own number of parts; a set also signs in the band of the largest set it
can be similar to. No similar pair can be missed.

Of equal sets only the first document is signed. Signatures travel packed by hash bucket, and
only groups of documents that share one leave the bucket. Signatures that very many documents
share are found in a sample and grouped by Spark instead, so no bucket grows with them. Similar sets even share many signatures, at
least ``need`` of them. So a document with fewer drops out, and the others can leave their
largest groups up to that number: the smallest group of a similar pair always keeps both. That
removes documents that merely have a common passage. In each group everything is first compared
with one member, then with a few more where that leaves several components, and then pairs still
in different components are compared. So a large group of near copies costs about one comparison
per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.llm.batches import by_text_size
from ledgerworks.llm.shingles import mix, shingle_sets
from ledgerworks.operators.components import connected_components
from ledgerworks.operators.membership import drop_listed, keep_listed
from ledgerworks.session import ensure_checkpoint_dir, scratch_folder

#: Signatures that one bucket holds, about.
BUCKET_SIGNATURES = 1_500_000
#: Members of a group that all others are compared with, in turn: one, then some more where that
#: did not connect the group.
PARTNERS = (1, 8)
#: Documents with one signature from which on it has no place in a bucket, about.
FREQUENT = 100_000
#: Copies up to this number are sent to every task, so that the texts stay where they are.
_FEW_COPIES = 500_000
SKETCH = [f"s{i}" for i in range(16)]
_BAND_RATIO = 1.6


class SignatureScheme:
    """The parts that sets of each size are cut into, for a similarity of ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        # Of two sets with sizes a and b, at most this share of a + b lies in only one.
        self.apart = (100 - percent) / (100 + percent)

    @lru_cache(maxsize=None)
    def band(self, size: int) -> tuple[int, int, int]:
        """Largest size in the band of ``size``, its number of parts, and of partitionings."""
        top = 1
        while top < size:
            top = max(top + 1, int(top * _BAND_RATIO))
        bound = int(2 * top * self.apart + 1e-9)
        parts = 1 if bound == 0 else int(1.25 * (bound + 1)) + 1
        return top, parts, 4 if top <= 64 else 2 if top <= 256 else 1

    def bands(self, size: int) -> list[tuple[int, int, int]]:
        """The bands in which a set signs: its own, and that of the largest set it can be similar to."""
        return sorted({self.band(size), self.band(size * 100 // self.percent)})

    @lru_cache(maxsize=None)
    def count(self, size: int) -> int:
        """Most signatures of a set of this size."""
        return sum(parts * times for _, parts, times in self.bands(size)) if size else 0

    def signatures(self, hashes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """For each band of a sorted set of hashes: the band, the least number of signatures that
        any similar set shares there, and the 64-bit signatures."""
        size, out = len(hashes), []
        for top, parts, times in self.bands(size):
            bound = int((size + min(size * 100 // self.percent, top)) * self.apart + 1e-9)
            cuts = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
            made, need = [], 0
            for t in range(times):
                x = hashes if t == 0 else np.sort(mix(hashes + np.uint64(t)))
                ends = np.concatenate(([0], np.searchsorted(x, cuts), [size]))
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(x), dtype=np.uint64)))
                sums = total[ends[1:]] - total[ends[:-1]]
                filled = ends[1:] > ends[:-1]
                # Each element that only one of the sets has spoils one part at most.
                need += max(0, int(filled.sum()) - bound)
                made.append((mix(sums + np.arange(parts, dtype=np.uint64) + np.uint64((top * 8 + t) << 32)), filled))
            # Empty parts are signatures only for the few sets with too many of them.
            out.append((top, max(need, 1), np.concatenate([s[filled] if need else s for s, filled in made])))
        return out


def _digest(hashes: np.ndarray) -> int:
    return int(mix(hashes * np.uint64(3)).sum(dtype=np.uint64).astype(np.int64))


def _planes(values: np.ndarray) -> bytes:
    """Rows of numbers with the bytes of equal place side by side: the upper ones are mostly zero and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(packed: list[bytes], kind: type, columns: int = 1) -> np.ndarray:
    """The rows of several calls of ``_planes``, one after another."""
    width = np.dtype(kind).itemsize * columns
    planes = [np.frombuffer(x, np.uint8).reshape(width, -1) for x in packed]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(kind)


def _describe(docs: DataFrame, kind: str, scheme: SignatureScheme) -> DataFrame:
    """``doc_id, n_shingles``, a digest by which equal sets are known, and the number of signatures."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            sets = shingle_sets(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_digest(x) for x in sets], pa.int64()), pa.array([scheme.count(len(x)) for x in sets], pa.int64())],
                ["doc_id", "n_shingles", "digest", "signatures"])

    return docs.mapInArrow(describe, f"doc_id {kind}, n_shingles long, digest long, signatures long")


def _signed(texts: pa.Array, scheme: SignatureScheme) -> tuple[list, list, np.ndarray, np.ndarray]:
    """The shingle sets, their bands (set, band, need, signatures), all signatures, and the band of each."""
    sets = shingle_sets(texts)
    bands = [(i, *band) for i, x in enumerate(sets) if len(x) for band in scheme.signatures(x)]
    signed = np.concatenate([*[b[3] for b in bands], np.zeros(0, np.uint64)])
    return sets, bands, signed, np.repeat(np.arange(len(bands)), [len(b[3]) for b in bands])


def _frequent_signatures(docs: DataFrame, scheme: SignatureScheme, least: int) -> np.ndarray:
    """All signatures of ``least`` documents or more, and some of fewer, by counts in a sample."""
    share = min(1.0, 100 / least)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_signed(batch["text"], scheme)[2].view(np.int64))], ["signature"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    rows = (sample.select("text").mapInArrow(sign, "signature long").groupBy("signature").count()
            .where(F.col("count") >= max(2, share * least / 2)).select("signature").collect())
    return np.array([r[0] for r in rows], np.int64).view(np.uint64)


def _frequent_groups(docs: DataFrame, scheme: SignatureScheme, frequent: np.ndarray) -> DataFrame:
    """The groups of documents that share one of the ``frequent`` signatures, a row for each member."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            sets, bands, signed, owner = _signed(batch["text"], scheme)
            at = np.flatnonzero(np.isin(signed, frequent))
            ids = np.array(batch["doc_id"].to_pylist(), np.int64)
            about = np.array([(ids[b[0]], len(sets[b[0]]), b[1], b[2]) for b in bands], np.int64).reshape(-1, 4)[owner[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed[at].view(np.int64)), *[pa.array(np.ascontiguousarray(c)) for c in about.T]], names)

    names = ["signature", "doc_id", "size", "band", "need"]
    rows = docs.select("doc_id", "text").mapInArrow(sign, ", ".join(f"{n} long" for n in names)).checkpoint()
    groups = (rows.groupBy("signature").agg(F.bit_xor(F.xxhash64("doc_id")).alias("group_id"), F.count("*").alias("members"))
              .where("members > 1"))
    return (rows.join(F.broadcast(groups), "signature")
            .select("group_id", *names[1:], "members", F.lit(1).cast("long").alias("weight")))


def _candidates(docs: DataFrame, scheme: SignatureScheme, kind: str, signatures: int, count: int,
                most: int = FREQUENT) -> DataFrame:
    """``group_id, doc_id, size``: groups of different sets, two of them at least for every similar pair.

    ``count`` is the number of ``docs``, and ``signatures`` that of all their signatures.
    """
    buckets = signatures // BUCKET_SIGNATURES + 1
    frequent = _frequent_signatures(docs, scheme, most) if count >= most else np.zeros(0, np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            sets, bands, signed, owner = _signed(batch["text"], scheme)
            rare = ~np.isin(signed, frequent)
            signed, owner = signed[rare], owner[rare]
            bucket = (signed % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            of = np.array([b[0] for b in bands], np.int64)
            about = [np.array(batch["doc_id"].to_pylist(), np.int64)[of],
                     np.array([(len(sets[b[0]]), b[1], b[2]) for b in bands], np.int32).reshape(-1, 3)]
            rows = []
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    high = signed[order[a:b]] >> np.uint64(24)
                    who, counts = np.unique(owner[order[a:b]], return_counts=True)
                    rows.append((i, (high >> np.uint64(8)).astype(np.uint32).tobytes(),
                                 high.astype(np.uint8).tobytes(), *[_planes(x[who]) for x in about],
                                 _planes(counts.astype(np.int32))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(zip(*rows))], names)

    def match(group: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        counts = _from_planes(group["counts"].to_pylist(), np.int32)[:, 0]
        key = read("high", np.uint32).astype(np.int64) << 8 | read("low", np.uint8)
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)] if len(key) else order
        who = np.repeat(np.arange(len(counts)), counts)[order]
        key, ids = key[order], _from_planes(group["ids"].to_pylist(), np.int64)[who, 0]
        order = np.lexsort((ids, key))
        key, ids, who = key[order], ids[order], who[order]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        key, ids, who = key[first], ids[first], who[first]
        starts = np.flatnonzero(np.insert(key[1:] != key[:-1], 0, True)) if len(key) else np.zeros(0, np.int64)
        members = np.diff(np.append(starts, len(key)))
        # Most signatures of a near copy are shared with the same documents: name the group by its members.
        name = np.add.reduceat(mix(ids.astype(np.uint64)), starts) if len(key) else np.zeros(0, np.uint64)
        _, chosen, weight = np.unique(name, return_index=True, return_counts=True)
        weights = np.zeros(len(starts), np.int64)
        weights[chosen] = weight
        weights = np.repeat(weights * (members > 1), members)
        keep = weights > 0
        size, band, need = _from_planes(group["traits"].to_pylist(), np.int32, 3)[who[keep]].T.astype(np.int64)
        columns = [np.repeat(name, members)[keep].astype(np.int64), ids[keep], size, band, need,
                   np.repeat(members, members)[keep], weights[keep]]
        return pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], shared)

    names = ["bucket", "high", "low", "ids", "traits", "counts"]
    shared = ["group_id", "doc_id", "size", "band", "need", "members", "weight"]
    packed = docs.select("doc_id", "text").mapInArrow(
        sign, "bucket long, " + ", ".join(f"{n} binary" for n in names[1:]))
    found = packed.groupBy("bucket").applyInArrow(match, ", ".join(f"{n} long" for n in shared))
    if len(frequent):
        found = found.unionByName(_frequent_groups(docs, scheme, frequent))
    found = (found.groupBy(*shared[:-1]).agg(F.sum("weight").alias("weight")))
    largest = (Window.partitionBy("doc_id", "band").orderBy(F.desc("members"), "group_id")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (found.withColumn("left", F.sum("weight").over(largest)).where("left >= need")
            .select("group_id", F.col("doc_id").cast(kind), F.col("size").cast("int")).distinct())


def _with_sketch(docs: DataFrame) -> DataFrame:
    """``docs`` plus, bit by bit in SKETCH columns, whether an odd number of elements falls on it."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            bits = np.zeros((batch.num_rows, len(SKETCH)), np.int64)
            for row, hashes in zip(bits, shingle_sets(batch["text"])):
                odd = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=64 * len(SKETCH)) & 1
                row[:] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(c) for c in np.ascontiguousarray(bits.T)]],
                                             [*batch.schema.names, *SKETCH])

    fields = [*docs.schema.fields, *T.StructType.fromDDL(", ".join(f"{c} long" for c in SKETCH)).fields]
    return docs.mapInArrow(sketch, T.StructType(fields))


def _may_be_similar(scheme: SignatureScheme) -> Column:
    """Between rows ``one`` and ``two``: no proof that too many elements are in one set only.

    Every such element flips one bit, so the sketches differ in that many bits at most.
    """
    flipped = reduce(Column.__add__, [F.bit_count(F.col(f"one.{c}").bitwiseXOR(F.col(f"two.{c}"))) for c in SKETCH])
    total = F.col("one.size") + F.col("two.size")
    return flipped * (100 + scheme.percent) <= total * (100 - scheme.percent)


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose sets reach the similarity, compared element by element."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, "text_a"):
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"]), shingle_sets(batch["text_b"])):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, pairs.select("a", "b").schema)


def similar_documents(docs: DataFrame, percent: int = 75, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document with a ``doc_id``.

    Documents link when their sets of 5-word shingles have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest doc_id reachable by links, its own included. Null
    or blank text has no shingles and no links. Ids must be integers and unique. Other input
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    kind = dict(docs.dtypes)["doc_id"]
    ensure_checkpoint_dir(spark)
    scheme = SignatureScheme(percent)
    described = _describe(docs, kind, scheme).checkpoint()
    equal = (described.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("a"))
             .join(described, ["n_shingles", "digest"]).where("a < doc_id").select("a", F.col("doc_id").alias("b"))
             .checkpoint())
    copies = equal.select(F.col("b").alias("doc_id"))
    count = equal.count()
    if count <= _FEW_COPIES:
        copies = F.broadcast(copies)
        signed = docs.join(copies, "doc_id", "left_anti")
    else:
        signed = drop_listed(docs, copies, "doc_id")
    signatures = described.join(copies, "doc_id", "left_anti").agg(F.sum("signatures")).first()[0] or 0
    groups = _candidates(signed, scheme, kind, signatures, described.count() - count, frequent).checkpoint()
    path = scratch_folder(spark, "candidate-texts")
    (_with_sketch(keep_listed(docs, groups.select("doc_id").distinct(), "doc_id"))
     .write.option("compression", "zstd").parquet(path))
    texts = spark.read.parquet(path)
    sketches = texts.select("doc_id", *SKETCH)
    same_group = F.col("one.group_id") == F.col("two.group_id")
    pair = [F.least("one.doc_id", "two.doc_id").alias("a"), F.greatest("one.doc_id", "two.doc_id").alias("b")]

    def apart(links: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links from every document to the first of its component, and the groups left in several
        components, with the component of every member."""
        known = connected_components(links, "a", "b").select(F.col("id").alias("doc_id"), "component_id")
        member = groups.join(known, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
        mixed = member.groupBy("group_id").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"))
        return (known.where("component_id < doc_id").select(F.col("component_id").alias("a"), F.col("doc_id").alias("b")),
                member.join(mixed.where("x < y").select("group_id"), "group_id").checkpoint())

    # The order by hash is the same in all groups, so overlapping groups mostly agree on their partners.
    by_hash = Window.partitionBy("group_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    different = (F.col("one.component_id") != F.col("two.component_id")) & _may_be_similar(scheme)
    links, left = None, groups.withColumn("component_id", F.col("doc_id"))
    for partners in PARTNERS:
        two = left.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= partners).drop("place")
        near = (left.join(sketches, "doc_id").alias("one")
                .join(two.join(sketches, "doc_id").alias("two"), same_group & different).select(*pair).distinct())
        found = _similar(near, texts, percent).checkpoint()
        links, left = apart(found if links is None else links.unionByName(found), left.drop("component_id"))
    member = left.join(sketches, "doc_id")
    rest = (member.alias("one").join(member.alias("two"), same_group & different & (F.col("one.doc_id") < F.col("two.doc_id")))
            .select(*pair).distinct())
    links = links.unionByName(_similar(rest, texts, percent)).unionByName(equal)
    found = connected_components(links, "a", "b").select(F.col("id").alias("doc_id"), "component_id")
    return (described.join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def ngram_jaccard_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
