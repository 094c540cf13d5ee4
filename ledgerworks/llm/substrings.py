"""Remove passages of at least 50 bytes that also stand in an earlier document.

Every byte string of that length contains sampled short strings: the one with the smallest
hash inside it is its anchor. Neighbouring strings mostly share an anchor and form a run, so
documents are compared run by run, about one entry for 14 bytes:

1. Each block of documents sends the hash of every distinct run to the bucket of its anchor.
   The bucket answers whether a smaller document holds the same run, and whether the anchor
   also stands in other surroundings, where a repeated passage may begin or end.
2. Only the runs of the second kind are sent again, string by string.
3. Each block marks the bytes of all repeated strings and removes them.

A block sends equal runs once, with its smallest document, so a passage that very many
documents share makes one entry per block. Texts are shuffled once and the blocks are bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.llm.shingles import mix

MATCH_BYTES = 50
BLOCK_BYTES = 4 << 20
_ANCHOR = 24
_SPAN = MATCH_BYTES - _ANCHOR + 1
_SLICE = 1 << 18
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_MANY, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their first and last parts."""
    x = left[:len(right)] * _MANY + right * _ODD
    return x ^ (x >> np.uint64(32))


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of MATCH_BYTES in ``data``: its hash, and the hash of its anchor."""
    one = _BYTE[data]
    two = _join(one, one[1:])
    four = _join(two, two[2:])
    eight = _join(four, four[4:])
    sixteen = _join(eight, eight[8:])
    anchors = mix(_join(sixteen, eight[16:]))
    whole = _join(_join(_join(sixteen, sixteen[16:]), sixteen[32:]), two[48:])
    least, width = anchors, 1
    while 2 * width <= _SPAN:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = _SPAN - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return mix(whole), least


class _Block:
    """The texts of a block in the order of their ids, and the runs of strings in them."""

    def __init__(self, group: pa.Table):
        pa.default_memory_pool().release_unused()
        ids = np.array(group["doc_id"].to_pylist(), dtype=np.int64)
        texts = [(x or "").encode() for x in group["text"].to_pylist()]
        self.order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], texts[i])))
        self.ids = ids[self.order]
        texts = [texts[i] for i in self.order]
        self.ends = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.strings = np.zeros(len(self.data), np.uint64)
        anchors = np.zeros(len(self.data), np.uint64)
        for a in range(0, len(self.data) - MATCH_BYTES + 1, _SLICE):
            whole, least = _hashes(self.data[a:a + _SLICE + MATCH_BYTES - 1])
            self.strings[a:a + len(whole)], anchors[a:a + len(whole)] = whole, least
        # Strings that reach past the end of their text do not count.
        last = np.maximum(self.ends[1:] - MATCH_BYTES + 1, self.ends[:-1])
        valid = np.zeros(len(self.data), bool)
        for a, b in zip(self.ends, last):
            valid[a:b] = True
        new = np.ones(len(self.data), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | ~valid[:-1]
        new[self.ends[:-1][self.ends[:-1] < len(new)]] = True
        at = np.flatnonzero(new)
        # A run under one anchor that occurs again and again is cut, so that its first and
        # last string always overlap and their hashes stand for all of it.
        size = np.diff(at, append=len(new))
        for a, n in zip(at[size > _SPAN], size[size > _SPAN]):
            new[a:a + n:_SPAN] = True
        at = np.flatnonzero(new)
        stop = np.append(at[1:], len(new))[valid[at]]
        at = at[valid[at]]
        stop = np.minimum(stop, last[np.searchsorted(self.ends, at, side="right") - 1])
        self.start, self.size = at, stop - at
        self.anchor = anchors[at]
        self.run = mix(self.strings[at] + mix(self.strings[stop - 1] + self.size.astype(np.uint64)))

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The ids of the documents that hold these bytes."""
        return self.ids[np.searchsorted(self.ends, at, side="right") - 1]

    def strings_of(self, runs: np.ndarray) -> np.ndarray:
        """The places of all strings in the chosen runs."""
        size = self.size[runs]
        return np.repeat(self.start[runs] - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Entries:
    """The distinct keys of a block with the smallest document that holds each, by bucket."""

    def __init__(self, block: _Block, keys: np.ndarray, at: np.ndarray, dealt_by: np.ndarray, buckets: int):
        _, first, self.which = np.unique(keys, return_index=True, return_inverse=True)
        self.owner = block.owner(at)
        self.least = self.owner[first]
        bucket = (dealt_by[first] >> np.uint64(8)) % np.uint64(buckets)
        self.order = np.lexsort((first, bucket))
        first = first[self.order]
        self.keys, self.anchors, self.ids = keys[first], dealt_by[first], self.least[self.order]
        self.cuts = np.searchsorted(bucket[self.order], np.arange(buckets + 1, dtype=np.uint64))

    def table(self, block: int, kind: int) -> pa.Table:
        rows = [(block, kind, i, self.keys[a:b].tobytes(), (self.anchors[a:b] >> np.uint64(32)).astype(np.uint32).tobytes(),
                 np.diff(self.ids[a:b], prepend=0).tobytes())
                for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])) if a < b]
        return pa.Table.from_pylist([dict(zip(_SENT.names, r)) for r in rows], schema=_SENT)

    def repeated(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each original key: whether a smaller document holds it, and its answer."""
        answer = np.zeros(len(self.order), np.uint8)
        answer[self.order] = answers
        return (answer[self.which] & 1 > 0) | (self.owner > self.least[self.which]), answer[self.which]


_SENT = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int64()), ("keys", pa.binary()),
                   ("anchors", pa.binary()), ("ids", pa.binary())])
_SENT_DDL = "block long, kind int, bucket long, keys binary, anchors binary, ids binary"


def _answer(group: pa.Table) -> pa.Table:
    """Bit 0: a smaller document holds the same key. Bit 1: none does, but the anchor has other keys in other documents."""
    keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint64)
    anchors = np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint32)
    parts = [np.cumsum(np.frombuffer(x, np.int64)) for x in group["ids"].to_pylist()]
    ids = np.concatenate(parts)

    def bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.insert(values[order][1:] != values[order][:-1], 0, True))
        sizes = np.diff(np.append(starts, len(values)))
        low, high = np.empty_like(ids), np.empty_like(ids)
        low[order] = np.repeat(np.minimum.reduceat(ids[order], starts), sizes)
        high[order] = np.repeat(np.maximum.reduceat(ids[order], starts), sizes)
        return low, high

    earlier = bounds(keys)[0] < ids
    # Only the first holder of each run takes part, so equal runs alone are no reason to look closer.
    low, high = np.full_like(ids, 0), np.full_like(ids, 0)
    lone = np.flatnonzero(~earlier)
    if len(lone):
        all_ids, ids = ids, ids[lone]
        low[lone], high[lone] = bounds(anchors[lone])
        ids = all_ids
    answers = earlier.astype(np.uint8) | ((~earlier & (low < high)).astype(np.uint8) << 1)
    cuts = np.cumsum([0, *map(len, parts)])
    return pa.table({"block": group["block"], "kind": group["kind"], "bucket": group["bucket"],
                     "answers": pa.array([answers[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _answers_of(answers: pa.Table, kind: int) -> np.ndarray:
    rows = sorted((b, x) for k, b, x in zip(*[answers[c].to_pylist() for c in ("kind", "bucket", "answers")]) if k == kind)
    return np.frombuffer(b"".join(x for _, x in rows), np.uint8)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``kept`` (bytes), plus ``n_bytes, n_removed, n_spans``.

    A byte goes if some string of 50 bytes that covers it also starts in a document with a
    smaller ``doc_id``; all strings are judged on the input. Matches never cross documents.
    ``n_spans`` counts the maximal removed runs. Null or short text is kept as it is (null:
    empty). Ids must be integers; rows without one are left out, and rows with the same one do
    not count as smaller. Other columns pass through, but for those of the names above.
    """
    rest = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans", "block")]
    docs = docs.select(*rest).where(F.col("doc_id").isNotNull())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def runs(block: _Block) -> _Entries:
        return _Entries(block, block.run, block.start, block.anchor, blocks)

    def edges(block: _Block, entries: _Entries, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, _Entries]:
        """The repeated runs, and the strings of runs to be looked at one by one."""
        repeated, answer = entries.repeated(_answers_of(answers, 0))
        at = block.strings_of(np.flatnonzero(~repeated & (answer & 2 > 0)))
        strings = block.strings[at]
        return repeated, at, _Entries(block, strings, at, strings, blocks)

    def send_runs(group: pa.Table) -> pa.Table:
        return runs(_Block(group)).table(group["block"][0].as_py(), 0)

    def send_strings(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(group)
        return edges(block, runs(block), answers)[2].table(group["block"][0].as_py(), 1)

    def remove(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(group)
        whole, at, strings = edges(block, runs(block), answers)
        at = at[strings.repeated(_answers_of(answers, 1))[0]]
        # How many repeated runs and strings begin or end at each byte; no two of a kind do so at the same one.
        change = np.zeros(len(block.data) + 1, np.int32)
        for start, size in ((block.start[whole], block.size[whole]), (at, 1)):
            change[start] += 1
            change[start + size + MATCH_BYTES - 1] -= 1
        gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
        kept, removed, spans = [], [], []
        for a, b in zip(block.ends, block.ends[1:]):
            cut = gone[a:b]
            kept.append(block.data[a:b][~cut].tobytes())
            removed.append(int(cut.sum()))
            spans.append(int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum()))
        out = group.take(pa.array(block.order)).select([c for c in rest if c != "text"])
        made = {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(block.ends)),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        for name, column in made.items():
            out = out.append_column(name, column)
        return out

    def ask(sent: DataFrame) -> DataFrame:
        return sent.groupBy("kind", "bucket").applyInArrow(_answer, "block long, kind int, bucket long, answers binary")

    by_run = ask(blocked.groupBy("block").applyInArrow(send_runs, _SENT_DDL))
    by_string = ask(blocked.groupBy("block").cogroup(by_run.groupBy("block")).applyInArrow(send_strings, _SENT_DDL))
    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"]
                          + T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long").fields)
    return (blocked.groupBy("block").cogroup(by_run.unionByName(by_string).groupBy("block"))
            .applyInArrow(remove, schema))


def substring_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes removed as repeated passages and a digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                 F.sha2("kept", 256).alias("kept_sha256"))
