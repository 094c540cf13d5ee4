"""Line, near-copy and passage removal against plain versions of the same rules."""
from itertools import combinations

import numpy as np
import pyarrow as pa

from ledgerworks.llm import jaccard
from ledgerworks.llm.jaccard import similar_documents
from ledgerworks.llm.line_dedup import drop_repeated_lines
from ledgerworks.llm.substrings import remove_repeated_passages


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_lines(odd_docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(i)
    drop = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i
    got = {r.doc_id: r for r in drop_repeated_lines(odd_docs).collect()}
    assert set(got) == set(texts) and sum(r.n_dropped for r in got.values()) > 0
    for i, text in texts.items():
        kept = [x for x in text.split("\n") if not drop(i, x)]
        assert (got[i].text, got[i].n_lines) == ("\n".join(kept), text.count("\n") + 1)


def test_near_copies(odd_docs, texts):
    sets = {}
    for i, text in texts.items():
        w = lower(text).encode().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    # The second time, any signature of two documents counts as frequent.
    for found in (similar_documents(odd_docs), similar_documents(odd_docs, frequent=2)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
        assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 2


def test_copies_are_signed_once(spark, monkeypatch):
    signed, candidates = [], jaccard._candidates

    def count(docs, *rest):
        signed.extend(r.doc_id for r in docs.collect())
        return candidates(docs, *rest)

    monkeypatch.setattr(jaccard, "_candidates", count)
    docs = spark.range(40).selectExpr("id AS doc_id", "if(id % 20 = 7, 'one two three four five six', 'a b c d e f g') AS text")
    assert {r.component_id for r in similar_documents(docs).collect()} == {0, 7}
    assert sorted(signed) == [0, 7]


def test_passages(odd_docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        own = [data[q:q + 50] for q in range(len(data) - 49)]
        gone = {q + k for q, s in enumerate(own) if s in seen for k in range(50)}
        seen.update(own)
        spans = sum(q - 1 not in gone for q in gone)
        expected[i] = (bytes(b for q, b in enumerate(data) if q not in gone), len(data), len(gone), spans)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in remove_repeated_passages(odd_docs).collect()}
    assert got == expected and sum(x[2] for x in expected.values()) > 0


def test_empty_tables(no_docs):
    for operator in (drop_repeated_lines, similar_documents, remove_repeated_passages):
        assert operator(no_docs).count() == 0


def test_many_copies_give_the_same_groups(odd_docs, monkeypatch):
    expected = sorted(similar_documents(odd_docs).collect())
    monkeypatch.setattr(jaccard, "_FEW_COPIES", 0)
    assert sorted(similar_documents(odd_docs).collect()) == expected


def test_signatures_take_little_room_beside_their_hashes():
    ids = np.arange(1_000_000, 1_002_000)
    packed = jaccard._planes(ids)
    assert (jaccard._from_planes([packed, packed], np.int64)[:, 0] == np.tile(ids, 2)).all()
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 2.5 * len(ids) < len(pa.compress(ids.tobytes(), "lz4", asbytes=True))
