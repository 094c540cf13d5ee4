"""Encoding, packing and sharding: exact round trips and exact sizes."""
import weakref

import numpy as np
import pyarrow as pa

from ledgerworks.llm import packing
from ledgerworks.llm.bpe import decode_documents, encode_documents
from ledgerworks.llm.curves import hilbert_index
from ledgerworks.llm.packing import pack
from ledgerworks.llm.sharding import shard_along_curve
from ledgerworks.llm.tokens import default_ranks, load_encoding


def test_encoding_equals_the_library_and_decodes_to_the_text(odd_docs, texts):
    encoding, ranks = load_encoding(default_ranks()), default_ranks()
    got = {r.doc_id: r for r in decode_documents(encode_documents(odd_docs, ranks), ranks).collect()}
    assert {i: r.ids for i, r in got.items()} == {i: encoding.encode_ordinary(t) for i, t in texts.items()}
    assert {i: bytes(r.bytes).decode() for i, r in got.items()} == texts


def test_packing_places_every_token_once(odd_docs, texts):
    encoding = load_encoding(default_ranks())
    rows = sorted(pack(odd_docs, default_ranks(), length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    place, ids = 0, {i: [] for i in texts}
    for r in rows:
        assert r.sequence_id * 64 + r.offset == place and r.offset + r.length <= 64
        place += r.length
    for r in sorted(rows, key=lambda r: r.start):
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: encoding.encode_ordinary(t) + [0] for i, t in texts.items()}


def test_curve_visits_neighbours():
    cells = np.array([(x, y) for x in range(16) for y in range(16)])
    path = cells[np.argsort(hilbert_index(cells, 4))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_have_equal_counts(odd_docs, texts):
    got = shard_along_curve(odd_docs, ["lang", "n_lines"], ["doc_id"], n_shards=4).collect()
    slots = [sorted(r.slot for r in got if r.shard == k) for k in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and sum(map(len, slots)) == len(texts)


def test_empty_tables(no_docs):
    assert encode_documents(no_docs, default_ranks()).count() == 0
    assert pack(no_docs, default_ranks()).count() == 0
    assert shard_along_curve(no_docs, ["lang"], ["doc_id"]).count() == 0


def test_tokens_of_one_batch_are_let_go_before_the_next(monkeypatch):
    class Docs:
        dtypes = [("doc_id", "bigint")]
        select = lambda self, *columns: self
        mapInArrow = lambda self, encode, schema: encode

    made, encode_texts = [], packing.encode_texts

    def encode(*args):
        assert all(x() is None for x in made)
        coded = encode_texts(*args)
        made.append(weakref.ref(coded))
        return coded

    monkeypatch.setattr(packing, "encode_texts", encode)
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["one two", None]})
    assert sum(x.num_rows for x in packing.tokenize(Docs(), default_ranks())(iter([batch] * 3))) == 6 and len(made) == 3
