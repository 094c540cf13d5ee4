import hashlib
import random
import re

import numpy as np
import pytest

from ledgerworks.llm.periodic import collapse_runs, find_runs, run_digests


def plain_runs(w, min_words, min_repeats):
    """All runs by comparing every word with every earlier one."""
    found = []
    for q in range(1, len(w)):
        i = q
        while i < len(w):
            j = i
            while j < len(w) and w[j] == w[j - q]:
                j += 1
            start, length = i - q, j - i + q
            smallest = not any(all(w[k] == w[k - r] for k in range(start + r, j)) for r in range(1, q))
            if length >= max(min_words, min_repeats * q) and smallest:
                found.append((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapse(text, runs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (4, 2), (3, 3), (10, 2)])
def test_runs_equal_a_plain_search(min_words, min_repeats):
    pick = random.Random(min_words)
    found = 0
    for _ in range(800):
        n = pick.randint(0, 60)
        w = [pick.randrange(pick.choice([1, 2, 4])) for _ in range(n)]
        for _ in range(pick.randint(0, 2)):
            a, b, p = pick.randint(0, n), pick.randint(0, n), pick.randint(1, 9)
            for i in range(a, b):
                w[i] = w[a + (i - a) % p]
        expected = plain_runs(w, min_words, min_repeats)
        assert find_runs(np.array(w, np.int64), min_words, min_repeats) == expected
        found += len(expected)
    assert found > 200


def test_a_long_text_that_repeats_itself():
    w = np.concatenate([np.arange(1_000), np.tile(np.arange(2_000, 6_000), 30)])
    assert find_runs(w) == [(1_000, 120_000, 4_000)]


# Made-up looping texts: inside a text, overlapping runs, uneven white space, at both ends.
LOOPS = ["so " * 40, "a b " * 3 + "a", "start x y z x y z x y z x y z x y end", "é  é\té\né é é", "a a a a a a b b b b b b",
         "one two " * 4 + "two " * 9, "p q r s t " * 5 + "p q r"]


def test_collapsed_texts_and_digests(spark, odd_docs, texts):
    looping = spark.createDataFrame([(100 + i, t, None, 0) for i, t in enumerate(LOOPS)], odd_docs.schema)
    docs = odd_docs.unionByName(looping).unionByName(looping.limit(1))
    texts = texts | {100 + i: t for i, t in enumerate(LOOPS)}
    expected = {}
    for i, text in texts.items():
        runs = plain_runs(re.findall(r"[^\x20\x09-\x0D]+", text), 6, 4)
        expected[i] = (runs, plain_collapse(text, runs))
    rows = collapse_runs(docs.withColumnRenamed("n_lines", "runs")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert ([(r.start, r.length, r.period) for r in row.runs], row.text) == expected[row.doc_id]
    for row in run_digests(docs).collect():
        runs, text = expected[row.doc_id]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        most = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == most
        assert row.exponent_milli == (1000 * most[1] // most[2] if runs else None)


def test_no_documents(no_docs):
    assert run_digests(no_docs).collect() == []
