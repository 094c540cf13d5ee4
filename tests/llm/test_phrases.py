import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.phrases import collocations, frequent_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows):
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", " ".join(words[i:i + n])) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, least, top):
    counts = plain_counts(rows)
    found = {key: a for key, a in counts.items() if a >= least and " " in key[1]}
    out = []
    for (lang, phrase), a in found.items():
        words = phrase.split(" ")
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        inside = any(len(longer.split(" ")) > len(words) and f" {phrase} " in f" {longer} " and 100 * b >= 80 * a
                     for (other, longer), b in found.items() if other == lang)
        if not inside:
            score, _, left, right = min(cuts)
            out.append((lang, -score, -a, phrase.encode(), left, right))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, counts[lang, ""], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words with some set phrases, odd white space and marks."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(25)] + ["été", "\x1c", "NEW York", "as well as", "one\ttwo  three four five"]
    made = []
    for i in range(400):
        text = "".join(pick.choice(words) + pick.choice([" "] * 9 + [". ", "\n", ",", "\r\n", " ! "])
                       for _ in range(pick.randint(0, 60)))
        made.append((pick.choice(["en", "de", None]), text))
    return [*made, ("en", None), ("en", ""), ("fr", "only once"), *[("en", "New York is new york. " * 9)] * 20]


@pytest.mark.parametrize("least, sample", [(30, 0.1), (4, 0.3), (5, 0.0), (12, 1.0)])
def test_frequent_phrases_are_complete_whatever_the_sample(spark, rows, least, sample):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {(r.lang, r.phrase): r["count"] for r in frequent_phrases(docs, least, sample).collect()}
    assert got == {key: n for key, n in plain_counts(rows).items() if n >= least}


@pytest.mark.parametrize("least, top", [(30, 2_000), (4, 40)])
def test_collocations_equal_a_plain_version(spark, rows, least, top):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    expected = plain_collocations(rows, least, top)
    assert expected
    assert sorted(map(tuple, collocations(docs, least, 0.2, top).collect())) == expected


def test_odd_texts(spark, odd_docs, no_docs):
    assert collocations(no_docs).collect() == []
    held = [(r.lang, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, collocations(odd_docs, 2).collect())) == plain_collocations(held, 2, 2_000)
