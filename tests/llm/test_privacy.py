import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerworks.llm.privacy import find_personal_data, personal_data_job, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up addresses and numbers, right and wrong ones, some touching or inside one another.
ODD = [
    "a@b.c_d@e.f", "x@y", "me.19@mail5.example.com, me@x.y.", "@a.b c@d..e", "a@b.c@d.e.f", "é@b.cc 😀 u+1@v-w.x-y",
    "1.2.3.4", "256.1.1.1", "0001.002.03.255", "1.2.3.4.5.6.7.8", "01234567890123456789.1.1.1", "1.2.3",
    "4058826588634783", "4058-8265-8863-4783 and 4058 8265 8863 4784", "0000000000000", "4788645452461314 12",
    "+1 (499) 555-6503%%% +12", "+1234567890123456", "+49 30 1234567 +49 (30) 7654321", "++1 555 0100 99)",
    "9" * 3_000, "a" * 50_000, "1." * 5_000, "a@" + "b." * 5_000 + "b", "+" + "1 " * 5_000,
]


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text)
            if valid(kind, m.group())]


def test_places_equal_the_plain_patterns(spark, odd_docs):
    rows = [(i, f"{a} {b}") for i, (a, b) in enumerate(zip(ODD, [*ODD[1:], "\n"]))] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("found", F.lit(1))
    texts = dict(rows)
    for row in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.found] == plain_spans(texts[row.doc_id] or "")
    assert all(not r.found and not r.terms and r.text == (t or "") for r, t in
               [(r, {x.doc_id: x.text for x in odd_docs.collect()}[r.doc_id]) for r in sanitise(odd_docs).collect()])


@pytest.fixture(scope="module")
def letters():
    """Made-up letters: Anna Quist stands beside one address only, Bob beside many."""
    texts = [f"Letter {'abcdefghij'[i]} of Anna \"Quist\", anna@example.org is open" for i in range(6)]
    texts += [f"Letter from Bob: {'klmnopqrst'[i]} bob{i}@example.org is open" for i in range(10)]
    texts += ["Copied words vorpal@example.org slithy"] * 8
    texts += [f"nothing private of letter {'uvwxyz'[i % 6]}" for i in range(60)]
    return [*texts, "we met Quist. and (Anna)!", "Bob is open", None, ""]


def disclosures(texts):
    """For each term near addresses in three surroundings or more: the most it tells about one of them."""
    clean = lambda w: w.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~").lower()
    contexts, together, holders, held = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        for word in (text or "").split():
            held[clean(word)].add(i)
        for m in re.finditer(PATTERNS["email"], text or ""):
            near = [clean(w) for w in text[:m.start()].split()[-5:] + text[m.end():].split()[:5]]
            holders[m.group()].add(i)
            for term in filter(None, near):
                contexts[m.group(), term].add(tuple(near))
                together[m.group(), term].add(i)
    told, n = defaultdict(float), len(texts)
    for (entity, term), seen in contexts.items():
        if len(seen) >= 3:
            shared = math.log2(len(together[entity, term]) * n / (len(holders[entity]) * len(held[term])))
            told[term] = max(told[term], shared / math.log2(n / len(holders[entity])))
    return told


def test_terms_that_reveal_an_address_go(spark, letters):
    docs = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    told = disclosures(letters)
    for share in (0.7, 0.9):
        expected = {t for t, x in told.items() if x >= share}
        assert {"anna", "quist"} <= expected and not expected & {"bob", "slithy", "vorpal", "open"}
        found = set()
        for row in sanitise(docs, generalise=share, remove=2).collect():
            found |= {letters[row.doc_id][s.start:s.end].lower() for s in row.terms}
        assert found == expected
    clean = {r.doc_id: r.text for r in sanitise(docs, remove=0.9).collect()}
    general = {r.doc_id: r.text for r in sanitise(docs, remove=2).collect()}
    end = len(letters)
    assert general[end - 4] == "we met [name]. and ([name])!" and clean[end - 4] == "we met . and ()!"
    assert general[0] == 'Letter a of [name] "[name]", [email] is open'
    assert clean[6] == "Letter from Bob: k [email] is open" and clean[20] == "Copied words [email] slithy"
    assert clean[end - 3] == "Bob is open" and clean[end - 2] == clean[end - 1] == ""


def test_odd_tables(spark, no_docs, tmp_path):
    assert sanitise(no_docs).collect() == []
    rows = [(None, "write to a@b.cc"), (1, "write to a@b.cc"), (1, "write to a@b.cc"), (1, "other")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r.doc_id or 0, r.n_email, r.spans) for r in personal_data_job(spark, str(tmp_path)).collect())
    assert got == [(0, 1, "email:9:15"), (1, 0, ""), (1, 1, "email:9:15"), (1, 1, "email:9:15")]
