"""Language and quality models on held-out rows, vectors against all pairs, chat round trips."""
import math
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerworks.llm.chat import format_conversations, read_back
from ledgerworks.llm.language import held_out, identify_language, language_job, train_language_model
from ledgerworks.llm.quality import _sampled_hashes, judge_quality, text_statistics
from ledgerworks.llm.vectors import link_recall, near_duplicate_vectors


def test_language_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language_job(spark, root).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_rows(odd_docs, no_docs):
    model = train_language_model(odd_docs.where(held_out()))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd_docs, model).collect()}
    assert all(got[i] == ("und", 0.0) for i in (0, 3, 6, 9, 12)) and got[15][0] == "en"
    assert {r.lang_pred for r in identify_language(odd_docs, train_language_model(no_docs)).collect()} == {"und"}


def test_language_with_few_texts_copied_often(spark):
    # Made-up texts, one of them copied very often.
    rows = [("the quick brown fox and the lazy dog", "en")] * 20 + [("der schnelle braune Fuchs und der faule Hund", "de")] * 2_000
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = identify_language(docs.distinct(), train_language_model(docs, per_language=1))
    assert found.where("lang = lang_pred").count() == 2


def test_many_languages_train_in_as_many_jobs_as_few(spark):
    # Made-up languages, each with words of its own letters.
    random, letters = np.random.default_rng(0), list("abcdefghijklmnopqrstuvwxyz")
    rows = []
    for language in range(60):
        often = random.random(26) ** 2
        words = ["".join(random.choice(letters, 4, p=often / often.sum())) for _ in range(60)]
        rows += [(" ".join(random.choice(words, 40)), f"x{language:02}", i % 3 == 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "text string, lang string, unseen boolean")
    jobs = []
    for group, part in (("few", docs.where("lang < 'x03'")), ("many", docs)):
        spark.sparkContext.setJobGroup(group, group)
        model = train_language_model(part.where("not unseen"))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 1 and len(model.pairs) == 60 * 59 // 2
    assert identify_language(docs.where("unseen"), model).where("lang = lang_pred").count() > 0.97 * 600


def test_quality(spark, odd_docs, no_docs, data_dir):
    assert text_statistics("a b c a b c d\nx #\nx #\n \n")[:5] == (11, 11, 2, 1, 6)
    assert text_statistics(None)[:5] == (0, 0, 0, 0, 0)
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    judged = judge_quality(docs, labels).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5
    assert judge_quality(odd_docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert judge_quality(no_docs, labels).count() == 0


def test_forest_has_a_sample_of_any_table():
    assert [_sampled_hashes(n) for n in (0, 256_000, 10 ** 12)] == [1_000_000, 100_000, 1]


def test_vectors(spark):
    near = [math.cos(0.1), math.sin(0.1)]
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, near, 1), (4, [0.0, 1.0], 1), (5, [1.0, 0.0], 2),
            (6, None, 1), (7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [float("nan"), 1.0], 1), (10, [1.0, 0.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()}
    assert got == {i: (0, i) for i in range(4, 11)} | {1: (2, 1), 2: (2, 1), 3: (2, 1)}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_vector_recall(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    assert link_recall(vectors, near_duplicate_vectors(vectors)) >= 0.9


def test_all_links_of_many_blocks(spark):
    random = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    centers = unit(random.standard_normal((40, 16)))
    # A third of all vectors are near copies of one, the others lie in groups or alone.
    x = np.concatenate([unit(centers[:1] + 0.06 * random.standard_normal((500, 16))),
                        unit(centers[random.integers(1, 40, 700)] + 0.09 * random.standard_normal((700, 16))),
                        unit(random.standard_normal((300, 16)))]).astype(np.float32)
    labels = random.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    y = unit(x.astype(float))
    near = (y @ y.T >= 0.93) & (labels[:, None] == labels)
    component, before = np.arange(len(x)), None
    while before is None or (component != before).any():
        before, component = component, np.where(near, component, len(x)).min(axis=1)
    found = near_duplicate_vectors(vectors, block=5).checkpoint()
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert got == {i: (int(n) - 1, int(c)) for i, (n, c) in enumerate(zip(near.sum(axis=1), component))}
    assert near.sum() > 50_000 and link_recall(vectors, found) == 1
    lost = found.withColumn("n_links", F.floor(F.col("n_links") / 2))
    assert link_recall(vectors, lost) < 0.6


def test_chat_texts_stay_within_the_budget(spark):
    # Made-up turns of one word or none.
    rows = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 else "user", "yes" if i % 3 else "") for i in range(1, 200)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    texts = [r.text for r in format_conversations(turns, budget=150, history=30).collect()]
    assert max(len(re.findall(r"\w+|[^\w\s]", text)) for text in texts) <= 150
    assert max(text.count("<turn>") for text in texts) > 5


def test_chat_is_read_back_exactly(spark):
    # Invented turns, some with the control strings and escapes of the format itself.
    hostile = ["\\", "\\1", "<turn>", "</turn>\n", "a <says> \\\\2 b", "", None, "x </turn", "\\\\\\3<turn>"]
    rows = [(1, 0, "system", "be brief")] + [
        (1, i + 1, "assistant" if i % 2 else "user", f"{t or ''} " + "w " * (i * 3)) for i, t in enumerate(hostile * 3)]
    rows += [(2, None, None, None), (2, None, "assistant", "</turn>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = sorted(read_back(format_conversations(turns, budget=60, history=12)).collect(), key=lambda r: (r.conv_id, r.window))
    for conv in (1, 2):
        own = [r for r in windows if r.conv_id == conv]
        said = [(t.role, t.text) for r in own for t in r.turns]
        expected = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert said == expected
        assert [x for r in own for x in r.learned] == [t for role, t in expected if role == "assistant"]
    assert len([r for r in windows if r.conv_id == 1]) > 3
    assert all("be brief" in r.text for r in windows if r.conv_id == 1)
    assert format_conversations(turns.limit(0)).count() == 0
