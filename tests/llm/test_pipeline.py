"""The corpus stages on documents with missing and repeated ids."""
import corpus_pipeline


def test_missing_and_repeated_ids(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    # Made-up sentences in place of real documents.
    text = lambda word: " ".join(f"The {word} number {i} was seen by the people of the town and they wrote about it." for i in range(9))
    rows = [(None, text("heron")), (None, text("heron")), (-5, text("lantern")), (-5, text("lantern")), (-5, text("bridge"))]
    odd = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "'en' AS lang", "'made up' AS source", "char_length(text) AS n_chars")
    docs = docs.unionByName(odd.select(*[odd[f.name].cast(f.dataType) for f in docs.schema]))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").checkpoint()
    left = docs.where("source = 'made up'").collect()
    assert sorted(r.text.split()[1] for r in left) == ["bridge", "heron", "lantern"]
    assert len({r.doc_id for r in left} - {None}) == 3
