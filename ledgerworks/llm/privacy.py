"""Remove personal data from texts, and the terms that would give it away.

Addresses and numbers are found by their form. Each different one is an entity to protect. A term
near it may reveal it as well: a name that only ever stands beside one address says whose it is.
How much a term tells about an entity is their pointwise mutual information over the documents of
the corpus, as a share of the entity's own information. At 1 the term occurs only with the entity.
Terms above a threshold are generalised wherever they occur, and removed above a second one.

Only words near an entity can become such terms, so counting follows the number of mentions, not
pairs of words. The same surroundings count once as evidence, however often they were copied.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.text import text_or_empty
from ledgerworks.session import ensure_checkpoint_dir, scratch_folder

#: The form of each kind of personal data. Equal to the plain greedy patterns, but written so that
#: no text makes them slow: a run of characters is tried from its start only and never given back.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Words on either side of an entity that may reveal it.
NEAR = 5
#: Different surroundings in which a term must stand near an entity before it counts as evidence.
MIN_CONTEXTS = 3
#: Share of an entity's information from which on a term is generalised, or removed.
GENERALISE = 0.9
REMOVE = 0.999

SPAN = "struct<kind: string, start: int, end: int>"
_SPACE = r"[\x20\x09-\x0D]"


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit doubled, nines cast out."""
    places = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    doubled = lambda i: value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)
    total = F.reduce(places, F.lit(0), lambda s, i: s + F.when(i % 2 == 0, doubled(i)).otherwise(value(i)))
    return total % 10 == 0


def _is_real(kind: str, match: Column) -> Column:
    """Whether text of the right form can be personal data of this kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (part(p) <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, text: Column, form: str) -> Column:
    """Places of the real matches of one kind, in code points, by start."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    # Matches and the texts between them alternate, so their lengths give the places.
    both = F.arrays_zip(F.split(text, form, -1).alias("gap"), found.alias("match"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def place(done: Column, item: Column) -> Column:
        start = done.at + F.char_length(item.gap)
        end = start + F.coalesce(F.char_length(item.match), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))
        real = item.match.isNotNull() & _is_real(kind, item.match)
        return F.struct(end.alias("at"), F.when(real, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.when(text.rlike(form), F.reduce(both, none, place, lambda done: done.spans)).otherwise(none.spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``found``: kind, start and end (code points, end exclusive) of each address or number.

    Matches are leftmost and do not overlap within a kind. They are ordered by kind (email, ip,
    card, phone), then start. Null text has none. An input column named ``found`` is replaced.
    """
    text = text_or_empty()
    return docs.withColumn("found", F.concat(*[_spans(kind, text, form) for kind, form in FORMS.items()]))


def _term(word: Column) -> Column:
    """A word without the marks around it, in lower case."""
    return F.lower(F.btrim(word, F.lit(string.punctuation)))


def _mentions(found: DataFrame) -> DataFrame:
    """``doc_id, entity, terms``: each address or number with the words near it."""
    one = found.where(F.size("found") > 0).select("doc_id", "text", F.explode("found").alias("at"))
    words = lambda text: F.filter(F.split(text, _SPACE), lambda w: w != "")
    before = words(F.substring(F.col("text"), F.lit(1), F.col("at.start")))
    after = words(F.substring(F.col("text"), F.col("at.end") + 1, F.char_length("text")))
    value = F.substring(F.col("text"), F.col("at.start") + 1, F.col("at.end") - F.col("at.start"))
    plain = F.when(F.col("at.kind").isin("card", "phone"), F.regexp_replace(value, "[^0-9]", "")).otherwise(F.lower(value))
    near = F.concat(F.slice(before, F.greatest(F.size(before) - NEAR + 1, F.lit(1)), F.lit(NEAR)), F.slice(after, 1, NEAR))
    # Words with digits or an @ are mostly other personal data, which goes anyway.
    plausible = lambda w: (w != "") & ~w.rlike("[0-9@]")
    return one.select("doc_id", F.concat("at.kind", F.lit(" "), plain).alias("entity"),
                      F.filter(F.transform(near, _term), plausible).alias("terms"))


def revealing_terms(docs: DataFrame, found: DataFrame, min_contexts: int = MIN_CONTEXTS,
                    generalise: float = GENERALISE, root: str | None = None) -> DataFrame:
    """``term, disclosure``: terms that tell at least the share ``generalise`` about some entity.

    ``found`` is ``docs`` with its personal data. The counts cover all documents with a ``doc_id``.
    """
    spark = docs.sparkSession
    root = root or scratch_folder(spark, "revealing-terms")
    mentions = _mentions(found.where(F.col("doc_id").isNotNull()))
    near = mentions.select("doc_id", "entity", F.xxhash64("terms").alias("context"),
                           F.explode(F.array_distinct("terms")).alias("term"))
    total = F.lit(docs.select(F.count_distinct("doc_id")).first()[0])
    # What a term held by ``with_term`` documents tells about an entity.
    shared = F.log2(F.col("together") * total / (F.col("with_entity") * F.col("with_term")))
    told = shared / F.log2(total / F.col("with_entity"))

    entities = mentions.groupBy("entity").agg(F.count_distinct("doc_id").alias("with_entity"))
    together = (near.groupBy("entity", "term")
                .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id").alias("together"))
                .where(F.col("contexts") >= min_contexts))
    # Documents with the term near any entity are some of those that hold it, so they bound what it
    # can tell. That leaves out everyday words before the whole corpus is searched for the rest.
    somewhere = near.groupBy("term").agg(F.count_distinct("doc_id").alias("with_term"))
    likely = (together.join(entities.where(F.col("with_entity") < total), "entity").join(somewhere, "term")
              .where(told >= generalise).drop("with_term"))
    likely.write.parquet(f"{root}/likely")
    likely = spark.read.parquet(f"{root}/likely")
    if likely.isEmpty():
        return spark.createDataFrame([], "term string, disclosure double")
    # A written table has a known size: Spark broadcasts it if it is small, and shuffles it if not.
    likely.select("term").distinct().write.parquet(f"{root}/terms")
    held = docs_with_terms(docs, spark.read.parquet(f"{root}/terms"))
    terms = held.groupBy("term").agg(F.count("*").alias("with_term"))
    return (likely.join(terms, "term").groupBy("term").agg(F.max(told).alias("disclosure"))
            .where(F.col("disclosure") >= generalise))


def docs_with_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, term``, once each: which of ``terms`` every document holds."""
    words = docs.select("doc_id", F.explode(F.array_distinct(F.split("text", _SPACE))).alias("word"))
    return (words.select("doc_id", _term(F.col("word")).alias("term")).join(terms.select("term"), "term")
            .where(F.col("doc_id").isNotNull()).distinct())


def _term_spans(text: Column, terms: Column) -> Column:
    """Places of the words of ``text`` that are among ``terms``."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    marks = F.lit(string.punctuation)

    def place(done: Column, word: Column) -> Column:
        start = done.at + F.char_length(word) - F.char_length(F.ltrim(word, marks))
        span = F.struct(F.lit(TERM).alias("kind"), start.alias("start"),
                        (start + F.char_length(F.btrim(word, marks))).alias("end"))
        spans = F.when(F.array_contains(terms, _term(word)), F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct((done.at + F.char_length(word) + 1).alias("at"), spans.alias("spans"))

    return F.reduce(F.split(text, _SPACE, -1), none, place, lambda done: done.spans)


def sanitise(docs: DataFrame, min_contexts: int = MIN_CONTEXTS, generalise: float = GENERALISE,
             remove: float = REMOVE) -> DataFrame:
    """``docs`` with personal data and revealing terms taken out of ``text``, plus ``found`` and ``terms``.

    ``found`` lists addresses and numbers by kind (email, ip, card, phone) and start; ``terms`` the
    revealing terms outside them, by start. Places are code points of the text as given, ends
    exclusive. In the text, ``[email]`` and so on stands for each of them, ``[name]`` for a
    generalised term with a capital and ``[word]`` for any other; removed terms leave nothing. Where
    matches overlap, the one that starts first is replaced, with all it touches. Null text comes
    back empty. Rows without a ``doc_id`` keep their terms; rows that repeat one are one document in
    all counts. Input columns named ``found`` or ``terms`` are replaced.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    root = scratch_folder(spark, "personal-data")
    docs = docs.drop("found", "terms")
    marked = find_personal_data(docs)
    (marked.where(F.size("found") > 0).select("doc_id", "text", "found").write.parquet(f"{root}/found"))
    telling = revealing_terms(docs.select("doc_id", "text"), spark.read.parquet(f"{root}/found"), min_contexts,
                              generalise, root)
    telling.write.parquet(f"{root}/telling")
    telling = spark.read.parquet(f"{root}/telling")
    if telling.isEmpty():
        marked = marked.withColumn("terms", F.array().cast(f"array<{SPAN}>")).withColumn("_gone", F.array().cast("array<string>"))
    else:
        held = (docs_with_terms(docs.select("doc_id", "text"), telling).join(telling, "term").groupBy("doc_id")
                .agg(F.collect_set("term").alias("_held"),
                     F.collect_set(F.when(F.col("disclosure") >= remove, F.col("term"))).alias("_gone")))
        marked = marked.join(held, "doc_id", "left")
        apart = lambda t: ~F.exists("found", lambda f: (f.start < t.end) & (t.start < f.end))
        places = F.when(F.col("_held").isNotNull(), F.filter(_term_spans(F.col("text"), F.col("_held")), apart))
        marked = marked.withColumn("terms", F.coalesce(places, F.array().cast(f"array<{SPAN}>"))).drop("_held")
    clean = _without(text_or_empty(), F.concat("found", "terms"), F.col("_gone"))
    return marked.select(*[clean.alias("text") if c == "text" else F.col(c) for c in docs.columns], "found", "terms")


def _without(text: Column, spans: Column, gone: Column) -> Column:
    """``text`` with a placeholder for each span."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    part = lambda a, b: F.substring(text, a + 1, F.greatest(b - a, F.lit(0)))

    def replace(done: Column, span: Column) -> Column:
        word = part(span.start, span.end)
        general = F.when(word.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        mark = (F.when(span.kind != TERM, F.concat(F.lit("["), span.kind, F.lit("]")))
                .when(F.array_contains(gone, _term(word)), "").otherwise(general))
        covered = span.start < done.at
        return F.struct(F.greatest(done.at, span.end).alias("at"),
                        F.when(covered, done.text).otherwise(F.concat(done.text, part(done.at, span.start), mark)).alias("text"))

    by_place = F.array_sort(spans, lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(b.end - a.end))
    whole = F.reduce(by_place, start, replace, lambda done: F.concat(done.text, part(done.at, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many addresses and numbers it holds, and the place of all that has to go."""
    found = sanitise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in FORMS],
                        F.sha2(F.encode(_written(F.col("found")), "UTF-8"), 256).alias("base_sha256"),
                        _written(F.concat("found", "terms")).alias("spans"))
