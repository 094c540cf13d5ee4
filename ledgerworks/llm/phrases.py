"""Set phrases of each language: words that occur together far more often than apart.

Frequent phrases are mined from a sample first. The phrases frequent there, and all that extend
two of them by a word (the border), are then counted in the whole corpus, exactly. A border
phrase that turns out frequent had been missed by the sample; phrases that extend it have not
been counted yet, and another pass counts those, until no pass finds a missed one. A phrase is
never more frequent than its parts, so no frequent phrase is left out.

Tasks know the proposed phrases by one bit array of bounded size. A phrase that shares its bit with
a proposed one is counted for nothing, but every count stays exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.llm.batches import by_text_size
from ledgerworks.llm.shingles import mix
from ledgerworks.session import ensure_checkpoint_dir

MIN_COUNT = 30
#: Share of the documents that propose phrases.
SAMPLE = 0.1
LONGEST = 4
#: Phrases inside a longer one with this percentage of their count are part of it.
INSIDE_PERCENT = 80
TOP = 2_000
#: Most bits that stand for the proposed phrases. More phrases than that cost time, not exactness.
PROPOSAL_BITS = 1 << 27

_BITMAP = 1 << 15
_BATCH_BYTES = 4 << 20


def _hashes(words: pa.Array, lang: str) -> np.ndarray:
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()), np.uint64, len(words))
    return mix(own + np.uint64(xxhash.xxh3_64_intdigest(lang)))


def _longer(keys: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Keys of phrases of ``n`` words from those of their first n - 1, at every place that has n words."""
    return mix(keys[:len(hashes) - n + 1] + np.uint64(n)) + hashes[n - 1:] if len(hashes) >= n else hashes[:0]


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def _distinct(at: np.ndarray, starts: np.ndarray, n: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each different phrase of ``n`` numbered words, and how many starts have it."""
    code, codes = at[starts], known
    for i in range(1, n):
        if codes * known >= 1 << 63:
            code = np.unique(code, return_inverse=True)[1]
            codes = len(starts)
        code, codes = code * known + at[starts + i], codes * known
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return starts[first], counts


def _count_phrases(texts: pa.Array, lang: str, proposed: np.ndarray,
                   before: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases and their counts: those whose parts are all ``proposed``, but not all ``before``.

    Without ``before``, single words and their total (as an empty phrase) are counted too.
    """
    # A separate full stop ends each piece, and each text.
    pieces = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n-\r]", " . ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(".", pieces, ".", " ")).flatten().dictionary_encode()
    at, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    is_word = ~np.isin(at, pc.index_in(pa.array([".", ""], known.type), known).drop_null().to_numpy())
    if before is None:
        counts = np.bincount(at[is_word], minlength=len(known))
        yield pa.array([""], known.type), counts.sum(keepdims=True)
        yield known.filter(pa.array(counts > 0)), counts[counts > 0]
    hashes = _hashes(known, lang)[at]
    # At each place: the key of the phrase that starts there, and whether it was or is proposed.
    keys = hashes
    now = is_word & _holds(proposed, keys)
    then = np.zeros(len(at), bool) if before is None else is_word & _holds(before, keys)
    for n in range(2, LONGEST + 1):
        now, then = now[:-1] & now[1:], then[:-1] & then[1:]
        starts, counts = _distinct(at, np.flatnonzero(now & ~then), n, len(known))
        yield pc.binary_join_element_wise(*[known.take(pa.array(at[starts + i])) for i in range(n)], " "), counts
        if n < LONGEST and now.any():
            keys = _longer(keys, hashes, n)
            now &= _holds(proposed, keys)
            if before is not None:
                then &= _holds(before, keys)


def _counted(docs: DataFrame, proposed: np.ndarray, before: np.ndarray | None, least: int) -> DataFrame:
    """``lang, phrase, count`` of the phrases due in this pass that occur ``least`` times or more."""
    packed = [None if bits is None else zlib.compress(bits, 1) for bits in (proposed, before)]
    share = docs.sparkSession.sparkContext.broadcast(packed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposals = [None if bits is None else np.frombuffer(zlib.decompress(bits), np.uint8) for bits in share.value]
        for batch in by_text_size(batches, limit=_BATCH_BYTES):
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for phrases, counts in _count_phrases(texts, lang, *proposals):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases.cast(pa.string()),
                         pa.array(counts.astype(np.int64))], ["lang", "phrase", "count"])
            pa.default_memory_pool().release_unused()

    counted = (docs.mapInArrow(count, "lang string, phrase string, count long")
               .groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least).checkpoint())
    share.unpersist()
    return counted


def _with_missed(phrases: DataFrame, proposed: np.ndarray) -> np.ndarray | None:
    """The proposal with those of ``phrases`` it lacks and that can be extended, or None if it has them all."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                words = pc.split_pattern(batch["phrase"].filter(pc.equal(batch["lang"], lang)), " ")
                for n in range(1, LONGEST):
                    hashes = _hashes(words.filter(pc.equal(pc.list_value_length(words), n)).flatten(), lang)
                    keys = hashes
                    for longer in range(2, n + 1):
                        keys = _longer(keys, hashes, longer)
                    keys = keys[::n]
                    new = keys[~_holds(proposed, keys)] % np.uint64(8 * len(proposed))
                    yield pa.RecordBatch.from_arrays([pa.array(new.astype(np.int64) + 1)], ["bit"])

    missed = (phrases.where("phrase != ''").select("lang", "phrase").mapInArrow(bits, "bit long")
              .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    if not missed:
        return None
    proposed = proposed.copy()
    for row in missed:
        start = (row.bucket - 1) * _BITMAP // 8
        proposed[start:start + _BITMAP // 8] |= np.frombuffer(row.bits, np.uint8)
    return proposed


def _close(docs: DataFrame, proposed: np.ndarray, least: int) -> tuple[DataFrame, np.ndarray]:
    """All phrases that occur ``least`` times in ``docs``, and the proposal that holds them."""
    found, before, due = None, None, proposed
    while due is not None:
        counted = _counted(docs, due, before, least)
        found = counted if found is None else found.unionByName(counted)
        before, due = due, _with_missed(counted, due)
    return found, before


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """``lang, phrase, count``: phrases of up to four words that occur ``min_count`` times in a language.

    Texts have A-Z lower-cased and are cut into pieces at ``. , ; : ! ?`` and line ends, and those
    into words at spaces and tabs. All occurrences within a piece count, overlapping ones too. The
    empty phrase stands for the number of all words. A missing language is ``und``; missing texts
    are empty, and repeated rows count again. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(sample * 1_000_000))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(PROPOSAL_BITS, max(_BITMAP, 1 << (size // 8).bit_length()))
    _, proposed = _close(drawn, np.zeros(bits // 8, np.uint8), max(2, int(min_count * sample / 2)))
    return _close(texts, proposed, min_count)[0]


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE, top: int = TOP) -> DataFrame:
    """The ``top`` set phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to 4 words with count ``a`` is cut in two where that scores lowest, and ``l``
    and ``r`` are the counts of the parts: ``score`` is a million for parts that never occur
    apart. Phrases that mostly occur inside a longer one are left out. Ties go to the more
    frequent phrase, then by binary order. ``n`` is the number of words in the language.
    """
    counts = frequent_phrases(docs, min_count, sample)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("count").alias("a"), words.alias("words")).where(F.size("words") > 1)

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("head", part(F.lit(1), F.col("k")))
            .withColumn("tail", part(F.col("k") + 1, F.size("words") - F.col("k"))))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    scored = (cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"])
              .withColumn("doubled", wide("a") * 2_000_000).withColumn("apart", wide("l") + wide("r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("doubled div apart").alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: part(start, length))))
    longer = (phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    inside = F.coalesce(wide("longer") * 100 >= wide("a") * INSIDE_PERCENT, F.lit(False))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (scored.join(longer, ["lang", "phrase"], "left").where(~inside)
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
    total = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l",
                                             "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest set phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet").select("lang", "text"))
