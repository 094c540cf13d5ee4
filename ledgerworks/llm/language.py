"""Language identification in two steps: the family first, then the language within it.

Texts become frequencies of hashed 3-byte sequences of letters. Linear support vector
machines, one for each pair of families and one for each pair of languages of a family,
vote; only closely related languages are ever compared directly. Training uses a bounded
sample of labelled documents and fits all separators side by side; prediction reads whole texts.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ISO 639-1 codes by family. Any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNKNOWN = "und"
#: Expected number of different labelled texts of each language used for training, at most.
SAMPLE_PER_LANGUAGE = 1_000
DIMENSIONS = 2_048
#: Classes whose texts meet in one training task, for each of its two sides.
BLOCK = 4
_LETTER = re.compile(r"[^\W\d_]")
# Letters in lower case and bytes of non-ASCII characters stay, all else becomes a space.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
                  for b in range(256)], dtype=np.int64)


def _family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), f"only {language}")


def text_features(text: str | None) -> np.ndarray:
    """Scaled frequencies of the hashed 3-byte sequences that hold a letter."""
    b = _FOLD[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    b = np.concatenate(([32], b, [32]))
    code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    code = code[b[1:-1] != 32]
    counts = np.bincount((code * 0x9E3779B1 >> 13) % DIMENSIONS, minlength=DIMENSIONS)
    return counts * (100.0 / max(len(code), 1))


class LanguageModel:
    """Pairwise linear separators of families and of the languages in each family."""

    def __init__(self, languages: list[str], separators: dict):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(_family(language), []).append(language)
        self.pairs = list(separators)
        self.weights = np.array([separators[p][0] for p in self.pairs]).reshape(len(self.pairs), DIMENSIONS)
        self.bias = np.array([separators[p][1] for p in self.pairs])

    def _vote(self, classes: list[str], margins: dict) -> tuple[str, float]:
        """The class that wins most pairs, and its confidence in the closest of them."""
        wins = {c: [0, 0.0] for c in classes}
        least = dict.fromkeys(classes, 1.0)
        for a, b in combinations(classes, 2):
            m = margins[a, b]
            for c, own in ((a, m), (b, -m)):
                wins[c][0] += own > 0
                wins[c][1] += own
                least[c] = min(least[c], 1 / (1 + np.exp(-np.clip(2 * own, -50, 50))))
        best = max(classes, key=lambda c: wins[c])
        return best, least[best]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            if not self.families or not text or not _LETTER.search(text):
                out.append((UNKNOWN, 0.0))
                continue
            margins = dict(zip(self.pairs, self.weights @ text_features(text) + self.bias))
            family, sure = self._vote(list(self.families), margins)
            language, closer = self._vote(self.families[family], margins)
            out.append((language, float(sure * closer)))
        return pd.DataFrame(out, columns=["lang_pred", "score"])


def fit_separator(rows: list[np.ndarray], values: list[np.ndarray], side: np.ndarray,
                  penalty: float = 0.1, passes: int = 30) -> np.ndarray:
    """Weights, and the bias as the last of them, of a linear support vector machine.

    ``rows`` and ``values`` hold the places and values of each text's features, ``side`` is 1 or
    -1. Coordinate descent on the dual: each text in turn corrects the weights as far as its own
    multiplier may go, until a pass changes next to nothing.
    """
    most = 1 / (penalty * len(rows))
    weights, multiplier = np.zeros(DIMENSIONS + 1), np.zeros(len(rows))
    squares = [float(v @ v) for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = side[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(multiplier[i] - slack / squares[i], 0.0), most)
            if new != multiplier[i]:
                weights[rows[i]] += (new - multiplier[i]) * side[i] * values[i]
                moved = max(moved, abs(new - multiplier[i]) * squares[i])
                multiplier[i] = new
        if moved < 1e-3:
            break
    return weights


def _training_plan(languages: list[str]) -> list[tuple[str, str, str, int, int, int]]:
    """``lang, level, class, own_block, first, second``: the training tasks that need a language's texts.

    The families form one level and the languages of each family another. A task compares two
    blocks of classes of one level, or one block with itself, so a text travels once for each
    block of its level and not for each pair.
    """
    members: dict[str, list[str]] = {}
    for language in languages:
        members.setdefault(_family(language), []).append(language)
    levels = {"": {f: own for f, own in sorted(members.items())}}
    levels |= {f: {x: [x] for x in own} for f, own in members.items()}
    plan = []
    for level, classes in levels.items():
        blocks = range((len(classes) + BLOCK - 1) // BLOCK)
        for i, (name, own) in enumerate(classes.items()):
            plan += [(x, level, name, i // BLOCK, *sorted((i // BLOCK, other)))
                     for x in own for other in blocks if len(classes) > 1]
    return plan


def _fit_block(rows: pd.DataFrame) -> pd.DataFrame:
    """All separators of one training task."""
    rows = rows.sort_values(["lang", "hash"])
    ones = np.ones(1)
    places = [np.append(p, DIMENSIONS) for p in rows["places"]]
    values = [np.concatenate((v, ones)).astype(np.float64) for v in rows["amounts"]]
    classes, blocks = rows["class"].to_numpy(), dict(zip(rows["class"], rows["own_block"]))
    across = rows["first"].iloc[0] != rows["second"].iloc[0]
    found = []
    for a, b in combinations(sorted(blocks), 2):
        if across and blocks[a] == blocks[b]:
            continue
        use = np.flatnonzero((classes == a) | (classes == b))
        side = np.where(classes[use] == a, 1.0, -1.0)
        found.append((a, b, fit_separator([places[i] for i in use], [values[i] for i in use], side).astype(np.float32)))
    return pd.DataFrame(found, columns=["a", "b", "weights"])


def train_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is missing or the text has no letter are left out.

    However many languages there are, two queries do this: one sizes the sample, one fits.
    """
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.withColumn("hash", F.xxhash64("text"))
    # Sampling up to a hash is repeatable and needs no sort. Copies of a text count once, and the
    # smallest hash is always in.
    found = usable.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min("hash").alias("least"))
    last = {r["lang"]: max(r["least"], min((1 << 64) * per_language // r["n"], (1 << 64) - 1) - (1 << 63))
            for r in found.collect()}
    languages = sorted(last)
    if len(languages) < 2:
        return LanguageModel(languages, {})

    @F.pandas_udf("places array<int>, amounts array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        vectors = [text_features(x) for x in texts]
        places = [np.flatnonzero(v) for v in vectors]
        return pd.DataFrame({"places": places, "amounts": [v[p] for v, p in zip(vectors, places)]})

    bound = F.create_map(*[F.lit(x) for item in last.items() for x in item])[F.col("lang")]
    sample = (usable.where(F.col("hash") <= bound).dropDuplicates(["lang", "hash"])
              .select("lang", "hash", features("text").alias("_f")).select("lang", "hash", "_f.*"))
    plan = labelled.sparkSession.createDataFrame(
        _training_plan(languages), "lang string, level string, class string, own_block int, first int, second int")
    fitted = (sample.join(F.broadcast(plan), "lang").groupBy("level", "first", "second")
              .applyInPandas(_fit_block, "a string, b string, weights array<float>"))
    separators = {(r["a"], r["b"]): (np.array(r["weights"][:-1]), r["weights"][-1]) for r in fitted.collect()}
    model = LanguageModel(languages, separators)
    model.families = dict(sorted(model.families.items()))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    ``und`` with score 0 where the text is null or has no letter, and for every row if the
    model knows no language. Input columns of these two names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    rest = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*rest, predict("text").alias("_p")).select(*rest, "_p.lang_pred", "_p.score")


def held_out() -> Column:
    """A fixed third of the documents, by id, which training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; two thirds of the labelled ones train the model."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text", held_out().alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
