"""Quality rules and an isolation forest over their statistics.

Two fixed rules reject very short and very repetitive documents. For the others, word length
and the shares of symbols and capitals feed an isolation forest: a document that random
splits separate after few steps is unusual. The score above which a document is dropped
comes from labelled documents. (Shares of digits, marks and repeated lines were left out:
addresses and banners in good documents made those look unusual.)

The forest grows on the driver from a bounded sample, ``TREES * TREE_ROWS`` rows at most in
expectation; statistics, calibration counts and verdicts cover every document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
TREE_ROWS = 256
#: Share of the documents labelled good that the calibrated threshold must keep.
MIN_GOOD_KEPT = 0.99
_BINS = 2_000
_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = list(b"#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FEATURES = ["word_length", "symbol_share", "capital_share"]


def _repeated_words(words: list[bytes]) -> int:
    """Words lying in a 3-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    w = np.array([codes.setdefault(x, len(codes)) for x in words], dtype=np.int64)
    # Renumber the pairs first, so that the combined code fits 64 bits for any vocabulary.
    pairs = np.unique(w[:-2] * len(codes) + w[1:-1], return_inverse=True)[1]
    _, where, counts = np.unique(pairs * len(codes) + w[2:], return_inverse=True, return_counts=True)
    again = counts[where] > 1
    covered = np.zeros(len(w), dtype=bool)
    for shift in range(3):
        covered[shift:len(w) - 2 + shift] |= again
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple:
    """The rule counts and the forest's features of one whole text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()  # splits at exactly the six ASCII white-space bytes
    byte = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    chars = int(byte.sum() - byte[0x80:0xC0].sum() - byte[_SPACES].sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    dup_lines, repeats = len(lines) - len(set(lines)), _repeated_words(words)
    symbols = int(byte[_SYMBOLS].sum())
    return (len(words), chars, symbols, dup_lines, repeats, chars / max(len(words), 1),
            symbols / max(chars, 1), byte[65:91].sum() / max(chars, 1))


def _expected_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` points."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Trees of random splits, stored as complete binary trees of fixed depth."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.rows = min(tree_rows, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.rows, 2)))))
        shape = (trees, 2 ** (self.depth + 1) - 1)
        self.feature = np.full(shape, -1)
        self.cut, self.path = np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            self._grow(t, 0, 0, rows[random.choice(len(rows), self.rows, replace=False)], random)

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, random: np.random.Generator) -> None:
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth == self.depth or not len(varied):
            self.path[t, node] = depth + _expected_depth(len(rows))
            return
        f = random.choice(varied)
        cut = random.uniform(low[f], high[f])
        self.feature[t, node], self.cut[t, node] = f, cut
        right = rows[:, f] > cut
        self._grow(t, 2 * node + 1, depth + 1, rows[~right], random)
        self._grow(t, 2 * node + 2, depth + 1, rows[right], random)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the mean path, the higher the score."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for t in range(len(self.feature)):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                f = self.feature[t, node]
                step = 2 * node + 1 + (rows[each, f] > self.cut[t, node])
                node = np.where(f < 0, node, step)
            total += self.path[t, node]
        return 2.0 ** (-total / len(self.feature) / max(float(_expected_depth(self.rows)), 1.0))


def _threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score that best parts good from bad labelled documents; 2 (drop none) without both kinds."""
    labelled = scored.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    bins = (labelled.groupBy(F.floor(F.col("anomaly") * _BINS).cast("int").alias("bin"), "quality")
            .count().toPandas())
    counts = np.zeros((2, _BINS + 2))
    for b, quality, n in bins.itertuples(index=False):
        counts[quality, b] += n
    bad, good = counts
    if not bad.sum() or not good.sum():
        return 2.0
    above = lambda x: x[::-1].cumsum()[::-1] / x.sum()
    lost = above(good)
    gain = np.where(lost <= 1 - MIN_GOOD_KEPT, above(bad) - lost, -1.0)
    return float(np.argmax(gain)) / _BINS


def _sampled_hashes(documents: int) -> int:
    """How many of a million hash values the forest's sample takes: one at least, however many documents."""
    return max(1, int(min(1.0, TREES * TREE_ROWS / max(documents, 1)) * 1_000_000))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the rule counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``.

    ``labels`` holds ``doc_id, quality`` (1 good, 0 bad). Null or empty text has no words and
    fails the rules. Without documents that pass the rules there is no forest and ``anomaly``
    is 0; without labels of both kinds only the rules decide. Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf(", ".join([f"{x} long" for x in _COUNTS] + [f"{x} double" for x in _FEATURES]))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(x) for x in texts], columns=_COUNTS + _FEATURES)

    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    stats = (docs.select("doc_id", statistics("text").alias("s")).select("doc_id", "s.*")
             .withColumn("base_failed", (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n))
             .checkpoint())
    passed = stats.where(~F.col("base_failed"))
    sample = (passed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < _sampled_hashes(passed.count()))
              .select("doc_id", *_FEATURES).toPandas().sort_values(["doc_id", *_FEATURES]))
    if sample.empty:
        scored = stats.withColumn("anomaly", F.lit(0.0))
    else:
        forest = IsolationForest(sample[_FEATURES].to_numpy())

        @F.pandas_udf("double")
        def anomaly(*columns: pd.Series) -> pd.Series:
            return pd.Series(forest.score(np.stack([c.to_numpy() for c in columns], axis=1)))

        scored = stats.withColumn("anomaly", anomaly(*_FEATURES))
    limit = _threshold(scored.where(~F.col("base_failed")), labels)
    return scored.select("doc_id", *_COUNTS, "base_failed", "anomaly",
                         (~F.col("base_failed") & (F.col("anomaly") < limit)).alias("kept"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    return judge_quality(docs, labels)
