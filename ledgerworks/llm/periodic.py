"""Find and collapse stretches of text that repeat themselves, such as looping generated prose.

A run is a longest stretch of words in which every word equals the one ``period`` words before.
Runs are found with a suffix automaton: words are appended one by one, and every state knows
where its strings ended last. The states of all suffixes of the text so far form a path in the
tree of suffix links. That path is kept as in a link-cut tree, in pieces with the same last end,
each a splay tree. Walking it for a new word meets few pieces; one whose last end is ``d`` words
back, and whose strings are long enough, is a run of period ``d``. Then the whole path ends here.

Most texts have no run. So the automaton only reads stretches in which every few words have
occurred shortly before, which a run cannot be without.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.llm.batches import by_text_size
from ledgerworks.llm.shingles import mix

#: Shortest run in words, and the least number of times that its period fits into it.
MIN_WORDS = 6
MIN_REPEATS = 4

RUN = "struct<start: long, length: long, period: long>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


class LastOccurrences:
    """A suffix automaton of the words appended so far, with the last end of every state.

    State 1 is the empty text. ``up``, ``left`` and ``right`` hold the splay trees, ordered by
    depth; the root of each knows the last end of all its states.
    """

    def __init__(self) -> None:
        self.step: list[dict[int, int]] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.up, self.left, self.right, self.last = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.whole, self.size = 1, 0

    def _state(self, step: dict[int, int], length: int) -> int:
        self.step.append(step)
        self.length.append(length)
        for column in (self.link, self.up, self.left, self.right):
            column.append(0)
        self.last.append(-1)
        return len(self.length) - 1

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner:
            up[inner] = p
        if left[g] == p:
            left[g] = x
        elif right[g] == p:
            right[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right, rotate = self.up, self.left, self.right, self._rotate
        top = x
        p = up[x]
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            if g and (left[g] == p or right[g] == p):
                rotate(p if (left[g] == p) == (left[p] == x) else x)
                top = g
            else:
                top = p
            rotate(x)
            p = up[x]
        self.last[x] = self.last[top]

    def _extend(self, word: int) -> int:
        step, link, length = self.step, self.link, self.length
        new = self._state({}, length[self.whole] + 1)
        p = self.whole
        while p and word not in step[p]:
            step[p][word] = new
            p = link[p]
        if not p:
            parent = 1
        else:
            parent = step[p][word]
            if length[parent] != length[p] + 1:
                # Its shorter strings now end here too: part them off, above it on the same path.
                longer, parent = parent, self._state(dict(step[parent]), length[p] + 1)
                link[parent], link[longer] = link[longer], parent
                self._splay(longer)
                above = self.left[parent] = self.left[longer]
                if above:
                    self.up[above] = parent
                self.left[longer], self.up[parent] = parent, longer
                while p and step[p].get(word) == longer:
                    step[p][word] = parent
                    p = link[p]
        link[new] = self.up[new] = parent
        self.whole = new
        return new

    def append(self, word: int) -> Iterator[tuple[int, int]]:
        """Add a word; yield ``(last end, length)`` for the longest suffix with each earlier last end."""
        up, right, last, length = self.up, self.right, self.last, self.length
        x = self._extend(word)
        y = up[x]
        while y:
            self._splay(y)
            yield last[y], length[y]
            if right[y]:
                last[right[y]] = last[y]
            right[y] = x
            x, y = y, up[y]
        last[x] = self.size
        self.size += 1


def _runs_of(words: list[int], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period)."""
    seen, ends = LastOccurrences(), {}
    for i, word in enumerate(words):
        for last, length in seen.append(word):
            period = i - last
            if length >= (min_repeats - 1) * period and length + period >= min_words and last >= 0:
                ends[i - length - period + 1, period] = i
    return [(start, end - start + 1, period) for (start, period), end in ends.items()]


def _stretches(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Disjoint parts of a text that hold all its runs.

    All words of a run but the first period repeat those one period earlier. So each few
    successive words among them have occurred at most a period before.
    """
    few = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, min_words + 1))
    n = len(words) - few + 1
    if n < 2:
        return []
    hashes = np.zeros(n, np.uint64)
    for i in range(few):
        hashes = mix(hashes + words[i:i + n].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    again = hashes[order][1:] == hashes[order][:-1]
    at, back = order[1:][again], (order[1:] - order[:-1])[again]
    by_place = np.argsort(at)
    at, back = at[by_place], back[by_place]
    while len(at):
        first = np.flatnonzero(np.insert(np.diff(at) != 1, 0, True))
        count = np.diff(np.append(first, len(at)))
        longest_period = (count + few - 1) // (min_repeats - 1)
        near = back <= np.repeat(longest_period, count)
        if near.all():
            break
        at, back = at[near], back[near]
    if not len(at):
        return []
    parts: list[tuple[int, int]] = []
    for a, b in zip((at[first] - longest_period).tolist(), (at[first] + count + few - 1).tolist()):
        a = max(a, 0)
        if parts and a <= parts[-1][1]:
            a, b = min(a, parts[-1][0]), max(b, parts[-1][1])
            parts.pop()
            while parts and a <= parts[-1][1]:
                a = min(a, parts.pop()[0])
        parts.append((a, b))
    return parts


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """The runs of a text of numbered words as (start, length, period), by start, then period."""
    found = [(a + start, length, period) for a, b in _stretches(words, min_words, min_repeats)
             for start, length, period in _runs_of(words[a:b].tolist(), min_words, min_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with every run cut down to its first period, plus ``n_words`` and ``runs``.

    Words are parted by ASCII white space and compared exactly. A run has at least ``min_words``
    words and ``min_repeats`` (2 or more) times its period, which is its smallest one. ``runs``
    lists start (word number from 0), length and period by start, then period. A word goes if any
    run holds it after its first period. The text comes back with one space between words; null
    or blank text comes back empty. Other columns, ``doc_id`` among them, pass through unread;
    input columns named ``n_words`` or ``runs`` are replaced.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs two words and two periods at least")
    rest = docs.drop("n_words", "runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            text = pc.ascii_trim_whitespace(pc.fill_null(batch["text"], ""))
            words = pc.ascii_split_whitespace(text)
            flat = words.flatten()
            # A text without words is split into one empty word.
            keep = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
            codes = flat.dictionary_encode().indices.to_numpy()
            ends = words.offsets.to_numpy() - words.offsets[0].as_py()
            counts, runs = np.add.reduceat(np.append(keep, False), ends[:-1], dtype=np.int64), []
            for a, b in zip(ends, ends[1:]):
                found = find_runs(codes[a:b], min_words, min_repeats)
                for start, length, period in found:
                    keep[a + start + period:a + start + length] = False
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            offsets = np.concatenate(([0], np.cumsum(keep)))[ends].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(offsets), flat.filter(pa.array(keep)))
            text = pc.binary_join(kept, " ")
            columns = [text if name == "text" else batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts), pa.array(runs, _ARROW_RUNS)],
                                             [*batch.schema.names, "n_words", "runs"])

    fields = [*rest.schema.fields, *T.StructType.fromDDL(f"n_words long, runs array<{RUN}>").fields]
    return rest.mapInArrow(collapse, T.StructType(fields))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one repeated most often, and digests of all runs and the text left.

    The most repeated run has the greatest length for its period; ties go to the earliest, then
    to the smallest period.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    better = lambda one, two: two.length * one.period > one.length * two.period
    most = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.try_element_at("runs", F.lit(1)),
                    lambda one, two: F.when(better(one, two), two).otherwise(one))
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                    digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
                    digest(F.col("text")).alias("collapsed_sha256")))
