"""Conversations as training texts of bounded length, with a mask of what to learn.

A conversation is cut between turns by the running sum of its tokens, control strings
included. Every text keeps the system turn and repeats a little history; the mask covers each
assistant turn once, in the text where it is new. Turns are marked by control strings, and the
same strings inside a turn are escaped, so a text can be read back exactly. All steps are
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 1024
HISTORY_TOKENS = 128
OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
_ESCAPES = {OPEN: "\\1", SAYS: "\\2", CLOSE: "\\3"}
# Words and single marks: a simple stand-in for the tokens of any vocabulary.
_TOKEN = r"\w+|[^\w\s]"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control, code in _ESCAPES.items():
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """Undo ``escape``. Doubled backslashes are parted first, so a code is never seen inside them."""
    def restore(part: Column) -> Column:
        for control, code in _ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(control))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), restore), "\\")


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS,
                         history: int = HISTORY_TOKENS) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss`` for rows of ``conv_id, turn, role, text``.

    A text holds the system turn (a first turn of that role), turns of the previous text worth
    up to ``history`` tokens, and new turns; all together at most ``budget`` tokens, unless a
    single turn is longer. ``n_repeated`` counts its leading turns that an earlier text had as
    new. ``loss`` lists the start (from 0) and length, in characters of ``text``, of each new
    assistant turn. Null roles and texts count as empty. Turns with the same number, or none,
    are ordered by role and text; repeated rows are turns of their own. Other columns are ignored.
    """
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(SAYS))
    formatted = F.concat(head, escape(F.col("text")), F.lit(CLOSE))
    t = (t.withColumn("tokens", F.regexp_count(formatted, F.lit(_TOKEN)).cast("long"))
         .withColumn("pos", F.row_number().over(ordered))
         .withColumn("end", F.sum("tokens").over(ordered)))
    t = t.withColumn("is_system", (F.col("pos") == 1) & (F.col("role") == "system"))
    by_pos = whole.orderBy("pos")
    so_far = by_pos.rowsBetween(Window.unboundedPreceding, 0)
    kept = F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole)
    # Turns no longer than a stretch that start in the same one fill two stretches at most.
    t = t.withColumn("stretch", F.greatest(F.lit(1), F.floor((budget - history - kept) / 2)))
    t = t.withColumn("long", F.col("tokens") > F.col("stretch"))
    t = t.withColumn("number", F.floor((F.col("end") - F.col("tokens")) / F.col("stretch")))
    cut = (F.col("long") | F.lag("long").over(by_pos) | (F.col("number") != F.lag("number").over(by_pos)))
    t = t.withColumn("span", F.sum(F.when((F.col("pos") > 1) & cut, 1).otherwise(0)).over(so_far))
    t = (t.withColumn("last", F.max("span").over(whole))
         .withColumn("span_end", F.max("end").over(Window.partitionBy("conv_id", "span"))))
    recent = ((F.col("span_end") - F.col("end") + F.col("tokens") <= history) & (F.col("span") < F.col("last")))
    windows = (F.when(F.col("is_system"), F.sequence("span", "last"))
               .when(recent, F.array(F.col("span"), F.col("span") + 1)).otherwise(F.array("span")))
    t = (t.select("conv_id", "pos", "span", "role", head.alias("head"), escape(F.col("text")).alias("body"),
                  F.explode(windows).alias("window"))
         .withColumn("piece", F.concat("head", "body", F.lit(CLOSE + "\n"))))
    before = Window.partitionBy("conv_id", "window").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("piece")).over(before), F.lit(0)) + F.char_length("head")
    target = (F.col("role") == "assistant") & (F.col("window") == F.col("span"))
    t = t.withColumn("loss", F.when(target, F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length"))))
    parts = F.sort_array(F.collect_list(F.struct("pos", "piece", "loss")))
    return (t.groupBy("conv_id", "window")
            .agg(parts.alias("parts"), F.count_if(F.col("window") != F.col("span")).alias("n_repeated"))
            .select("conv_id", "window", F.array_join("parts.piece", "").alias("text"), "n_repeated",
                    F.filter("parts.loss", lambda x: x.isNotNull()).alias("loss")))


def read_back(windows: DataFrame) -> DataFrame:
    """``windows`` plus ``turns``, the new turns (role, text) in each text, and ``learned``,
    the texts under its mask, both with the escapes undone."""
    pieces = F.split("text", CLOSE + "\n")
    new = F.slice(pieces, F.col("n_repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("n_repeated").cast("int"))
    fields = F.transform(new, lambda p: F.split(F.substr(p, F.lit(len(OPEN) + 1)), SAYS))
    turns = F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))
    learned = F.transform("loss", lambda x: unescape(F.substr(
        F.col("text"), (x["start"] + 1).cast("int"), x["length"].cast("int"))))
    return windows.withColumns({"turns": turns, "learned": learned})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what its formatted texts hold, read back from them.

    A digest needs all turns of a conversation in one value, so this report, unlike the
    formatted texts, takes memory in proportion to the longest conversation.
    """
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    parts = (read_back(format_conversations(turns))
             .select("conv_id", F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned")).alias("part"),
                     F.size("turns").alias("n"), F.char_length("text").alias("chars")))
    whole = (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("n").alias("n_turns"),
                                          F.sum("chars").alias("formatted_chars"))
             .withColumn("learned", F.array_join("parts.learned", "")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return whole.select("conv_id", "n_turns", digest(F.array_join("parts.said", "")).alias("turns_sha256"),
                        F.char_length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
                        "formatted_chars")
