"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return: [\x20\x09-\x0D].
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes Spark's faster ``lower``."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def hash_pair(value: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes; together wide enough to stand for the value."""
    return F.xxhash64(value), F.xxhash64(F.lit(7), value)
