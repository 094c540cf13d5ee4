"""Strict conversions of raw text to ledger types.

Spark's own casts are lenient (they trim spaces, accept ``2026`` as a date,
truncate ``1.5`` to 1), so each conversion first checks the text against the
exact format and only then casts; a non-conforming value becomes null and is
reported by the caller as a type violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, not $: in Java regular expressions $ also matches
# before a final line break, and the casts would then trim it away.
# Integer text: optional sign, digits only, no white space.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Calendar date text: four-digit year, two-digit month and day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def integer(column: str | Column, type_name: str = "bigint") -> Column:
    """Integer text converted to ``type_name``; null if malformed or out of range."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def decimal(column: str | Column, type_name: str = "decimal(10,2)") -> Column:
    """Decimal text rounded half up to the type's scale; null if malformed or too large."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def strict_date(column: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a real calendar date; null otherwise."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(value)
