"""Signed quantities and movement-type tests.

Type comparison is binary: only ``IN`` and ``OUT`` exactly are receipts and
issues. Quantities are widened to 64 bits before any arithmetic so sums of
values near 2^31 and the negation of the smallest 32-bit value cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerworks.schema import ISSUE, RECEIPT


def qty64(column: str = "quantity") -> Column:
    return F.col(column).cast("long")


def is_receipt(column: str = "movement_type") -> Column:
    return F.col(column) == F.lit(RECEIPT)


def is_issue(column: str = "movement_type") -> Column:
    return F.col(column) == F.lit(ISSUE)


def units_in() -> Column:
    """The quantity of an exact receipt, else 0."""
    return F.when(is_receipt(), qty64()).otherwise(F.lit(0).cast("long"))


def units_out() -> Column:
    """The quantity of an exact issue, else 0."""
    return F.when(is_issue(), qty64()).otherwise(F.lit(0).cast("long"))


def balance_delta() -> Column:
    """Per-warehouse balance change: receipts add, issues subtract, other types add 0."""
    return units_in() - units_out()


def total_delta() -> Column:
    """Product-total change used by the low-stock report: an exact receipt adds,
    every other type (issues, unknown or mis-cased types) subtracts."""
    return F.when(is_receipt(), qty64()).otherwise(-qty64())


def month_start(column: str = "movement_date") -> Column:
    return F.trunc(F.col(column), "month")
