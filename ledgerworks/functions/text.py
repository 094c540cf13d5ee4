"""Text rules used by the reports: order references and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An order reference: after outer white space, the word "order" in any case,
# optional spaces, "#", then the order number's digits. Text after them is ignored.
ORDER_REFERENCE = r"^(?i:order) *#([0-9]+)"

# Leading or trailing white space, Unicode-aware.
OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"


def strip_white_space(column: str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(F.col(column), OUTER_WHITE_SPACE, "")


def order_number(column: str = "reference_note") -> Column:
    """The order number named by a note, or null when it names none or one beyond 64 bits."""
    trimmed = strip_white_space(column)
    digits = F.regexp_extract(trimmed, ORDER_REFERENCE, 1)
    return F.when(trimmed.rlike(ORDER_REFERENCE), digits.try_cast("bigint"))


def normalized_name(column: str = "product_name") -> Column:
    """Name with outer white space removed, lower-cased by Unicode rules."""
    return F.lower(strip_white_space(column))
