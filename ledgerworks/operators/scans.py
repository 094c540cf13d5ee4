"""Ordered running aggregates (prefix sums and maxima) that survive hot keys.

A window ``PARTITION BY pair ORDER BY date, id`` sends every row of a pair to
one task; with one pair holding a third of the ledger that task is the whole
job. Here the rows are cut into ranges of the full order instead:

1. The rows are range-partitioned on ``(keys, order, id)``, so a hot key spreads
   over as many ranges as its rows fill. Copies of a row share a range and are
   removed there. The result goes to the checkpoint folder: the input is read
   once, and the sampled boundaries stay fixed if a task is retried.
2. A window runs over each key's rows inside each range.
3. At most one key per range began in an earlier one. Only for those is the
   running value of the earlier ranges added, from a table that never has more
   rows than there are ranges and is therefore safe to broadcast.

The result equals the plain window. With the ``size`` of the rows, ranges and tasks grow in
number instead of length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.operators.sizing import tasks_for
from ledgerworks.session import ensure_checkpoint_dir


def ordered_scan(rows: DataFrame, keys: Sequence[str], order_col: str, id_col: str,
                 aggs: dict[str, tuple[str, str, bool]], *,
                 dedupe: bool = True, attrs: DataFrame | None = None, size: int | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``(order_col, id_col)`` order.

    ``aggs`` maps an output name to ``(kind, value_column, inclusive)`` where
    kind is ``"sum"`` or ``"max"`` and ``inclusive`` says whether the current
    row counts. ``dedupe`` drops rows repeating an id (exact copies).
    ``attrs`` is an optional per-key table joined per key and range, so per-key
    attributes reach every row without a join on the skewed key itself. ``size``
    is the number of rows or more, as counted in their source; without it, the
    session's settings decide on the number of ranges. Keys must not be null.
    """
    if attrs is not None and not keys:
        raise ValueError("per-key attributes need at least one key column")
    ensure_checkpoint_dir(rows.sparkSession)
    keys = list(keys)
    tasks = tasks_for(rows.sparkSession, size)
    # The range is noted first: removing copies may move rows when a key or the order is constant.
    ranged = rows.repartitionByRange(*tasks, *keys, order_col, id_col).withColumn("_range", F.spark_partition_id())
    if dedupe:
        ranged = ranged.distinct()
    ranged = ranged.checkpoint()
    place = ["_range", *keys]

    functions = {"sum": F.sum, "max": F.max}
    totals = ranged.groupBy(*place).agg(*[functions[kind](value).alias(f"_o_{name}")
                                          for name, (kind, value, _) in aggs.items()])
    by_range = Window.partitionBy(*keys).orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.select(*place, F.row_number().over(by_range).alias("_nth"),
                             *[functions[kind](f"_o_{name}").over(earlier).alias(f"_o_{name}")
                               for name, (kind, _, _) in aggs.items()])
               .where("_nth > 1").drop("_nth"))

    in_range = Window.partitionBy(*place).orderBy(order_col, id_col)
    local = {f"_l_{name}": functions[kind](value).over(
                 in_range.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
             for name, (kind, value, inclusive) in aggs.items()}
    dealt = ranged.repartition(*tasks, *place) if tasks else ranged
    scanned = dealt.select("*", *[c.alias(n) for n, c in local.items()])
    if attrs is not None:
        scanned = scanned.join(totals.select(*place).join(attrs, keys), place, "left")
    scanned = scanned.join(F.broadcast(offsets), place, "left")
    outputs = []
    for name, (kind, _, _) in aggs.items():
        before, here = F.col(f"_o_{name}"), F.col(f"_l_{name}")
        total = (F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)) if kind == "sum"
                 else F.greatest(before, here))
        outputs.append(total.alias(name))
    added = [c for c in (attrs.columns if attrs is not None else []) if c not in keys]
    return scanned.select(*rows.columns, *added, *outputs)
