"""Collapse ledger rows that a retried append stored more than once.

Rows that share a ``movement_id`` are exact copies, so one of them stands for
the movement. Because copies agree in every column, removing them is a plain
``distinct()`` over the projected columns: a hash aggregate whose keys are the
columns themselves, kept in generated code, with map-side partial aggregation
dropping copies inside each input split. ``dropDuplicates(["movement_id"])``
would give the same rows but keeps the other columns with ``first()``
aggregates, which on string columns falls back to sorting the whole ledger
before and after the shuffle. The shuffle is keyed on all projected columns,
movement_id among them, so it is evenly spread even when one product or
warehouse is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerworks.operators.sizing import tasks_for


def distinct_movements(ledger: DataFrame, columns: Sequence[str] | None = None,
                       size: int | None = None) -> DataFrame:
    """One row per movement_id, keeping only ``columns`` (plus the id).

    Projecting before deduplicating keeps the shuffle as narrow as the report
    that uses it. For wide rows, give the ``size`` of the ledger: they are then dealt
    by id to as many tasks as it needs, and stay dealt so for a join on the id.
    """
    if columns is not None:
        keep = ["movement_id"] + [c for c in columns if c != "movement_id"]
        ledger = ledger.select(*keep)
    if size is not None:
        ledger = ledger.repartition(*tasks_for(ledger.sparkSession, size), "movement_id")
    return ledger.distinct()


def distinct_lines(batch: DataFrame) -> DataFrame:
    """One row per delivered line (batch_id, line_no); repeated deliveries of a
    line are exact copies, so a ``distinct()`` over all columns keeps one."""
    return batch.distinct()
