"""How many tasks rows are dealt to, so that the memory of one does not grow with the table."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows of one task, about.
TASK_ROWS = 500_000


def tasks_for(spark: SparkSession, size: int | None) -> list[int]:
    """First arguments of a ``repartition`` of ``size`` rows: a number of tasks, or none if Spark may choose it."""
    if size is None or size <= TASK_ROWS:
        return []
    return [max(size // TASK_ROWS + 1, 3 * spark.sparkContext.defaultParallelism)]
