"""Keyed tables stored in hash buckets, of which an update rewrites only those it touches.

Parquet files cannot be changed in place. Here every bucket has a folder of its own, and a log
names the current folder of each. An update reads the buckets its keys fall into, writes them
anew, and then appends one version to the log. A stop before that leaves the old version whole, and
readers never see half an update. Replaced folders stay until the owner of the table expires them.

Layout: ``<path>/data/<unique>/bucket=<n>`` and ``<path>/versions``. One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.sources import tables

VERSIONS = S.struct(version=T.LongType(), change=T.StringType(), buckets=T.IntegerType(),
                    folders=T.MapType(T.IntegerType(), T.StringType()))


class BucketTable:
    """A table at ``path`` with the given schema, whose rows are found by ``key``.

    ``buckets`` is set when the table is first written (by default to the session's shuffle
    partitions) and kept from then on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
                 buckets: int | None = None):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, list(key)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def versions(self) -> DataFrame:
        """All versions with the name of the change that made each, in no order."""
        return tables.read_or_empty(self.spark, f"{self.path}/versions", VERSIONS)

    def _current(self) -> tuple[int, int, dict[int, str]]:
        """Number, bucket count and folders of the newest version: one row."""
        newest = self.versions().orderBy(F.desc("version")).first()
        return (newest.version, newest.buckets, dict(newest.folders)) if newest else (0, self._buckets, {})

    def has(self, change: str) -> bool:
        """Whether a change of this name is part of the table."""
        return not self.versions().where(F.col("change") == F.lit(change)).isEmpty()

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")

    def _open(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """All rows of the newest version."""
        return self._open(list(self._current()[2].values()))

    def read_for(self, keys: DataFrame) -> DataFrame:
        """The rows in the buckets that hold ``keys``; other buckets are not opened."""
        _, buckets, folders = self._current()
        return self._open([folders[b] for b in self._touched(keys, buckets) if b in folders])

    def _touched(self, rows: DataFrame, buckets: int) -> list[int]:
        """The buckets of ``rows``: never more numbers than the table has buckets."""
        return sorted(r[0] for r in rows.select(self._bucket(buckets)).distinct().collect())

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame],
               change: str | None = None) -> None:
        """Replace the touched buckets by ``merge(their rows, changes)`` as one new version.

        ``merge`` must keep every old key and may add keys of ``changes``. ``changes`` is read
        twice, so it should be cheap to read or checkpointed.
        """
        version, buckets, folders = self._current()
        touched = self._touched(changes, buckets)
        if not touched and change is None:
            return
        rows = merge(self._open([folders[b] for b in touched if b in folders]), changes)
        unique = f"{self.path}/data/{uuid.uuid4().hex}"
        if touched:
            (rows.select(*self.schema.fieldNames(), self._bucket(buckets).alias("bucket"))
             .repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(unique))
            # A merge that adds no row for a key leaves its bucket out, if it was empty before.
            held = self.spark.read.parquet(unique).select("bucket").distinct().collect()
            folders |= {r.bucket: f"{unique}/bucket={r.bucket}" for r in held}
        entry = self.spark.createDataFrame([(version + 1, change, buckets, folders)], VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
