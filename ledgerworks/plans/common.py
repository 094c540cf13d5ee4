"""Shared table access for the ``*_job`` entry points."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerworks.sources import tables


@dataclass
class Ledger:
    """Lazy handles on the stored tables under one root folder."""

    spark: SparkSession
    root: str

    @property
    def movements(self) -> DataFrame:
        return tables.movements(self.spark, self.root)

    @property
    def products(self) -> DataFrame:
        return tables.products(self.spark, self.root)

    @property
    def warehouses(self) -> DataFrame:
        return tables.warehouses(self.spark, self.root)

    @property
    def suppliers(self) -> DataFrame:
        return tables.suppliers(self.spark, self.root)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)
