"""Apply delivered product lines as changes of stored products.

The products are kept in buckets by code. A delivery opens and rewrites only the buckets its codes
fall into. Every product remembers the line that changed it last, so deliveries may be applied
again, or late, and the latest line still holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.plans.keys import delivered_product_codes
from ledgerworks.plans.loading import LINE, VIOLATION_COLUMNS, check_product_lines
from ledgerworks.session import ensure_checkpoint_dir
from ledgerworks.sources import tables
from ledgerworks.sources.buckets import BucketTable

_LAST = S.struct(changed_at=T.TimestampType(), changed_batch=T.LongType(), changed_line=T.IntegerType())
_REFUSED = S.struct(batch_id=T.LongType(), line_no=T.IntegerType(), rule=T.StringType(), column_name=T.StringType())
_FIELDS = {"product_name": "v_name", "category": "v_category", "unit_price": "v_price", "reorder_level": "v_level"}


class StoredProducts:
    """The products table at ``path``, and the lines that it refused."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self._table = BucketTable(spark, f"{self.path}/products", T.StructType([*S.PRODUCTS.fields, *_LAST.fields]),
                                  ["product_code"], buckets)

    def read(self) -> DataFrame:
        return self._table.read().select(*S.PRODUCTS.fieldNames())

    def add(self, products: DataFrame) -> None:
        """Store new products; one whose code is stored already is left out."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in _LAST.fields]
        self._table.update(products.select(*S.PRODUCTS.fieldNames(), *empty), lambda old, new: old.unionByName(
            new.join(old.select("product_code"), "product_code", "left_anti")))

    def refused(self) -> DataFrame:
        """Rule and column for each line that names a stored product but breaks a load rule."""
        return tables.read_or_empty(self.spark, f"{self.path}/quarantine", _REFUSED).distinct()

    def apply(self, incoming: DataFrame) -> None:
        """Change the products that ``incoming`` names by code; other lines change nothing.

        Of several lines for a product the latest holds: by arrival, then batch, then line. It
        sets name, category, price and reorder level. A category or reorder level that the line
        does not mention stays; one given as null empties the category and is refused as a level.
        """
        ensure_checkpoint_dir(self.spark)
        codes = delivered_product_codes(incoming).select(F.col("key_value").alias("product_code"))
        checked = check_product_lines(incoming, self._table.read_for(codes)).where("code_stored IS NOT NULL")
        # That the code is stored, or comes again, is no fault here.
        faults = F.filter("violations", lambda v: v.rule != "unique")
        checked = checked.withColumn("violations", faults).checkpoint()
        (checked.select(*LINE, F.explode("violations").alias("v")).select(*LINE, "v.rule", "v.column_name")
         .select(*VIOLATION_COLUMNS).write.mode("append").parquet(f"{self.path}/quarantine"))
        line = F.struct(F.col("received_at").alias("at"), F.col("batch_id").alias("batch"), F.col("line_no").alias("line"))
        given = {"category": F.col("k_category").isNotNull(), "reorder_level": F.col("k_reorder_level").isNotNull()}
        values = F.struct(*[F.col(source).alias(name) for name, source in _FIELDS.items()],
                          *[test.alias(f"gives_{name}") for name, test in given.items()])
        latest = (checked.where(F.size("violations") == 0).groupBy(F.col("v_code").alias("product_code"))
                  .agg(F.max(line).alias("last"), F.max_by(values, line).alias("new")))

        def merge(old: DataFrame, new: DataFrame) -> DataFrame:
            held = F.struct(F.col("changed_at").alias("at"), F.col("changed_batch").alias("batch"),
                            F.col("changed_line").alias("line"))
            newer = F.col("last").isNotNull() & (F.col("changed_at").isNull() | (F.col("last") > held))

            def value(name: str):
                sets = newer & F.col(f"new.gives_{name}") if name in given else newer
                return F.when(sets, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name)

            moved = [F.when(newer, F.col(f"last.{part}")).otherwise(F.col(column)).alias(column)
                     for part, column in (("at", "changed_at"), ("batch", "changed_batch"), ("line", "changed_line"))]
            return (old.join(new, "product_code", "left")
                    .select("product_id", "product_code", *[value(name) for name in _FIELDS], *moved))

        self._table.update(latest, merge)
