"""Read the ledger's Parquet tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files). The
declared schema is always applied, never inferred, so a report reads only the
columns it needs and type drift is caught before any work is done.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks import schema as S


class SchemaMismatch(ValueError):
    """A stored table's files do not match its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored or incoming table with its declared schema."""
    declared = S.ALL_TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame when nothing was written there yet.

    Only a missing path counts as empty; any other failure (a type clash, an
    unreadable file) is raised, so bookkeeping tables are never silently lost.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def movements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_movements")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def warehouses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouses")


def suppliers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "suppliers")


def create_ledger_tables(spark: SparkSession, root: str) -> None:
    """Create the four stored tables under ``root``, empty, with their declared schemas.

    An existing table is an error: creation never replaces stored rows.
    """
    for name, declared in S.STORED_TABLES.items():
        (spark.createDataFrame([], declared).coalesce(1).write.mode("errorifexists")
         .parquet(table_path(root, name)))


LEDGER_CLUSTERING = ["product_id", "movement_date", "movement_id"]


def write_clustered_ledger(ledger: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``ledger`` to a new folder, sorted by product, date and id across its files.

    Files are range-partitioned on (product_id, movement_date, movement_id)
    and sorted inside, so each file and row group covers a narrow product
    range and a lookup by product id skips the rest through Parquet
    statistics. Date and id in the range keys let a hot product spread over
    many files instead of filling one. ``files`` defaults to the session's
    shuffle partition count.
    """
    spark = ledger.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ledger.repartitionByRange(n, *LEDGER_CLUSTERING).sortWithinPartitions(*LEDGER_CLUSTERING)
     .write.mode("errorifexists").parquet(path))


def write_referenced_ledger(ledger: DataFrame, path: str, distinct_notes: int = 1_000_000) -> None:
    """Write ``ledger`` to a new folder with a Bloom filter over the reference notes of each row group.

    A lookup by note then reads only the row groups that may hold it. ``distinct_notes`` is the
    number of different notes to expect in a row group.
    """
    (ledger.write.mode("errorifexists").option("parquet.bloom.filter.enabled#reference_note", "true")
     .option("parquet.bloom.filter.expected.ndv#reference_note", str(distinct_notes)).parquet(path))


def movements_by_reference(ledger: DataFrame, reference_note: str = "PO-1") -> DataFrame:
    """Every movement booked under exactly this note."""
    return ledger.where(F.col("reference_note") == F.lit(reference_note)).distinct()


# Every movement booked under one purchase order.
MOVEMENTS_BY_REFERENCE_SQL = "SELECT DISTINCT * FROM stock_movements WHERE reference_note = 'PO-1'"


def verify_schema(spark: SparkSession, path: str, table: str, declared,
                  optional: tuple[str, ...] = ()) -> None:
    """Fail, naming table and column, when stored files disagree with ``declared``.

    The footers of all files are merged (Spark reads them in parallel); merging
    fails on a column stored with two types. A declared column that no file
    holds, or holds with another type, is refused. Columns in ``optional`` may be
    absent from older files; they are then read as null. A missing table raises Spark's
    own error, which names the path.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:  # Spark names the conflicting column in its message
        if isinstance(exc, AnalysisException) and exc.getCondition() == "PATH_NOT_FOUND":
            raise
        raise SchemaMismatch(f"{table}: files disagree on a column type: {exc}") from exc
    found = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            if field.name in optional:
                continue
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is stored as "
                f"{found[field.name].simpleString()}, declared {field.dataType.simpleString()}")


def read_checked(spark: SparkSession, root: str, name: str,
                 optional: tuple[str, ...] = ()) -> DataFrame:
    """Read a table after checking its files against the declared schema."""
    path = table_path(root, name)
    declared = S.ALL_TABLES[name]
    verify_schema(spark, path, name, declared, optional)
    return spark.read.schema(declared).parquet(path)


def read_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four stored tables, each read with its declared schema.

    Nothing is deduplicated or filtered; a repeated row counts each time. The
    counts come from one aggregate per table, unioned into one result.
    """
    parts = []
    for name in ("warehouses", "products", "stock_movements", "suppliers"):
        df = read_checked(spark, root, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.col("rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_ledger_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger_tables(spark, root)


# Row counts of the four stored tables, repeated rows included.
READ_LEDGER_TABLES_SQL = """
SELECT 'warehouses' AS table_name, count(*) AS rows FROM warehouses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stock_movements', count(*) FROM stock_movements
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
"""


# Ledger columns added after the first files were written; older files lack them.
LATER_MOVEMENT_COLUMNS = ("unit_cost_at_movement", "supplier_id")


def read_ledger_folder(spark: SparkSession, path: str) -> DataFrame:
    """A ledger folder whose older files lack the later columns, read as one table.

    The files' footers are checked first: a column stored with two types, or a
    required column missing, fails the read with the column named. Rows of
    older files get nulls in the later columns; nothing else changes.
    """
    verify_schema(spark, path, "stock_movements", S.STOCK_MOVEMENTS, LATER_MOVEMENT_COLUMNS)
    return spark.read.schema(S.STOCK_MOVEMENTS).parquet(path)
