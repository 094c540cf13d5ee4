"""Load raw incoming lines into the stored tables.

A delivered line is ``(batch_id, line_no)``; repeated deliveries are exact
copies and count once. Each line is checked on its own against the load rules
(required values, strict types, domains, references, lengths, uniqueness);
accepted lines get dense ids after the stored maximum, in arrival order
(received_at, batch_id, line_no); rejected lines are quarantined with one row
per broken rule and column.

Writing is made safe to repeat. Before anything reaches a stored table, every
processed line is recorded in a register under the table's ``_loads`` folder:
accepted lines with their converted row and assigned id, rejected lines in
the quarantine. A rerun skips registered lines and then appends any
registered row whose id the table still lacks, so a run stopped at any point
is completed by the next one, and no line is ever appended under two ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks import schema as S
from ledgerworks.functions import parse as P
from ledgerworks.operators.dedup import distinct_lines
from ledgerworks.operators.numbering import number_rows
from ledgerworks.plans.keys import KeyRegister, delivered_product_codes, delivered_warehouse_names
from ledgerworks.plans.reports import low_stock
from ledgerworks.sources import tables

LINE = ["batch_id", "line_no"]
ARRIVAL = ["received_at", "batch_id", "line_no"]
VIOLATION_COLUMNS = ["batch_id", "line_no", "rule", "column_name"]


def _violation(condition: Column, rule: str, column: str) -> Column:
    return F.when(condition, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _collect(checks: list[Column]) -> Column:
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def _explode(checked: DataFrame) -> DataFrame:
    v = checked.select(*LINE, F.explode("violations").alias("v"))
    return v.select(*LINE, F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name"))


def _max_id(df: DataFrame, column: str) -> int:
    """The largest stored id (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(column)).first()[0]
    return int(value or 0)


# ----------------------------------------------------------------- movements

def check_movement_lines(incoming: DataFrame, products: DataFrame,
                         warehouses: DataFrame) -> DataFrame:
    """Distinct raw movement lines with converted values and their violations."""
    lines = distinct_lines(incoming)
    parsed = lines.select(
        *ARRIVAL, "product_id", "warehouse_id", "movement_type", "quantity", "movement_date",
        "reference_note", "unit_cost_at_movement", "supplier_id",
        P.integer("product_id").alias("v_product_id"),
        P.integer("warehouse_id").alias("v_warehouse_id"),
        P.integer("quantity", "int").alias("v_quantity"),
        P.strict_date("movement_date").alias("v_movement_date"),
        P.decimal("unit_cost_at_movement").alias("v_unit_cost"),
        P.integer("supplier_id").alias("v_supplier_id"))
    known_p = products.select(F.col("product_id").alias("v_product_id"),
                              F.lit(True).alias("product_known")).distinct()
    known_w = warehouses.select(F.col("warehouse_id").alias("v_warehouse_id"),
                                F.lit(True).alias("warehouse_known")).distinct()
    parsed = parsed.join(known_p, "v_product_id", "left").join(known_w, "v_warehouse_id", "left")

    checks = [_violation(F.col(c).isNull(), "required", c) for c in S.MOVEMENT_REQUIRED]
    converted = {"product_id": "v_product_id", "warehouse_id": "v_warehouse_id",
                 "quantity": "v_quantity", "supplier_id": "v_supplier_id",
                 "movement_date": "v_movement_date", "unit_cost_at_movement": "v_unit_cost"}
    checks += [_violation(F.col(raw).isNotNull() & F.col(value).isNull(), "type", raw)
               for raw, value in converted.items()]
    checks.append(_violation(F.col("movement_type").isNotNull()
                             & ~F.col("movement_type").isin(*S.MOVEMENT_TYPES),
                             "domain", "movement_type"))
    checks.append(_violation(F.col("v_product_id").isNotNull() & F.col("product_known").isNull(),
                             "reference", "product_id"))
    checks.append(_violation(F.col("v_warehouse_id").isNotNull() & F.col("warehouse_known").isNull(),
                             "reference", "warehouse_id"))
    checks.append(_violation(F.length("reference_note") > S.MAX_REFERENCE_NOTE,
                             "length", "reference_note"))
    return parsed.withColumn("violations", _collect(checks))


def movement_batch_violations(incoming: DataFrame, products: DataFrame,
                              warehouses: DataFrame) -> DataFrame:
    """Every broken load rule of every raw movement line: one row per line, rule, column."""
    return _explode(check_movement_lines(incoming, products, warehouses))


def accepted_movement_lines(incoming: DataFrame, products: DataFrame,
                            warehouses: DataFrame) -> DataFrame:
    """Lines passing every rule, converted to ledger types, with their arrival keys."""
    ok = check_movement_lines(incoming, products, warehouses).where(F.size("violations") == 0)
    return ok.select(
        *ARRIVAL,
        F.col("v_product_id").alias("product_id"), F.col("v_warehouse_id").alias("warehouse_id"),
        "movement_type", F.col("v_quantity").alias("quantity"),
        F.col("v_movement_date").alias("movement_date"), "reference_note",
        F.col("v_unit_cost").alias("unit_cost_at_movement"),
        F.col("v_supplier_id").alias("supplier_id"))


def number_movement_lines(accepted: DataFrame, stored_max: int) -> DataFrame:
    """Accepted lines numbered after ``stored_max`` in arrival order."""
    numbered = number_rows(accepted, ARRIVAL, "movement_id", stored_max)
    return numbered.select(*LINE, *S.STOCK_MOVEMENTS.fieldNames())


def movement_batch(incoming: DataFrame, products: DataFrame, warehouses: DataFrame,
                   ledger: DataFrame) -> DataFrame:
    """The rows a load of ``incoming`` appends to ``ledger`` (nothing is written)."""
    accepted = accepted_movement_lines(incoming, products, warehouses)
    rows = number_movement_lines(accepted, _max_id(ledger, "movement_id"))
    return rows.select(*S.STOCK_MOVEMENTS.fieldNames())


# ------------------------------------------------------------------ products

_PRODUCT_KEYS = ["product_code", "product_name", "category", "unit_price", "reorder_level"]


def _flag_lines(lines: DataFrame, flagged: DataFrame | None, name: str) -> DataFrame:
    """``lines`` with a column that is true for the ``flagged`` ones and null for all others."""
    if flagged is None:
        return lines.withColumn(name, F.lit(None).cast("boolean"))
    return lines.join(flagged.select(*LINE, F.lit(True).alias(name)), LINE, "left")


def check_product_lines(incoming: DataFrame, products: DataFrame, reused: DataFrame | None = None) -> DataFrame:
    """Distinct raw product lines with parsed fields and their violations.

    ``reused`` names lines whose code is known to be taken by an earlier delivery.

    The payload is parsed into a variant, so a field's JSON kind (string,
    integer, decimal, null, absent) is known exactly and nothing is guessed
    from text.
    """
    lines = _flag_lines(distinct_lines(incoming), reused, "key_reused")
    doc = F.try_parse_json("payload")
    parsed = lines.select(*ARRIVAL, "key_reused", doc.alias("doc"))
    is_object = F.coalesce(P.json_kind(F.col("doc")).startswith("OBJECT"), F.lit(False))
    cols = [F.col("*"), is_object.alias("is_object")]
    for key in _PRODUCT_KEYS:
        value = F.variant_get(F.col("doc"), f"$.{key}", "variant")
        cols.append(P.json_kind(value).alias(f"k_{key}"))
    parsed = parsed.select(*cols)

    def kind(key):
        return F.col(f"k_{key}")

    def given(key):
        return kind(key).isNotNull() & (kind(key) != "VOID")

    def text(key):
        return F.when(kind(key) == "STRING", F.try_variant_get(F.col("doc"), f"$.{key}", "string"))

    numeric = kind("unit_price").startswith("DECIMAL") | kind("unit_price").isin("BIGINT", "DOUBLE",
                                                                               "FLOAT", "INT")
    price = (F.when(numeric, F.try_variant_get(F.col("doc"), "$.unit_price", "decimal(10,2)"))
             .when(kind("unit_price") == "STRING", P.decimal(text("unit_price"))))
    level = (F.when(kind("reorder_level").isNull(), F.lit(S.DEFAULT_REORDER_LEVEL))
             .when(kind("reorder_level") == "BIGINT",
                   F.try_variant_get(F.col("doc"), "$.reorder_level", "int")))
    category = F.when(given("category"), F.try_variant_get(F.col("doc"), "$.category", "string"))
    parsed = parsed.select(
        "*", text("product_code").alias("v_code"), text("product_name").alias("v_name"),
        category.alias("v_category"), price.alias("v_price"), level.alias("v_level"))

    stored = products.select(F.col("product_code").alias("v_code"),
                             F.lit(True).alias("code_stored")).distinct()
    repeats = (parsed.where(F.col("v_code").isNotNull()).groupBy("v_code")
               .agg(F.count(F.lit(1)).alias("code_lines")))
    parsed = parsed.join(stored, "v_code", "left").join(repeats, "v_code", "left")

    obj = F.col("is_object")
    checks = [
        _violation(~obj, "parse", "payload"),
        _violation(obj & ~given("product_code"), "required", "product_code"),
        _violation(obj & ~given("product_name"), "required", "product_name"),
        _violation(obj & ~given("unit_price"), "required", "unit_price"),
        _violation(obj & (kind("reorder_level") == "VOID"), "required", "reorder_level"),
        _violation(obj & given("product_code") & (kind("product_code") != "STRING"),
                   "type", "product_code"),
        _violation(obj & given("product_name") & (kind("product_name") != "STRING"),
                   "type", "product_name"),
        _violation(obj & given("unit_price") & F.col("v_price").isNull(), "type", "unit_price"),
        _violation(obj & given("reorder_level") & F.col("v_level").isNull(), "type", "reorder_level"),
        _violation(obj & ((F.length("v_code") > S.MAX_PRODUCT_CODE) | (F.length("v_code") < 1)),
                   "length", "product_code"),
        _violation(obj & (F.length("v_name") > S.MAX_PRODUCT_NAME), "length", "product_name"),
        _violation(obj & (F.length("v_category") > S.MAX_CATEGORY), "length", "category"),
        _violation(obj & (F.col("code_stored").isNotNull() | (F.col("code_lines") > 1) | F.col("key_reused").isNotNull()),
                   "unique", "product_code"),
    ]
    return parsed.withColumn("violations", _collect(checks))


def product_batch_violations(incoming: DataFrame, products: DataFrame) -> DataFrame:
    """Every broken load rule of every raw product line: one row per line, rule, field."""
    return _explode(check_product_lines(incoming, products))


def accepted_product_lines(incoming: DataFrame, products: DataFrame) -> DataFrame:
    ok = check_product_lines(incoming, products).where(F.size("violations") == 0)
    return ok.select(*ARRIVAL, F.col("v_code").alias("product_code"),
                     F.col("v_name").alias("product_name"), F.col("v_category").alias("category"),
                     F.col("v_price").alias("unit_price"), F.col("v_level").alias("reorder_level"))


def product_batch(incoming: DataFrame, products: DataFrame) -> DataFrame:
    """The rows a load of ``incoming`` appends to ``products`` (nothing is written)."""
    accepted = accepted_product_lines(incoming, products)
    rows = number_rows(accepted, ARRIVAL, "product_id", _max_id(products, "product_id"))
    return rows.select(*S.PRODUCTS.fieldNames())


# ---------------------------------------------------------------- warehouses

def check_warehouse_lines(incoming: DataFrame, warehouses: DataFrame, reused: DataFrame | None = None) -> DataFrame:
    """Distinct raw warehouse lines with their violations.

    ``reused`` names lines whose name is known to be taken by an earlier delivery.
    """
    lines = _flag_lines(distinct_lines(incoming), reused, "key_reused")
    stored = warehouses.select("warehouse_name", F.lit(True).alias("name_stored")).distinct()
    repeats = (lines.where(F.col("warehouse_name").isNotNull()).groupBy("warehouse_name")
               .agg(F.count(F.lit(1)).alias("name_lines")))
    checked = lines.join(stored, "warehouse_name", "left").join(repeats, "warehouse_name", "left")
    checks = [
        _violation(F.col("warehouse_name").isNull(), "required", "warehouse_name"),
        _violation(F.length("warehouse_name") > S.MAX_WAREHOUSE_NAME, "length", "warehouse_name"),
        _violation(F.length("city") > S.MAX_CITY, "length", "city"),
        _violation(F.col("name_stored").isNotNull() | (F.col("name_lines") > 1) | F.col("key_reused").isNotNull(),
                   "unique", "warehouse_name"),
    ]
    return checked.withColumn("violations", _collect(checks))


def warehouse_batch_violations(incoming: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every broken load rule of every raw warehouse line."""
    return _explode(check_warehouse_lines(incoming, warehouses))


def accepted_warehouse_lines(incoming: DataFrame, warehouses: DataFrame) -> DataFrame:
    ok = check_warehouse_lines(incoming, warehouses).where(F.size("violations") == 0)
    return ok.select(*ARRIVAL, "warehouse_name", "city")


def warehouse_batch(incoming: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The rows a load of ``incoming`` appends to ``warehouses`` (nothing is written)."""
    accepted = accepted_warehouse_lines(incoming, warehouses)
    rows = number_rows(accepted, ARRIVAL, "warehouse_id", _max_id(warehouses, "warehouse_id"))
    return rows.select(*S.WAREHOUSES.fieldNames())


# ------------------------------------------------------------ idempotent loads

class LoadRegister:
    """Bookkeeping of one stored table's loads: accepted rows, quarantine, published loads.

    Every load has a folder of its own among the accepted and refused lines, and a row in a small
    log that names its range of batches. So a load opens only the folders of loads that hold
    batches like its own, and of those not yet published. The next id comes from the high-water
    mark of published loads plus the stored rows above it (Parquet statistics skip every older
    row group).
    """

    def __init__(self, spark: SparkSession, root: str, table: str):
        self.spark = spark
        self.table = table
        self.table_path = tables.table_path(root, table)
        base = f"{root.rstrip('/')}/_loads/{table}"
        self.accepted_path = f"{base}/accepted"
        self.quarantine_path = f"{base}/quarantine"
        self.begun_path = f"{base}/begun"
        self.published_path = f"{base}/published"
        self.keys_path = f"{base}/keys"
        self.declared = S.STORED_TABLES[table]

    def _read(self, path: str, schema, loads: list[str] | None) -> DataFrame:
        rows = tables.read_or_empty(self.spark, path, schema.add("load_id", T.StringType()))
        return rows if loads is None else rows.where(F.col("load_id").isin(loads))

    def accepted(self, loads: list[str] | None = None) -> DataFrame:
        """Accepted lines with their ids, of all loads or of the given ones."""
        schema = T.StructType.fromDDL("batch_id long, line_no int")
        return self._read(self.accepted_path, T.StructType([*schema.fields, *self.declared.fields]), loads)

    def quarantine(self, loads: list[str] | None = None) -> DataFrame:
        """Broken rules of refused lines, of all loads or of the given ones."""
        schema = T.StructType.fromDDL("batch_id long, line_no int, rule string, column_name string")
        return self._read(self.quarantine_path, schema, loads)

    def begun(self) -> DataFrame:
        """One row per load: its id and the batches it covers."""
        return tables.read_or_empty(self.spark, self.begun_path,
                                    T.StructType.fromDDL("load_id string, first_batch long, last_batch long"))

    def published(self) -> DataFrame:
        """One row per published load: its id and the largest id it appended."""
        return tables.read_or_empty(self.spark, self.published_path,
                                    T.StructType.fromDDL("load_id string, max_id long"))

    def stored(self) -> DataFrame:
        return self.spark.read.schema(self.declared).parquet(self.table_path)

    def high_water(self, id_column: str) -> int:
        """The largest id in the stored table.

        Starts from the published marks and reads only stored ids above them, so
        a table that grows by loads is never scanned in full again; rows appended
        by other writers are still seen.
        """
        mark = int(self.published().agg(F.max("max_id")).first()[0] or 0)
        newer = self.stored().where(F.col(id_column) > F.lit(mark)).agg(F.max(id_column)).first()[0]
        return max(mark, int(newer or 0))

    def loads_like(self, incoming: DataFrame) -> list[str]:
        """The loads whose range of batches meets that of ``incoming``."""
        first, last = incoming.agg(F.min("batch_id"), F.max("batch_id")).first()
        if first is None:
            return []
        meets = (F.col("last_batch") >= F.lit(first)) & (F.col("first_batch") <= F.lit(last))
        return [r.load_id for r in self.begun().where(meets).select("load_id").distinct().collect()]

    def pending(self, incoming: DataFrame, loads: list[str] | None = None) -> DataFrame:
        """Lines of ``incoming`` not yet registered as accepted or quarantined."""
        loads = self.loads_like(incoming) if loads is None else loads
        seen = self.accepted(loads).select(*LINE).unionByName(self.quarantine(loads).select(*LINE))
        return incoming.join(seen, LINE, "left_anti")

    def register(self, numbered: DataFrame, violations: DataFrame, load_id: str) -> None:
        """Record a load, its refused lines, and its accepted lines with their ids."""
        first, last = (numbered.select("batch_id").unionByName(violations.select("batch_id"))
                       .agg(F.min("batch_id"), F.max("batch_id")).first())
        if first is None:
            return
        self._append([(load_id, first, last)], self.begun(), self.begun_path)
        of_load = lambda path: f"{path}/load_id={load_id}"
        violations.select(*VIOLATION_COLUMNS).write.mode("append").parquet(of_load(self.quarantine_path))
        (numbered.select(*LINE, *self.declared.fieldNames())
         .write.mode("append").parquet(of_load(self.accepted_path)))

    def _append(self, rows: list[tuple], log: DataFrame, path: str) -> None:
        self.spark.createDataFrame(rows, log.schema).coalesce(1).write.mode("append").parquet(path)

    def publish(self, id_column: str) -> None:
        """Append the rows of registered, unpublished loads that the table lacks, then mark them.

        A stop after the append but before the mark is repaired by the next
        call: the rows already present are found by id and not appended again.
        """
        # Normally none or one: loads that stopped before their mark.
        open_loads = [r.load_id for r in self.begun().join(self.published(), "load_id", "left_anti").collect()]
        if not open_loads:
            return
        waiting = self.accepted(open_loads)
        low = waiting.agg(F.min(id_column)).first()[0]
        if low is not None:
            present = self.stored().select(id_column).where(F.col(id_column) >= F.lit(low))
            missing = waiting.join(present, id_column, "left_anti")
            missing.select(*self.declared.fieldNames()).write.mode("append").parquet(self.table_path)
        highest = {r.load_id: r.hi for r in waiting.groupBy("load_id").agg(F.max(id_column).alias("hi")).collect()}
        self._append([(load, highest.get(load)) for load in open_loads], self.published(), self.published_path)

    def result(self, incoming: DataFrame) -> DataFrame:
        """The registered rows of the lines in ``incoming``, as stored."""
        lines = incoming.select(*LINE).distinct()
        return (self.accepted(self.loads_like(incoming)).join(lines, LINE, "left_semi")
                .select(*self.declared.fieldNames()))


def _load(spark: SparkSession, root: str, table: str, id_column: str, incoming: DataFrame,
          check, accept, keys=None) -> DataFrame:
    """Register and publish one load; ``check`` is called only after earlier
    registered rows are published, so it sees every stored key.

    For tables with a unique key, ``keys`` finds the keys of raw lines. Then ``check`` sees all of
    ``incoming`` and the lines whose key an earlier delivery holds, even if that was refused.
    """
    register = LoadRegister(spark, root, table)
    register.publish(id_column)
    pending = register.pending(incoming)
    if keys is None:
        checked = check(pending)
    else:
        names, held = KeyRegister(spark, register.keys_path), keys(incoming)
        checked = check(incoming, names.reused(held)).join(pending.select(*LINE).distinct(), LINE, "left_semi")
    # Numbering, the range of batches and both registers read the checked lines: check them once.
    checked.persist()
    try:
        numbered = number_rows(accept(checked), ARRIVAL, id_column, register.high_water(id_column))
        register.register(numbered, _explode(checked), uuid.uuid4().hex)
    finally:
        checked.unpersist()
    if keys is not None:
        names.add(held)
    register.publish(id_column)
    return register.result(incoming)


def load_movement_batch(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Check, number, register and append raw movement lines to ``root``'s ledger.

    ``root`` holds the stored tables as Parquet folders. Returns the appended
    rows for the lines of ``incoming`` (the same rows on a rerun).
    """
    def check(lines):
        return check_movement_lines(lines, tables.products(spark, root),
                                    tables.warehouses(spark, root))

    def accept(checked):
        ok = checked.where(F.size("violations") == 0)
        return ok.select(
            *ARRIVAL,
            F.col("v_product_id").alias("product_id"), F.col("v_warehouse_id").alias("warehouse_id"),
            "movement_type", F.col("v_quantity").alias("quantity"),
            F.col("v_movement_date").alias("movement_date"), "reference_note",
            F.col("v_unit_cost").alias("unit_cost_at_movement"),
            F.col("v_supplier_id").alias("supplier_id"))

    return _load(spark, root, "stock_movements", "movement_id", incoming, check, accept)


def load_product_batch(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Parse, default, check, number, register and append raw product lines."""
    def check(lines, reused):
        return check_product_lines(lines, tables.products(spark, root), reused)

    def accept(checked):
        ok = checked.where(F.size("violations") == 0)
        return ok.select(*ARRIVAL, F.col("v_code").alias("product_code"),
                         F.col("v_name").alias("product_name"), F.col("v_category").alias("category"),
                         F.col("v_price").alias("unit_price"), F.col("v_level").alias("reorder_level"))

    return _load(spark, root, "products", "product_id", incoming, check, accept, delivered_product_codes)


def load_warehouse_batch(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Check, number, register and append raw warehouse lines."""
    def check(lines, reused):
        return check_warehouse_lines(lines, tables.warehouses(spark, root), reused)

    def accept(checked):
        ok = checked.where(F.size("violations") == 0)
        return ok.select(*ARRIVAL, "warehouse_name", "city")

    return _load(spark, root, "warehouses", "warehouse_id", incoming, check, accept,
                 delivered_warehouse_names)


def load_supplier_batch(spark: SparkSession, root: str, incoming: DataFrame, countries: DataFrame) -> DataFrame:
    """Check, number, register and append raw supplier lines.

    A line has a ``supplier_name`` and a ``country_code`` that is null or one of ``countries``
    (``country_code, country``). Names may repeat: each accepted line is a supplier of its own.
    """
    def check(lines):
        known = countries.select("country_code", "country", F.lit(True).alias("code_known"))
        checks = [_violation(F.col("supplier_name").isNull(), "required", "supplier_name"),
                  _violation(F.col("country_code").isNotNull() & F.col("code_known").isNull(),
                             "reference", "country_code")]
        return distinct_lines(lines).join(known, "country_code", "left").withColumn("violations", _collect(checks))

    def accept(checked):
        return checked.where(F.size("violations") == 0).select(*ARRIVAL, "supplier_name", "country")

    return _load(spark, root, "suppliers", "supplier_id", incoming, check, accept)


def daily_inventory_run(spark: SparkSession, root: str, warehouses: DataFrame, products: DataFrame,
                        movements: DataFrame) -> DataFrame:
    """Load the delivered warehouses, products and movements, then list what is low on stock.

    Each load sees what the earlier ones stored. A second run on the same lines changes nothing.
    """
    load_warehouse_batch(spark, root, warehouses)
    load_product_batch(spark, root, products)
    load_movement_batch(spark, root, movements)
    return low_stock(tables.movements(spark, root), tables.products(spark, root))


# ------------------------------------------------------------- read-only jobs

def movement_batch_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return movement_batch_violations(tables.read_table(spark, root, "incoming_movements"),
                                     tables.products(spark, root), tables.warehouses(spark, root))


def product_batch_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return product_batch_violations(tables.read_table(spark, root, "incoming_products"),
                                    tables.products(spark, root))


def warehouse_batch_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_batch_violations(tables.read_table(spark, root, "incoming_warehouses"),
                                      tables.warehouses(spark, root))


# ------------------------------------------------------ reference SQL (DuckDB)

# Distinct raw movement lines with strictly converted values.
_MOVEMENT_LINES_SQL = r"""
lines AS (
  SELECT DISTINCT ON (batch_id, line_no) * FROM incoming_movements
),
conv AS (
  SELECT l.*,
    CASE WHEN regexp_full_match(product_id, '[+-]?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS v_product_id,
    CASE WHEN regexp_full_match(warehouse_id, '[+-]?[0-9]+') THEN TRY_CAST(warehouse_id AS BIGINT) END AS v_warehouse_id,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS v_quantity,
    CASE WHEN regexp_full_match(supplier_id, '[+-]?[0-9]+') THEN TRY_CAST(supplier_id AS BIGINT) END AS v_supplier_id,
    CASE WHEN regexp_full_match(movement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(movement_date AS DATE) END AS v_movement_date,
    CASE WHEN regexp_full_match(unit_cost_at_movement, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(unit_cost_at_movement AS DECIMAL(10,2)) END AS v_unit_cost
  FROM lines l
),
checks AS (
  SELECT c.*,
    c.v_product_id IN (SELECT product_id FROM products) AS product_known,
    c.v_warehouse_id IN (SELECT warehouse_id FROM warehouses) AS warehouse_known
  FROM conv c
),
violations AS (
  SELECT batch_id, line_no, 'required' AS rule, 'product_id' AS column_name FROM checks WHERE product_id IS NULL
  UNION ALL SELECT batch_id, line_no, 'required', 'warehouse_id' FROM checks WHERE warehouse_id IS NULL
  UNION ALL SELECT batch_id, line_no, 'required', 'movement_type' FROM checks WHERE movement_type IS NULL
  UNION ALL SELECT batch_id, line_no, 'required', 'quantity' FROM checks WHERE quantity IS NULL
  UNION ALL SELECT batch_id, line_no, 'required', 'movement_date' FROM checks WHERE movement_date IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'product_id' FROM checks WHERE product_id IS NOT NULL AND v_product_id IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'warehouse_id' FROM checks WHERE warehouse_id IS NOT NULL AND v_warehouse_id IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'quantity' FROM checks WHERE quantity IS NOT NULL AND v_quantity IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'supplier_id' FROM checks WHERE supplier_id IS NOT NULL AND v_supplier_id IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'movement_date' FROM checks WHERE movement_date IS NOT NULL AND v_movement_date IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'unit_cost_at_movement' FROM checks
    WHERE unit_cost_at_movement IS NOT NULL AND v_unit_cost IS NULL
  UNION ALL SELECT batch_id, line_no, 'domain', 'movement_type' FROM checks
    WHERE movement_type IS NOT NULL AND movement_type NOT IN ('IN', 'OUT')
  UNION ALL SELECT batch_id, line_no, 'reference', 'product_id' FROM checks
    WHERE v_product_id IS NOT NULL AND NOT product_known
  UNION ALL SELECT batch_id, line_no, 'reference', 'warehouse_id' FROM checks
    WHERE v_warehouse_id IS NOT NULL AND NOT warehouse_known
  UNION ALL SELECT batch_id, line_no, 'length', 'reference_note' FROM checks WHERE length(reference_note) > 200
)
"""

# Every broken rule of every distinct raw movement line.
MOVEMENT_BATCH_VIOLATIONS_SQL = "WITH " + _MOVEMENT_LINES_SQL + """
SELECT batch_id, line_no, rule, column_name FROM violations
"""

# Accepted movement lines numbered after the stored ledger in arrival order.
LOAD_MOVEMENT_BATCH_SQL = "WITH " + _MOVEMENT_LINES_SQL + """
SELECT
  (SELECT coalesce(max(movement_id), 0) FROM stock_movements)
    + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS movement_id,
  v_product_id AS product_id, v_warehouse_id AS warehouse_id, movement_type,
  v_quantity AS quantity, v_movement_date AS movement_date, reference_note,
  v_unit_cost AS unit_cost_at_movement, v_supplier_id AS supplier_id
FROM checks c
WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.batch_id = c.batch_id AND v.line_no = c.line_no)
"""

# Distinct raw product lines with parsed fields, JSON kinds and uniqueness counts.
_PRODUCT_LINES_SQL = r"""
lines AS (
  SELECT DISTINCT ON (batch_id, line_no) batch_id, line_no, received_at,
    CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
  FROM incoming_products
),
kinds AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    json_type(doc, '$.product_code') AS k_code, json_type(doc, '$.product_name') AS k_name,
    json_type(doc, '$.category') AS k_category, json_type(doc, '$.unit_price') AS k_price,
    json_type(doc, '$.reorder_level') AS k_level
  FROM lines
),
parsed AS (
  SELECT *,
    CASE WHEN k_code = 'VARCHAR' THEN doc ->> '$.product_code' END AS v_code,
    CASE WHEN k_name = 'VARCHAR' THEN doc ->> '$.product_name' END AS v_name,
    CASE WHEN k_category IS NOT NULL AND k_category <> 'NULL' THEN doc ->> '$.category' END AS v_category,
    CASE WHEN k_price IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract(doc, '$.unit_price')::VARCHAR AS DECIMAL(10,2))
         WHEN k_price = 'VARCHAR'
              AND regexp_full_match(doc ->> '$.unit_price', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN TRY_CAST(doc ->> '$.unit_price' AS DECIMAL(10,2)) END AS v_price,
    CASE WHEN k_level IS NULL THEN 10
         WHEN k_level IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(doc, '$.reorder_level')::VARCHAR AS INTEGER)
    END AS v_level
  FROM kinds
),
checks AS (
  SELECT p.*,
    p.v_code IN (SELECT product_code FROM products) AS code_stored,
    (SELECT count(*) FROM parsed q WHERE q.v_code = p.v_code) AS code_lines
  FROM parsed p
),
violations AS (
  SELECT batch_id, line_no, 'parse' AS rule, 'payload' AS column_name FROM checks WHERE NOT is_object
  UNION ALL SELECT batch_id, line_no, 'required', 'product_code' FROM checks
    WHERE is_object AND (k_code IS NULL OR k_code = 'NULL')
  UNION ALL SELECT batch_id, line_no, 'required', 'product_name' FROM checks
    WHERE is_object AND (k_name IS NULL OR k_name = 'NULL')
  UNION ALL SELECT batch_id, line_no, 'required', 'unit_price' FROM checks
    WHERE is_object AND (k_price IS NULL OR k_price = 'NULL')
  UNION ALL SELECT batch_id, line_no, 'required', 'reorder_level' FROM checks WHERE is_object AND k_level = 'NULL'
  UNION ALL SELECT batch_id, line_no, 'type', 'product_code' FROM checks
    WHERE is_object AND k_code IS NOT NULL AND k_code NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT batch_id, line_no, 'type', 'product_name' FROM checks
    WHERE is_object AND k_name IS NOT NULL AND k_name NOT IN ('NULL', 'VARCHAR')
  UNION ALL SELECT batch_id, line_no, 'type', 'unit_price' FROM checks
    WHERE is_object AND k_price IS NOT NULL AND k_price <> 'NULL' AND v_price IS NULL
  UNION ALL SELECT batch_id, line_no, 'type', 'reorder_level' FROM checks
    WHERE is_object AND k_level IS NOT NULL AND k_level <> 'NULL' AND v_level IS NULL
  UNION ALL SELECT batch_id, line_no, 'length', 'product_code' FROM checks
    WHERE is_object AND (length(v_code) > 20 OR length(v_code) < 1)
  UNION ALL SELECT batch_id, line_no, 'length', 'product_name' FROM checks WHERE is_object AND length(v_name) > 150
  UNION ALL SELECT batch_id, line_no, 'length', 'category' FROM checks WHERE is_object AND length(v_category) > 50
  UNION ALL SELECT batch_id, line_no, 'unique', 'product_code' FROM checks
    WHERE is_object AND (code_stored OR code_lines > 1)
)
"""

# Every broken rule of every distinct raw product line.
PRODUCT_BATCH_VIOLATIONS_SQL = "WITH " + _PRODUCT_LINES_SQL + """
SELECT batch_id, line_no, rule, column_name FROM violations
"""

# Accepted product lines numbered after the stored products in arrival order.
LOAD_PRODUCT_BATCH_SQL = "WITH " + _PRODUCT_LINES_SQL + """
SELECT
  (SELECT coalesce(max(product_id), 0) FROM products)
    + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS product_id,
  v_code AS product_code, v_name AS product_name, v_category AS category,
  v_price AS unit_price, v_level AS reorder_level
FROM checks c
WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.batch_id = c.batch_id AND v.line_no = c.line_no)
"""

_WAREHOUSE_LINES_SQL = """
lines AS (
  SELECT DISTINCT ON (batch_id, line_no) * FROM incoming_warehouses
),
checks AS (
  SELECT l.*,
    l.warehouse_name IN (SELECT warehouse_name FROM warehouses) AS name_stored,
    (SELECT count(*) FROM lines q WHERE q.warehouse_name = l.warehouse_name) AS name_lines
  FROM lines l
),
violations AS (
  SELECT batch_id, line_no, 'required' AS rule, 'warehouse_name' AS column_name FROM checks
    WHERE warehouse_name IS NULL
  UNION ALL SELECT batch_id, line_no, 'length', 'warehouse_name' FROM checks WHERE length(warehouse_name) > 100
  UNION ALL SELECT batch_id, line_no, 'length', 'city' FROM checks WHERE length(city) > 100
  UNION ALL SELECT batch_id, line_no, 'unique', 'warehouse_name' FROM checks WHERE name_stored OR name_lines > 1
)
"""

# Every broken rule of every distinct raw warehouse line.
WAREHOUSE_BATCH_VIOLATIONS_SQL = "WITH " + _WAREHOUSE_LINES_SQL + """
SELECT batch_id, line_no, rule, column_name FROM violations
"""

# Accepted warehouse lines numbered after the stored warehouses in arrival order.
LOAD_WAREHOUSE_BATCH_SQL = "WITH " + _WAREHOUSE_LINES_SQL + """
SELECT
  (SELECT coalesce(max(warehouse_id), 0) FROM warehouses)
    + row_number() OVER (ORDER BY received_at, batch_id, line_no) AS warehouse_id,
  warehouse_name, city
FROM checks c
WHERE NOT EXISTS (SELECT 1 FROM violations v WHERE v.batch_id = c.batch_id AND v.line_no = c.line_no)
"""
