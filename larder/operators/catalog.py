"""Schema checks and the data dictionary of the raw tables.

``schema_diff`` compares each table's stored Parquet schema with its declared
one: missing tables, and missing, extra or retyped columns.  Schemas are file
metadata, so the comparison reads Parquet footers, never rows.

``data_dictionary`` lists every declared or stored column with its type, its
schema status, its key role (primary key of its table, or a foreign key and
the column it references) and what the data shows: non-null and null counts,
approximate distinct values and, for primary-key columns, how many key values
repeat.  Every table's cells are hashed and fed into one aggregation keyed by
(table, column) codes: partial aggregates on every task, so the shuffle carries one
row per column per task.  Repeated keys are one exact grouping on (table,
key) over all tables.  Each table is scanned once per aggregation at any size.

``required_tables`` is the table-level check: the table exists, has columns,
lacks none of its declared ones, and how many rows it holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, MapType,
                               StringType, StructField, StructType)

from larder.operators.quality import RELATIONS
from larder.sources.tables import SCHEMAS, table_path

# Primary key columns of each raw table (weather and inventory are keyed by
# their day and location / product).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "suppliers": ("supplier_id",),
    "locations": ("location_id",),
    "vehicles": ("vehicle_id",),
    "weather": ("date", "location_id"),
    "promotions": ("event_id",),
    "inventory": ("date", "product_id", "location_id"),
    "transactions": ("transaction_id",),
    "deliveries": ("delivery_id",),
    "routes": ("route_id",),
    "messages": ("message_id",),
    "app_logs": ("log_id",),
}

SCHEMA_DIFF_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column", StringType(), True),
    StructField("declared_type", StringType(), True),
    StructField("stored_type", StringType(), True),
    StructField("status", StringType(), False),
])


def stored_table(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A table as its Parquet files store it, or None when there is no table."""
    try:
        return spark.read.parquet(table_path(path, name))
    except AnalysisException:
        return None


def stored_schema(spark: SparkSession, path: str, name: str) -> StructType | None:
    """The schema written in a table's Parquet files, or None when there is no table."""
    df = stored_table(spark, path, name)
    return None if df is None else df.schema


def schema_diff(declared: dict[str, StructType],
                stored: dict[str, StructType | None],
                keep_ok: bool = False) -> list[tuple]:
    """Rows (table, column, declared type, stored type, status) for every difference.

    Status is ``missing_table``, ``missing_column``, ``extra_column`` or
    ``retyped``; with ``keep_ok`` matching columns come back as ``ok`` too.
    """
    rows: list[tuple] = []
    for name, want in declared.items():
        have = stored.get(name)
        if have is None:
            rows.append((name, None, None, None, "missing_table"))
            continue
        got = {f.name: f.dataType.simpleString() for f in have.fields}
        for f in want.fields:
            t = f.dataType.simpleString()
            if f.name not in got:
                rows.append((name, f.name, t, None, "missing_column"))
            elif got[f.name] != t:
                rows.append((name, f.name, t, got[f.name], "retyped"))
            elif keep_ok:
                rows.append((name, f.name, t, t, "ok"))
        wanted = {f.name for f in want.fields}
        rows.extend((name, f.name, None, f.dataType.simpleString(), "extra_column")
                    for f in have.fields if f.name not in wanted)
    return rows


def schema_diff_frame(spark: SparkSession, path: str) -> DataFrame:
    """Differences between the declared schemas and the tables stored under ``path``."""
    stored = {n: stored_schema(spark, path, n) for n in SCHEMAS}
    return spark.createDataFrame(schema_diff(SCHEMAS, stored), SCHEMA_DIFF_SCHEMA)


def foreign_keys() -> dict[tuple[str, str], str]:
    """``{(table, column): "parent(column)"}`` for the declared foreign keys."""
    return {(c, cc): f"{p}({pc})" for c, cc, p, pc in RELATIONS}


def _hashed(df: DataFrame, col: str):
    """A 64-bit hash of a column's value (null stays null); nested types go through JSON."""
    t = df.schema[col].dataType
    value = F.to_json(F.struct(col)) if isinstance(t, (ArrayType, StructType, MapType)) else F.col(col)
    return F.when(F.col(col).isNotNull(), F.xxhash64(value))


def table_cells(table_code: int, df: DataFrame) -> DataFrame:
    """(t, c, h): one row per cell as table code, column position and value hash.

    The explode is pipelined inside the scan stage and feeds a partial
    aggregation, so the long form is never materialised; integer codes keep
    the per-cell grouping key cheap to hash.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), _hashed(df, col).alias("h"))
                                for i, col in enumerate(df.columns)]))
    return df.select(F.lit(table_code).alias("t"), cells.alias("_c")).select("t", "_c.c", "_c.h")


def column_stats(spark: SparkSession, frames: dict[str, DataFrame],
                 rsd: float = 0.02) -> DataFrame:
    """(table_name, column, rows, non_null, nulls, approx_distinct) of every column, one scan each."""
    names = spark.createDataFrame(
        [(t, c, name, col) for t, (name, df) in enumerate(frames.items())
         for c, col in enumerate(df.columns)], "t int, c int, table_name string, column string")
    cells = _union([table_cells(t, df) for t, df in enumerate(frames.values())])
    stats = (cells.groupBy("t", "c")
             .agg(F.count(F.lit(1)).alias("rows"), F.count("h").alias("non_null"),
                  F.approx_count_distinct("h", rsd).alias("approx_distinct"))
             .withColumn("nulls", F.col("rows") - F.col("non_null")))
    return stats.join(names, ["t", "c"]).drop("t", "c")


def key_values(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(table_name, k): each row's primary key as one exact JSON text."""
    return df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*keys)).alias("k"))


def repeated_keys(keyed: DataFrame) -> DataFrame:
    """(table_name, repeated_keys): key values that occur more than once, null keys included."""
    per_key = keyed.groupBy("table_name", "k").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("table_name").agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))


def _union(parts: list[DataFrame]) -> DataFrame | None:
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out


DICTIONARY_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column", StringType(), True),
    StructField("declared_type", StringType(), True),
    StructField("stored_type", StringType(), True),
    StructField("status", StringType(), False),
    StructField("key", StringType(), True),
    StructField("nullable", BooleanType(), True),
])


def key_role(table: str, column: str) -> str | None:
    """``primary``, ``foreign parent(column)`` or None."""
    if column in PRIMARY_KEYS.get(table, ()):
        return "primary"
    ref = foreign_keys().get((table, column))
    return f"foreign {ref}" if ref else None


def _metadata(spark: SparkSession, stored: dict[str, StructType | None]) -> DataFrame:
    rows = []
    for table, column, declared, stored_t, status in schema_diff(SCHEMAS, stored, keep_ok=True):
        have = stored[table]
        nullable = (have[column].nullable
                    if have is not None and column in have.fieldNames() else None)
        rows.append((table, column, declared, stored_t, status,
                     key_role(table, column) if column else None, nullable))
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Every column of every raw table: type, schema status, key role and observed counts."""
    found = {n: stored_table(spark, path, n) for n in SCHEMAS}
    frames = {n: df for n, df in found.items() if df is not None}
    meta = _metadata(spark, {n: None if df is None else df.schema for n, df in found.items()})
    out = meta
    if frames:
        out = out.join(column_stats(spark, frames), ["table_name", "column"], "left")
    else:
        out = out.select("*", *[F.lit(None).cast("long").alias(c) for c in
                                ("rows", "non_null", "nulls", "approx_distinct")])
    keyed = _union([key_values(n, df, PRIMARY_KEYS[n]) for n, df in frames.items()
                    if all(k in df.columns for k in PRIMARY_KEYS.get(n, ("-",)))])
    if keyed is not None:
        out = out.join(repeated_keys(keyed), "table_name", "left")
    else:
        out = out.withColumn("repeated_keys", F.lit(None).cast("long"))
    return out.select("table_name", "column", "declared_type", "stored_type", "status", "key",
                      "nullable", "rows", "non_null", "nulls", "approx_distinct",
                      F.when(F.col("key") == "primary", F.col("repeated_keys")).cast("long")
                      .alias("repeated_keys"))


def required_tables(spark: SparkSession, path: str) -> DataFrame:
    """Per declared table: whether it exists, its column count, missing columns and rows."""
    found = {n: stored_table(spark, path, n) for n in SCHEMAS}
    rows_by_table = _union([df.agg(F.count(F.lit(1)).alias("rows"))
                            .withColumn("table_name", F.lit(n))
                            for n, df in found.items() if df is not None])
    shape = []
    for name, want in SCHEMAS.items():
        have = None if found[name] is None else found[name].schema
        if have is None:
            shape.append((name, False, 0, len(want.fields)))
            continue
        missing = sum(1 for f in want.fields if f.name not in have.fieldNames())
        shape.append((name, True, len(have.fields), missing))
    meta = spark.createDataFrame(shape, "table_name string, exists boolean, columns int, "
                                        "missing_columns int")
    out = meta.join(rows_by_table, "table_name", "left") if rows_by_table is not None \
        else meta.withColumn("rows", F.lit(None).cast("long"))
    return out.select("table_name", "exists", "columns", "missing_columns",
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      (F.col("exists") & (F.col("columns") > 0) & (F.col("missing_columns") == 0))
                      .alias("passed"))
