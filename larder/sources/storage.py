"""Writers and copy jobs: quarantine on load, date-partitioned facts, tagged
exports, snapshots, incremental and differential copies.

Every writer produces a folder of files that other Spark jobs can read; the
reported counts are taken from what was written, not from what was meant
to be written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from larder.functions.times import ntz_lit
from larder.sources.tables import JSON_COLUMNS, SCHEMAS, read_table
from larder.session import join_path

# Microsecond ISO-8601 text for timestamps, so JSON round trips are exact.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": TS_FORMAT, "timestampFormat": TS_FORMAT}


def json_problem(table: str) -> F.Column:
    """Name of the first JSON text column that is non-null but not valid JSON, else null."""
    expr = None
    for c in JSON_COLUMNS.get(table, ()):
        bad = F.col(c).isNotNull() & F.try_parse_json(c).isNull()
        expr = (F.when(bad, F.lit(f"invalid_json:{c}")) if expr is None
                else expr.when(bad, F.lit(f"invalid_json:{c}")))
    return expr if expr is not None else F.lit(None).cast("string")


def load_with_quarantine(spark: SparkSession, path: str, table: str, out_dir: str) -> None:
    """Read a raw table with its schema and write it once, split into kept and quarantined rows.

    One pass: rows are tagged with a status and a reason, and the write is
    partitioned by load_status, so ``load_status=kept`` is the typed table and
    ``load_status=quarantined`` holds the rejects with their table and reason.
    """
    df = read_table(spark, path, table)
    reason = json_problem(table)
    (df.withColumn("reason", reason)
     .withColumn("table_name", F.lit(table))
     .withColumn("load_status", F.when(F.col("reason").isNull(), "kept").otherwise("quarantined"))
     .write.mode("overwrite").partitionBy("load_status").parquet(join_path(out_dir, table)))


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A loaded table's rows with their ``load_status``; an empty table has none."""
    schema = StructType([*SCHEMAS[table].fields, StructField("load_status", StringType())])
    return spark.read.schema(schema).parquet(join_path(out_dir, table))


def load_counts(spark: SparkSession, out_dir: str, tables) -> DataFrame:
    """rows_read, rows_kept and rows_quarantined per table, from the written folders."""
    parts = []
    for t in tables:
        written = read_loaded(spark, out_dir, t)
        parts.append(written.agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("load_status") == "kept").alias("rows_kept"),
            F.count_if(F.col("load_status") == "quarantined").alias("rows_quarantined"))
            .select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_date_partitions(df: DataFrame, target: str, date_col: str = "date") -> None:
    """Write rows partitioned by date, replacing only the partitions written.

    The ``rebalance`` hint clusters rows by date for few files per partition,
    while adaptive execution splits a large day over several tasks instead
    of sending a whole day to one.
    """
    (df.where(F.col(date_col).isNotNull()).hint("rebalance", date_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(target))


def partition_counts(spark: SparkSession, target: str, dataset: str,
                     date_col: str = "date") -> DataFrame:
    return (spark.read.parquet(target).groupBy(F.col(date_col).cast("date").alias("date"))
            .agg(F.count("*").alias("rows")).select(F.lit(dataset).alias("dataset"), "date", "rows"))


def tagged_records(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, record) with each row serialised to a JSON object."""
    out = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
                         .alias("record"))
        out = part if out is None else out.unionByName(part)
    return out


def route_tagged(records: DataFrame, schemas: dict[str, object]) -> dict[str, DataFrame]:
    """Split tagged records by table_name and parse each with its table's schema."""
    out = {}
    for name, schema in schemas.items():
        out[name] = (records.where(F.col("table_name") == name)
                     .select(F.from_json("record", schema, JSON_OPTIONS).alias("r")).select("r.*"))
    known = list(schemas)
    out["unknown"] = records.where(~F.col("table_name").isin(known) | F.col("table_name").isNull())
    return out


def bucket_fingerprints(df: DataFrame, buckets: int = 1024) -> DataFrame:
    """``bucket, rows, a, b``: per bucket of rows, a count and two sums of hashes that don't depend on row order."""
    # Null flags keep a value apart from the same value in the next column.
    parts = [c for f in df.schema for c in (F.col(f.name).isNull(), F.to_json(f.name) if isinstance(f.dataType, MapType) else F.col(f.name))]
    hashed = df.select(F.xxhash64(*parts).alias("h"), F.xxhash64(F.lit(1), *reversed(parts)).alias("g"))
    return (hashed.groupBy(F.pmod("h", F.lit(buckets)).alias("bucket"))
            .agg(F.count("*").alias("rows"), F.sum(F.col("h").cast("decimal(38,0)")).alias("a"), F.sum(F.col("g").cast("decimal(38,0)")).alias("b")))


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows with the same multiplicities.

    Compares a fingerprint per bucket of rows: one scan each and a shuffle of
    one row per bucket, however large the tables are.
    """
    return bucket_fingerprints(a).exceptAll(bucket_fingerprints(b.select(*a.columns))).isEmpty() and a.count() == b.count()


def snapshot_name(ts: _dt.datetime | None = None) -> str:
    ts = ts or _dt.datetime.now(_dt.timezone.utc)
    return "snapshot_ts=" + ts.strftime("%Y%m%dT%H%M%S%fZ")


def take_snapshot(tables: dict[str, DataFrame], root: str, name: str,
                  compression: str = "gzip") -> str:
    """Write every table under ``root/name``; refuses to overwrite an existing snapshot."""
    base = join_path(root, name)
    for t, df in tables.items():
        df.write.mode("errorifexists").option("compression", compression).parquet(join_path(base, t))
    return base


def list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots under root with total size and newest file time, newest first.

    File metadata comes from the ``binaryFile`` source with only path,
    length and modificationTime selected, so file contents are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root)
             .select("path", "length", "modificationTime"))
    snap = F.regexp_extract("path", r"(snapshot_ts=[^/]+)", 1)
    return (files.groupBy(snap.alias("snapshot"))
            .agg(F.sum("length").alias("bytes"), F.count("*").alias("files"),
                 F.max("modificationTime").alias("created_at"))
            .orderBy(F.desc("snapshot")))


def restore_snapshot(spark: SparkSession, snapshot_dir: str, target_root: str,
                     tables) -> dict[str, DataFrame]:
    """Replace each target table's contents with the snapshot's copy."""
    out = {}
    for t in tables:
        snap = spark.read.schema(SCHEMAS[t]).parquet(join_path(snapshot_dir, t))
        target = join_path(target_root, t)
        snap.write.mode("overwrite").parquet(target)
        out[t] = spark.read.schema(SCHEMAS[t]).parquet(target)
    return out


def changed_since(df: DataFrame, change_col: str, since, inclusive: bool = True) -> DataFrame:
    """Rows whose change column is at/after (or strictly after) ``since``; nulls never match."""
    s = ntz_lit(since)
    return df.where(F.col(change_col) >= s if inclusive else F.col(change_col) > s)
