"""Load, export, backup and copy jobs, and the end-to-end batch runs.

Each job writes to ``out_dir`` (or ``target``), defaulting to a fresh folder
below the cluster's shared folder, and reports from what it wrote.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from larder.functions.times import ntz_lit
from larder.functions.text import norm_lower
from larder.operators import cleaning, deliveries, features, inventory, quality, sales
from larder.operators.common import unique_deliveries
from larder.session import join_path, run_dir
from larder.sources import copies, exports, storage
from larder.sources.tables import (CHANGE_COLUMNS, SCHEMAS, TABLE_NAMES, Tables,
                                   load_tables, read_table)


def load_raw_tables(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed load of all twelve tables with JSON checks and a quarantine."""
    out_dir = out_dir or run_dir(spark, "load_raw_tables")
    for t in TABLE_NAMES:
        storage.load_with_quarantine(spark, path, t, out_dir)
    return storage.load_counts(spark, out_dir, TABLE_NAMES)


def write_processed_partitions(spark: SparkSession, path: str,
                               out_dir: str | None = None) -> DataFrame:
    """Sales, stock and delivery facts written by date; rerunning replaces the same partitions."""
    t = Tables(spark, path)
    out_dir = out_dir or run_dir(spark, "write_processed_partitions")
    datasets = {
        "sales": (t.transactions.where(norm_lower("transaction_type") == "sale")
                  .dropDuplicates(["transaction_id"]).withColumn("date", F.to_date("ts"))),
        "inventory": t.inventory.dropDuplicates(),
        "deliveries": unique_deliveries(t.deliveries),
    }
    out = None
    for name, df in datasets.items():
        target = join_path(out_dir, name)
        storage.write_date_partitions(df, target)
        part = storage.partition_counts(spark, target, name)
        out = part if out is None else out.unionByName(part)
    return out


EXPORT_TABLES = ("products", "suppliers", "locations", "vehicles")


def _export(spark: SparkSession, path: str, out_dir: str) -> str:
    t = Tables(spark, path)
    target = join_path(out_dir, "tagged")
    storage.tagged_records({n: t.get(n) for n in EXPORT_TABLES}) \
        .write.mode("errorifexists").json(target)
    return target


def export_formats(spark: SparkSession, path: str, out_dir: str | None = None,
                   exported: list[exports.Export] | None = None) -> DataFrame:
    """Tables exported for other systems (all twelve as csv, json and xml, or those listed), measured by reading them back."""
    out_dir = out_dir or run_dir(spark, "export_formats")
    exported = exported or [exports.Export(t, f, join_path(out_dir, t, f)) for t in TABLE_NAMES for f in exports.FORMATS]
    written = exports.write_exports(load_tables(spark, path), exported)
    return reduce(DataFrame.unionByName, [
        exports.measure_rows(exports.read_export(spark, e, SCHEMAS[e.table]), SCHEMAS[e.table])
        .select(F.lit(e.table).alias("table_name"), F.lit(e.format).alias("format"), "rows", "nulls", "characters") for e in written])


TAGGED_SCHEMA = "table_name string, record string"


def export_tagged_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """All rows of four tables as (table_name, JSON record) lines in one folder."""
    target = _export(spark, path, out_dir or run_dir(spark, "export_tagged_rows"))
    return spark.read.schema(TAGGED_SCHEMA).json(target)


def import_tagged_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Round trip: export, read back, route by tag, parse typed, compare with the source."""
    t = Tables(spark, path)
    target = _export(spark, path, out_dir or run_dir(spark, "import_tagged_rows"))
    records = spark.read.schema(TAGGED_SCHEMA).json(target)
    routed = storage.route_tagged(records, {n: SCHEMAS[n] for n in EXPORT_TABLES})
    rows = []
    for n in EXPORT_TABLES:
        rows.append((n, routed[n].count(), storage.same_multiset(routed[n], t.get(n))))
    unknown = routed["unknown"].count()
    if unknown:
        rows.append(("unknown", unknown, False))
    return spark.createDataFrame(rows, "table_name string, rows_imported bigint, identical boolean")


def snapshot_backup_restore(spark: SparkSession, path: str, root: str | None = None,
                            snapshot_at: _dt.datetime | None = None) -> DataFrame:
    """Compressed snapshot of all tables, listed newest first, then restored into fresh targets."""
    t = Tables(spark, path)
    root = root or run_dir(spark, "snapshot_backup_restore")
    tables = {n: t.get(n) for n in TABLE_NAMES}
    name = storage.snapshot_name(snapshot_at)
    snap_dir = storage.take_snapshot(tables, join_path(root, "snapshots"), name)
    listing = storage.list_snapshots(spark, join_path(root, "snapshots"))
    if listing.where(F.col("snapshot") == name).isEmpty():
        raise RuntimeError(f"snapshot {name} is missing from the listing")
    restored = storage.restore_snapshot(spark, snap_dir, join_path(root, "restored"), TABLE_NAMES)
    rows = []
    for n in TABLE_NAMES:
        snap_rows = spark.read.parquet(join_path(snap_dir, n)).count()
        rows.append((n, snap_rows, restored[n].count(),
                     storage.same_multiset(restored[n], tables[n])))
    return spark.createDataFrame(
        rows, "table_name string, snapshot_rows bigint, restored_rows bigint, identical boolean")


def incremental_extract(spark: SparkSession, path: str, since: str = "2024-12-01 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Rows changed at or after ``since`` per table, written out, with counts and max change."""
    t = Tables(spark, path)
    out_dir = out_dir or run_dir(spark, "incremental_extract")
    since_ts = _dt.datetime.fromisoformat(since)
    out = None
    for name, col in CHANGE_COLUMNS.items():
        target = join_path(out_dir, name)
        storage.changed_since(t.get(name), col, since_ts).write.mode("errorifexists").parquet(target)
        part = (spark.read.schema(SCHEMAS[name]).parquet(target)
                .agg(F.count("*").alias("rows"), F.max(col).alias("max_change"))
                .select(F.lit(name).alias("table_name"), "rows", "max_change"))
        out = part if out is None else out.unionByName(part)
    return out


def copy_incremental_watermark(spark: SparkSession, path: str, target: str | None = None,
                               runs: int = 4) -> DataFrame:
    """Copy transactions in ``runs`` arrival slices with a stored high-water mark.

    Arrival is simulated by making rows visible up to successive
    created_at cutoffs; each run appends what passed the stored mark.
    """
    src = Tables(spark, path).transactions
    job = copies.WatermarkCopy(spark, target or run_dir(spark, "copy_incremental_watermark"))
    cutoffs = copies.arrival_cutoffs(src, "created_at", runs)
    for c in cutoffs:
        job.run(src.where(F.col("created_at") <= ntz_lit(c)))
    job.run(src)
    job.run(src)  # nothing new: appends no rows
    return job.table(SCHEMAS["transactions"])


def copy_differential(spark: SparkSession, path: str, full_mark: str = "2024-07-01 00:00:00",
                      target: str | None = None) -> DataFrame:
    """Deliveries changed after the last full copy's mark, replacing the previous differential."""
    target = target or join_path(run_dir(spark, "copy_differential"), "differential")
    rows = storage.changed_since(Tables(spark, path).deliveries, "updated_at",
                                 _dt.datetime.fromisoformat(full_mark), inclusive=False)
    rows.checkpoint().write.mode("overwrite").parquet(target)
    return spark.read.schema(SCHEMAS["deliveries"]).parquet(target)


BATCH_LOG_SCHEMA = StructType([
    StructField("batch_id", IntegerType()), StructField("first_date", DateType()),
    StructField("last_date", DateType()), StructField("rows_in", LongType()),
    StructField("rows_valid", LongType()), StructField("quantity_total", LongType())])


def micro_batch_run(spark: SparkSession, path: str, batch_days: int = 30,
                    log_dir: str | None = None, batches_per_job: int = 6) -> DataFrame:
    """Transactions in consecutive date batches, one run-log row per finished batch.

    Batches already in the run log are skipped, so a restarted run resumes
    where the last one stopped.  Pending batches are processed
    ``batches_per_job`` at a time, each job scanning the source once and
    appending its batches' log rows, so a stop loses one job's work at most.
    """
    tx = read_table(spark, path, "transactions").withColumn("d", F.to_date("ts"))
    log_dir = log_dir or join_path(run_dir(spark, "micro_batch_run"), "run_log")
    start = tx.select(F.min("d")).first()[0]
    if start is None:
        return spark.createDataFrame([], BATCH_LOG_SCHEMA)
    tx = tx.withColumn("batch_id", (F.floor(F.datediff("d", F.lit(start)) / batch_days) + 1)
                       .cast("int"))
    all_ids = [r[0] for r in tx.select("batch_id").distinct().orderBy("batch_id").collect()]

    def done_ids():
        try:
            return {r[0] for r in spark.read.schema(BATCH_LOG_SCHEMA).parquet(log_dir)
                    .select("batch_id").collect()}
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return set()
            raise

    pending = [b for b in all_ids if b not in done_ids()]
    for i in range(0, len(pending), batches_per_job):
        ids = pending[i:i + batches_per_job]
        chunk = tx.where(F.col("batch_id").isin(ids))
        valid = (chunk.where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull()
                             & F.col("quantity").isNotNull() & F.col("price").isNotNull())
                 .dropDuplicates(["batch_id", "transaction_id"]))
        v = valid.groupBy("batch_id").agg(
            F.count("*").alias("rows_valid"),
            F.sum(F.when(norm_lower("transaction_type") == "sale", F.col("quantity")))
            .cast("long").alias("quantity_total"))
        a = chunk.groupBy("batch_id").agg(F.min("d").alias("first_date"),
                                          F.max("d").alias("last_date"),
                                          F.count("*").alias("rows_in"))
        (a.join(v, "batch_id", "left")
         .select("batch_id", "first_date", "last_date", "rows_in",
                 F.coalesce("rows_valid", F.lit(0)).cast("long").alias("rows_valid"),
                 F.coalesce("quantity_total", F.lit(0)).cast("long").alias("quantity_total"))
         .coalesce(1).write.mode("append").parquet(log_dir))
    return spark.read.schema(BATCH_LOG_SCHEMA).parquet(log_dir)


def batch_analytics_run(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end batch: load, clean, engineer, validate, analyse and export reports.

    Features, analyses and reports read the cleaned tables.

    Returns one row per written output with its stage and row count.
    """
    out_dir = out_dir or run_dir(spark, "batch_analytics_run")
    load_raw_tables(spark, path, join_path(out_dir, "raw"))
    kept = {n: storage.read_loaded(spark, join_path(out_dir, "raw"), n).where("load_status = 'kept'").drop("load_status")
            for n in TABLE_NAMES}
    clean = {
        "products": cleaning.clean_products(kept["products"]),
        "suppliers": cleaning.clean_numeric(kept["suppliers"], cleaning.SUPPLIER_MEASURES),
        "vehicles": cleaning.clean_numeric(kept["vehicles"], cleaning.VEHICLE_MEASURES),
        "locations": cleaning.clean_locations(kept["locations"]),
        "weather": cleaning.clean_weather(kept["weather"]),
        "promotions": cleaning.clean_promotions(kept["promotions"]),
        **{n: cleaning.clean_fact(kept[n], measures) for n, measures in cleaning.FACT_MEASURES.items()},
    }
    rows = []

    def written(stage: str, name: str, df: DataFrame) -> DataFrame:
        target = join_path(out_dir, stage, name)
        df.write.mode("errorifexists").parquet(target)
        back = spark.read.schema(df.schema).parquet(target)
        rows.append((stage, name, back.count(), target))
        return back

    ready = {name: written("clean", name, df) for name, df in clean.items()}
    outputs = {
        ("engineer", "inventory_features"): features.inventory_feature_table(ready["inventory"]),
        ("engineer", "delivery_features"): deliveries.delivery_feature_table(ready["deliveries"], ready["vehicles"], ready["locations"]),
        # Findings are about the tables as they came in.
        ("validate", "findings"): quality.validate_tables(kept),
        ("validate", "referential_integrity"): quality.referential_integrity(kept),
        ("analyse", "daily_sales"): sales.daily_sales_moving_averages(ready["transactions"]),
        ("analyse", "product_performance"): sales.product_performance(ready["transactions"]),
        ("analyse", "inventory_summary"): inventory.inventory_summary(ready["inventory"]),
        ("analyse", "delivery_summary"): deliveries.delivery_summary(ready["deliveries"]),
        ("export", "sales_report"): sales.sales_report_grouping_sets(ready["transactions"]),
    }
    for (stage, name), df in outputs.items():
        written(stage, name, df)
    return spark.createDataFrame(rows, "stage string, output string, rows bigint, location string")
