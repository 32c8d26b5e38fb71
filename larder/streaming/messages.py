"""Message-stream jobs: typed dispatch with a dead-letter table, exactly-once
de-duplication, latest-stock upserts and per-hour quality metrics.

All jobs read the message table (or a folder of message files) as a file
stream and write through ``BatchTables`` so a restart from the checkpoint
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from larder.functions.times import ntz_lit
from larder.session import join_path
from larder.sources.tables import SCHEMAS
from larder.streaming.sinks import (BatchTables, file_stream, run_available_now,
                                    utc_wall_clock, with_event_time)

# Body schemas of the known message types.
BODY_SCHEMAS = {
    "weather": "location_id bigint, temperature double, condition string",
    "delivery": "delivery_id bigint, status string, location_id bigint",
    "inventory": "product_id bigint, location_id bigint, inventory_level bigint",
}


def message_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Messages as a stream from a parquet file or folder, with the declared schema."""
    return file_stream(spark, SCHEMAS["messages"], source, max_files)


def with_route(df: DataFrame) -> DataFrame:
    """route (weather / delivery / inventory / dead_letter) and reason for each message."""
    known = F.col("msg_type").isin(list(BODY_SCHEMAS))
    ok_json = F.try_parse_json("body").isNotNull()
    return (df.withColumn("route", F.when(known & ok_json, F.col("msg_type")).otherwise("dead_letter"))
            .withColumn("reason", F.when(~F.coalesce(known, F.lit(False)), "unknown_type")
                        .when(~ok_json, "bad_json")))


def _dispatch_batch(tables: BatchTables):
    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = with_route(batch).persist()
        for t, schema in BODY_SCHEMAS.items():
            typed = (routed.where(F.col("route") == t)
                     .select("message_id", "sent_at", "received_at",
                             F.from_json("body", schema).alias("b")).select(
                                 "message_id", "sent_at", "received_at", "b.*"))
            tables.write(typed, t, batch_id)
        tables.write(routed.where(F.col("route") == "dead_letter")
                     .select(*SCHEMAS["messages"].fieldNames(), "reason"), "dead_letter", batch_id)
        routed.unpersist()
    return handle


def stream_ingest_dispatch(spark: SparkSession, source: str, out_root: str,
                           max_files: int | None = None) -> DataFrame:
    """Route every message to its typed table or the dead-letter table; count per route."""
    tables = BatchTables(spark, join_path(out_root, "tables"))
    run_available_now(message_stream(spark, source, max_files).writeStream
                      .foreachBatch(_dispatch_batch(tables)), join_path(out_root, "checkpoint"))
    parts = []
    for t in BODY_SCHEMAS:
        parts.append(tables.read(t).agg(F.count("*").alias("rows"))
                     .select(F.lit(t).alias("route"), F.lit(None).cast("string").alias("reason"), "rows"))
    parts.append(tables.read("dead_letter").groupBy("reason").agg(F.count("*").alias("rows"))
                 .select(F.lit("dead_letter").alias("route"), "reason", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > 0)


DEDUP_COLUMNS = ["message_id", "msg_type", "sent_at", "received_at"]
SEEN_SCHEMA = StructType([StructField("message_id", StringType()), StructField("received_at", TimestampNTZType()), StructField("day", DateType())])


def _dedup_batch(tables: BatchTables, watermark: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_arrivals(batch, ["msg_type", "sent_at", "received_at"])
        lo = first.agg(F.min("received_at")).first()[0]
        if lo is not None and not tables.commits().where(F.col("table") == "messages").isEmpty():
            since = ntz_lit(lo) - F.expr(f"INTERVAL {watermark}")
            # The arrival day is part of the path, so older files are never opened.
            seen = (tables.read("messages", SEEN_SCHEMA)
                    .where((F.col("batch_id") != batch_id) & (F.col("day") >= F.to_date(since)) & (F.col("received_at") >= since))
                    .select("message_id"))
            first = first.join(seen, "message_id", "left_anti")
        tables.write(first.select(*DEDUP_COLUMNS, F.to_date("received_at").alias("day")), "messages", batch_id, ("day",))
    return handle


def first_arrivals(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``message_id`` and ``columns`` of each message's earliest arrival."""
    return (messages.groupBy("message_id").agg(F.min_by(F.struct(*columns), "received_at").alias("_m"))
            .select("message_id", "_m.*"))


def stream_dedup(spark: SparkSession, source: str, out_root: str, watermark: str = "1 DAY",
                 max_files: int | None = None) -> DataFrame:
    """One row per message_id, its first arrival, dropping redeliveries within the watermark.

    Within a micro-batch the earliest arrival per id wins (``min_by``);
    across batches an id already committed with received_at inside the
    watermark window is dropped.  State is the committed output itself, laid
    out by arrival day and opened only for the days of the watermark window.
    """
    tables = BatchTables(spark, join_path(out_root, "tables"))
    run_available_now(message_stream(spark, source, max_files).writeStream
                      .foreachBatch(_dedup_batch(tables, watermark)), join_path(out_root, "checkpoint"))
    return tables.read("messages").select(*DEDUP_COLUMNS)


STOCK_COLUMNS = ["product_id", "location_id", "inventory_level", "sent_at", "message_id"]


def _latest_stock(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("inventory_level", "sent_at", "message_id"), F.struct("sent_at", "message_id"))
    return rows.groupBy("product_id", "location_id").agg(newest.alias("_r")).select("product_id", "location_id", "_r.*")


def _stock_before(tables: BatchTables, batch_id: int | None = None) -> DataFrame | None:
    """The last merged table and the changes since, up to but without ``batch_id``."""
    done = tables.commits() if batch_id is None else tables.commits().where(F.col("batch_id") < batch_id)
    last = {r["table"]: r["last"] for r in done.groupBy("table").agg(F.max("batch_id").alias("last")).collect()}
    merged, rows = last.get("stock", -1), None
    if merged >= 0:
        rows = tables.read("stock").where(F.col("batch_id") == merged).select(*STOCK_COLUMNS)
    if last.get("stock_changes", -1) > merged:
        changes = tables.read("stock_changes").where((F.col("batch_id") > merged) & (F.col("batch_id") <= last["stock_changes"])).select(*STOCK_COLUMNS)
        rows = changes if rows is None else rows.unionByName(changes)
    return rows


def _upsert_batch(tables: BatchTables, merge_every: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = _latest_stock(
            batch.where((F.col("msg_type") == "inventory") & F.try_parse_json("body").isNotNull())
            .select("message_id", "sent_at", F.from_json("body", BODY_SCHEMAS["inventory"]).alias("b"))
            .select("message_id", "sent_at", "b.*")
            .where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull() & F.col("inventory_level").isNotNull()))
        out = {"stock_changes": changes}
        if (batch_id + 1) % merge_every == 0:
            before = _stock_before(tables, batch_id)
            out["stock"] = changes if before is None else _latest_stock(before.unionByName(changes.select(*STOCK_COLUMNS)))
        tables.write_all(out, batch_id)
    return handle


def stream_upsert_latest(spark: SparkSession, source: str, out_root: str,
                         max_files: int | None = None, merge_every: int = 50) -> DataFrame:
    """Latest stock level per (product, location), from the changed keys of every batch.

    A batch writes only the keys it changes; they are merged with the table
    on reading, and into a new table every ``merge_every`` batches.  Newer
    ``sent_at`` (then larger message_id) wins, so late messages never overwrite
    newer ones and re-applying a message changes nothing.
    """
    tables = BatchTables(spark, join_path(out_root, "tables"))
    run_available_now(message_stream(spark, source, max_files).writeStream
                      .foreachBatch(_upsert_batch(tables, merge_every)), join_path(out_root, "checkpoint"))
    rows = _stock_before(tables)
    if rows is None:
        rows = spark.createDataFrame([], "product_id bigint, location_id bigint, inventory_level bigint, sent_at timestamp_ntz, message_id string")
    return _latest_stock(rows).select("product_id", "location_id", "inventory_level", "sent_at")


def stream_quality(spark: SparkSession, source: str, out_root: str, threshold: float = 0.99,
                   max_files: int | None = None) -> DataFrame:
    """Messages, malformed bodies and missing types per hour of arrival, with a score alert."""
    tables = BatchTables(spark, join_path(out_root, "tables"))

    def count(batch: DataFrame, batch_id: int) -> None:
        hours = (batch.groupBy(F.date_trunc("hour", "_et").alias("_hour"))
                 .agg(F.count("*").alias("messages"),
                      F.count_if(F.try_parse_json("body").isNull()).alias("bad_json"),
                      F.count_if(F.col("msg_type").isNull()).alias("null_type"))
                 .select(utc_wall_clock("_hour").alias("hour"), "messages", "bad_json", "null_type"))
        tables.write(hours, "hours", batch_id)

    # Each batch keeps its own counts and they are added up on reading, so a message counts however late it is read.
    msgs = with_event_time(message_stream(spark, source, max_files), "received_at").where("_et is not null")
    run_available_now(msgs.writeStream.foreachBatch(count), join_path(out_root, "checkpoint"))
    out = tables.read("hours").groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("messages", "bad_json", "null_type")])
    score = 1.0 - (F.col("bad_json") + F.col("null_type")) / (2.0 * F.col("messages"))
    return out.select("hour", "messages", "bad_json", "null_type", score.alias("score"),
                      (score < threshold).alias("alert"))
