"""Exactly-once table sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch whose commit did not reach the
checkpoint, so a ``foreachBatch`` writer must make replays harmless.  Here
each call writes the batch's rows to fresh attempt folders and then appends
one file to a commit log, with a row for every table of the batch.  Readers use, for every (table, batch id), only the
latest committed attempt: a replay before the commit leaves an unread orphan,
a replay after it supersedes an identical attempt.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from larder.functions.times import utc_instant, utc_wall_clock
from larder.session import join_path, local_path

COMMIT_SCHEMA = StructType([
    StructField("table", StringType()), StructField("batch_id", LongType()),
    StructField("attempt", StringType()), StructField("rows", LongType()),
    StructField("committed_at", TimestampNTZType())])


class BatchTables:
    """A folder of tables fed per micro-batch, with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_dir = join_path(root, "_commits")

    def write(self, df: DataFrame, table: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> int:
        return self.write_all({table: df}, batch_id, partition_by)[table]

    def write_all(self, tables: dict[str, DataFrame], batch_id: int, partition_by: tuple[str, ...] = ()) -> dict[str, int]:
        """Write one batch of several tables and commit them as a unit; rows per table."""
        attempt = "a" + uuid.uuid4().hex
        rows = {}
        for table, df in tables.items():
            where = join_path(self.root, table, f"batch_id={batch_id}", f"attempt={attempt}")
            df.write.mode("errorifexists").partitionBy(*partition_by).parquet(where)
            rows[table] = self.spark.read.schema(df.schema).parquet(where).count()
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        # One file with all the log rows: readers see either every table of the batch or none.
        self.spark.createDataFrame([(t, int(batch_id), attempt, n, now) for t, n in rows.items()], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.log_dir)
        return rows

    def commits(self) -> DataFrame:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_dir)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise
        w = Window.partitionBy("table", "batch_id").orderBy(F.desc("committed_at"))
        return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """All committed rows of ``table``, with their batch_id.

        One partitioned read of every attempt folder, semi-joined with the
        (small) commit log, so the cost does not grow with the batch count.
        """
        done = self.commits().where(F.col("table") == table).select("batch_id", "attempt")
        if done.isEmpty():
            if schema is None:
                raise ValueError(f"no committed batch for {table}")
            return self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType(list(schema.fields) + [
                StructField("batch_id", LongType()), StructField("attempt", StringType())]))
        df = reader.parquet(join_path(self.root, table))
        return df.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def latest(self, table: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
        """Per key, the row from the newest committed batch (for update-mode outputs)."""
        df = self.read(table, schema)
        cols = [c for c in df.columns if c not in keys and c != "batch_id"]
        return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
                .select(*keys, "_r.*"))


def file_stream(spark: SparkSession, schema: StructType, source: str,
                max_files: int | None = None, extra: StructType | None = None) -> DataFrame:
    """A parquet file stream over a folder, or over one file (its folder, filtered by name)."""
    r = spark.readStream.schema(StructType(list(schema.fields) + list((extra or StructType()).fields)))
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    local = local_path(source)
    if local is not None and os.path.isfile(local):
        return r.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return r.parquet(source)


def with_event_time(df: DataFrame, col: str) -> DataFrame:
    """Add ``_et``, the instant of ``col`` read as UTC, for watermarks and windows."""
    return df.withColumn("_et", utc_instant(col))


EVENT_TIME = StructType([StructField("_et", TimestampType())])


def run_available_now(writer, checkpoint: str):
    """Start a stream that processes everything available, and wait for it."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
