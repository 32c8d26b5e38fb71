"""Running sales KPIs per location from the transaction stream.

Each micro-batch drops the sales lines that an earlier one has counted and
stores what the rest add to each location.  Redelivered copies carry the same
created_at, so only the ids of the days a batch touches are compared.  Lines
count however late they arrive, and a replayed batch replaces its own numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from larder.operators.common import sales_lines
from larder.session import join_path
from larder.sources.tables import SCHEMAS
from larder.streaming.sinks import BatchTables, file_stream, run_available_now

COUNTED = StructType([StructField("transaction_id", LongType()), StructField("created_day", DateType())])


def _add_batch(tables: BatchTables):
    def add(batch: DataFrame, batch_id: int) -> None:
        lines = (sales_lines(batch.where(F.col("price").isNotNull()))
                 .withColumn("created_day", F.to_date("created_at")))
        span = lines.agg(F.min("created_day").alias("first"), F.max("created_day").alias("last")).first()
        day = F.col("created_day")
        counted = (tables.read("counted", COUNTED).where(F.col("batch_id") != batch_id)
                   .where(day.isNull() | day.between(F.lit(span["first"]), F.lit(span["last"])))
                   .select(F.col("transaction_id").alias("_id"), day.alias("_day")))
        fresh = lines.join(counted, F.col("transaction_id").eqNullSafe(F.col("_id"))
                           & day.eqNullSafe(F.col("_day")), "left_anti")
        tables.write(fresh.where(F.col("location_id").isNotNull()).groupBy("location_id").agg(
            F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("price")).alias("sales_value")), "kpis", batch_id)
        tables.write(fresh.select("transaction_id", "created_day"), "counted", batch_id)
    return add


def stream_kpi_refresh(spark: SparkSession, source: str, out_root: str,
                       max_files: int | None = None) -> DataFrame:
    """Running sales value and line count per location, refreshed every trigger."""
    tables = BatchTables(spark, join_path(out_root, "tables"))
    stream = file_stream(spark, SCHEMAS["transactions"], source, max_files)
    run_available_now(stream.writeStream.foreachBatch(_add_batch(tables)), join_path(out_root, "checkpoint"))
    return (tables.read("kpis").groupBy("location_id")
            .agg(F.sum("lines").alias("lines"), F.sum("sales_value").alias("sales_value")))
