"""Import of audit logs in JSON lines.

Every line gives one row.  A line that is a JSON object is an event; any other
is kept with its text, since a writer that broke off leaves such lines behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.logs import DEFAULT_PATTERNS, SecurityPattern, pattern_hits
from larder.session import join_path

EVENT_COLUMNS = ["log_id", "ts", "action", "user_name", "details", "patterns"]


def read_audit_lines(spark: SparkSession, path: str, patterns: tuple[SecurityPattern, ...] = DEFAULT_PATTERNS) -> DataFrame:
    """One row per line: an event with the names of the ``patterns`` it matches, or ``corrupt_line``.

    Fields of another type than expected are null; ``details`` stays JSON text.
    """
    fields = F.col("_fields")
    parsed = spark.read.text(path).withColumn("_fields", F.from_json("value", "map<string,string>"))
    events = parsed.select(
        "value", fields.isNotNull().alias("_readable"), fields["log_id"].try_cast("bigint").alias("log_id"), fields["timestamp"].try_cast("timestamp_ntz").alias("ts"),
        fields["action"].alias("action"), fields["user"].alias("user_name"), fields["details"].alias("details"))
    hits = F.transform(F.filter(pattern_hits(patterns), lambda h: h["hit"]), lambda h: h["pattern"])
    return events.select(*EVENT_COLUMNS[:-1], F.when(F.col("_readable"), hits).alias("patterns"), F.when(~F.col("_readable"), F.col("value")).alias("corrupt_line"))


def import_audit_log(spark: SparkSession, path: str, out_dir: str, patterns: tuple[SecurityPattern, ...] = DEFAULT_PATTERNS) -> DataFrame:
    """Import the lines at ``path`` into ``events`` and ``unreadable`` below ``out_dir``; all rows as written."""
    lines = read_audit_lines(spark, path, patterns).withColumn("kind", F.when(F.col("corrupt_line").isNull(), "events").otherwise("unreadable"))
    target = join_path(out_dir, "audit_log")
    lines.write.mode("errorifexists").partitionBy("kind").parquet(target)
    return spark.read.schema(lines.schema).parquet(target).drop("kind")
