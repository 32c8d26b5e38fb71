"""Relational sources and sinks through Spark's JDBC data source.

Reads are split into parallel range scans on a numeric or date column, so a
large table is fetched by many tasks instead of one connection; the bounds
come from a one-row ``min``/``max`` query that the database answers itself.
Writes go through ``DataFrame.write.jdbc`` in batches, one connection per
task, with the number of writing tasks capped so the database is not flooded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# How a target table that already exists is treated, as Spark save modes.
IF_EXISTS_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def save_mode(if_exists: str) -> str:
    """The Spark save mode for ``append`` / ``replace`` / ``fail``."""
    try:
        return IF_EXISTS_MODES[if_exists]
    except KeyError:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS_MODES)}, not {if_exists!r}")


def as_relation(table_or_query: str) -> str:
    """A table name as is, or a SELECT wrapped as a derived table the database can run."""
    text = table_or_query.strip()
    if text.lower().startswith(("select ", "with ")):
        return f"({text}) src"
    return text


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, num_partitions: int = 64,
              bounds: tuple | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or query; with ``partition_column``, as ``num_partitions`` range scans."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    relation = as_relation(table_or_query)
    if partition_column is None:
        return spark.read.jdbc(url, relation, properties=props)
    if bounds is None:
        edge = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {relation}) b", properties=props).first()
        bounds = (edge["lo"], edge["hi"])
    lo, hi = bounds
    if lo is None:  # empty source
        return spark.read.jdbc(url, relation, properties=props)
    return spark.read.jdbc(url, relation, column=partition_column, lowerBound=lo,
                           upperBound=hi, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, if_exists: str = "append",
               properties: dict[str, str] | None = None, max_connections: int = 32,
               batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``; ``replace`` truncates and refills it, keeping its definition."""
    props = {"batchsize": str(batch_size), "numPartitions": str(max_connections),
             **(properties or {})}
    if if_exists == "replace":
        props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode=save_mode(if_exists), properties=props)
