"""Exports for other systems as CSV, JSON lines or XML, without loss.

Rows come back as they were: white space, quotes, separators and line breaks
survive, an empty text stays apart from null, and timestamps keep their
microseconds.  Struct and array columns are written as JSON text.

Files are compressed with gzip, as text takes many times the room of the
tables it came from; the option ``compression`` names another codec or none.
A compressed file is read by one task, so large tables are cut into several.

An export replaces the one before it under the same destination.  Every run
writes a folder of its own there, which appears when it is complete, and
readers take the newest; earlier ones stay for whoever still reads them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from larder.session import join_path
from larder.sources.storage import JSON_OPTIONS

# Options of every format; an export's own come first.
COMMON = {"compression": "gzip", "maxRecordsPerFile": "1000000"}
# Options by format, for writing and reading.
FORMATS: dict[str, dict[str, str]] = {
    "csv": {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {},
    # An empty element is an empty text; a null has no element.
    "xml": {"rootTag": "data", "rowTag": "record", "ignoreSurroundingSpaces": "false"},
}
# In CSV a null is nothing at all and an empty text a pair of quotes.  Spark's reader tells them apart
# only if nulls have another name than the empty text.
READ_OPTIONS = {"csv": {"nullValue": "\x00null\x00"}}


@dataclass(frozen=True)
class Export:
    """What to export, in which format, and where to; ``options`` are Spark's for that format."""

    table: str
    format: str
    destination: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def settings(self) -> dict[str, str]:
        return JSON_OPTIONS | COMMON | FORMATS[self.format.lower()] | dict(self.options)


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text."""
    def text(f: StructField) -> Column:
        return F.to_json(f.name, JSON_OPTIONS).alias(f.name) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else F.col(f.name)
    return df.select(*[text(f) for f in df.schema])


def write_exports(tables: Mapping[str, DataFrame], exports: Iterable[Export]) -> list[Export]:
    """Write every export; the same exports with the folders they went to.

    An unknown format or table is refused before anything is written.
    """
    exports = list(exports)
    for e in exports:
        if e.format.lower() not in FORMATS:
            raise ValueError(f"unknown format {e.format!r}; known: {', '.join(FORMATS)}")
        if e.table not in tables:
            raise ValueError(f"unknown table {e.table!r}")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    done = []
    for e in exports:
        folder = join_path(e.destination, f"exported_at={stamp}")
        _flat(tables[e.table]).write.format(e.format.lower()).options(**e.settings).mode("errorifexists").save(folder)
        done.append(Export(e.table, e.format.lower(), folder, e.options))
    return done


def newest_export(spark: SparkSession, export: Export) -> Export:
    """``export`` with the folder of its last complete run."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(export.destination).select("path")
    name = files.agg(F.max(F.regexp_extract("path", "(exported_at=[^/]+)", 1))).first()[0]
    if not name:
        raise ValueError(f"nothing exported to {export.destination}")
    return Export(export.table, export.format, join_path(export.destination, name), export.options)


def read_export(spark: SparkSession, export: Export, schema: StructType) -> DataFrame:
    """The rows of a written export of a table with ``schema``; nested columns as JSON text."""
    flat = StructType([StructField(f.name, StringType() if isinstance(f.dataType, (ArrayType, MapType, StructType)) else f.dataType) for f in schema])
    options = export.settings | READ_OPTIONS.get(export.format.lower(), {})
    return spark.read.format(export.format.lower()).schema(flat).options(**options).load(export.destination)


def measure_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """``rows``, null cells (``nulls``) and ``characters`` of the text columns of ``schema``."""
    nulls = sum((F.col(f.name).isNull().cast("long") for f in schema), F.lit(0))
    characters = sum((F.coalesce(F.length(f.name), F.lit(0)).cast("long") for f in schema if isinstance(f.dataType, StringType)), F.lit(0))
    return df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(nulls), F.lit(0)).alias("nulls"), F.coalesce(F.sum(characters), F.lit(0)).alias("characters"))
