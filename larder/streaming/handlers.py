"""Message handlers stated as data, each with a table of its own.

A handler is registered for a message type and names the body fields it takes,
with their types.  Users add types by passing a larger registry, or a JSON file
of one; no code changes.  A batch's handled rows, its errors and the outcome of
every message are committed together, so a restart neither loses nor repeats a
message.

Redelivered messages count once, by their earliest arrival, however far apart
the copies are.  Batches don't search earlier ones for copies; they are resolved
on reading (``outcomes``, ``handled``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.session import join_path
from larder.sources.tables import SCHEMAS
from larder.streaming.messages import first_arrivals, message_stream
from larder.streaming.sinks import BatchTables, run_available_now

# Message type -> body fields, the first of which names the entity.
HANDLERS: dict[str, str] = {
    "weather": "location_id bigint, temperature double",
    "delivery": "delivery_id bigint, status string",
    "inventory": "product_id bigint, location_id bigint, inventory_level bigint",
    "pricing": "product_id bigint, price double",
}
OUTCOME_COLUMNS = ["msg_type", "outcome", "entity_id"]


def read_handlers(spark: SparkSession, path: str) -> dict[str, str]:
    """A registry from a JSON file that maps each message type to its fields."""
    return json.loads(spark.read.text(path, wholetext=True).first()[0])


def table_of(msg_type: str) -> str:
    """Name of the table that a type's handled messages go to."""
    return "handled_" + quote(msg_type, safe="").replace("%", "_")


def _field(name: str, kind: str) -> Column:
    path = "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"
    return F.try_variant_get("_json", path, kind)


def with_outcome(messages: DataFrame, handlers: Mapping[str, str] = HANDLERS) -> DataFrame:
    """``messages`` with ``outcome``, ``entity_id`` and the parsed body ``_json``.

    handled: a JSON object that holds all fields of its type's handler, none
    of them null.  failed: any other body of a registered type.  no_handler:
    every message of another type or none.
    """
    held, entity = F.lit(False), F.lit(None).cast("bigint")
    for msg_type, fields in handlers.items():
        names = StructType.fromDDL(fields).fieldNames()
        complete = F.ltrim("body").startswith("{") & F.col("_json").isNotNull()
        for name in names:
            complete = complete & _field(name, "string").isNotNull()
        held = F.when(F.col("msg_type") == msg_type, complete).otherwise(held)
        entity = F.when(F.col("msg_type") == msg_type, _field(names[0], "bigint")).otherwise(entity)
    known = F.coalesce(F.col("msg_type").isin(*handlers), F.lit(False))
    return (messages.withColumn("_json", F.try_parse_json("body"))
            .withColumn("outcome", F.when(~known, "no_handler").when(held, "handled").otherwise("failed"))
            .withColumn("entity_id", F.when(F.col("outcome") == "handled", entity)))


def _handle_batch(tables: BatchTables, handlers: Mapping[str, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in SCHEMAS["messages"].fieldNames() if c != "message_id"]
        arrived = with_outcome(first_arrivals(batch, columns), handlers).persist()
        out = {"outcomes": arrived.select("message_id", "received_at", *OUTCOME_COLUMNS),
               "errors": arrived.where("outcome != 'handled'").select("message_id", *columns, "outcome")}
        for msg_type, fields in handlers.items():
            taken = [_field(f.name, f.dataType.simpleString()).alias(f.name) for f in StructType.fromDDL(fields)]
            out[table_of(msg_type)] = (arrived.where((F.col("outcome") == "handled") & (F.col("msg_type") == msg_type))
                                       .select("message_id", "received_at", F.struct(*taken).alias("fields")))
        tables.write_all(out, batch_id)
        arrived.unpersist()
    return handle


def outcomes(tables: BatchTables) -> DataFrame:
    """``message_id, received_at, msg_type, outcome, entity_id`` of every message's earliest arrival."""
    return first_arrivals(tables.read("outcomes"), ["received_at", *OUTCOME_COLUMNS])


def handled(tables: BatchTables, msg_type: str) -> DataFrame:
    """``message_id`` and the fields of each handled message of one type."""
    return _of_first_arrivals(tables, table_of(msg_type)).select("message_id", "fields.*")


def errors(tables: BatchTables) -> DataFrame:
    """Failed and unhandled messages as they arrived, with their outcome."""
    return _of_first_arrivals(tables, "errors").drop("batch_id")


def _of_first_arrivals(tables: BatchTables, table: str) -> DataFrame:
    first = outcomes(tables).select("message_id", "received_at")
    return tables.read(table).join(first, ["message_id", "received_at"], "left_semi").dropDuplicates(["message_id"])


def stream_custom_handlers(spark: SparkSession, source: str, out_root: str, handlers: Mapping[str, str] = HANDLERS,
                           max_files: int | None = None) -> DataFrame:
    """What became of every message: ``message_id, msg_type, outcome, entity_id``."""
    tables = BatchTables(spark, join_path(out_root, "tables"))
    run_available_now(message_stream(spark, source, max_files).writeStream.foreachBatch(_handle_batch(tables, handlers)),
                      join_path(out_root, "checkpoint"))
    return outcomes(tables).select("message_id", *OUTCOME_COLUMNS)
