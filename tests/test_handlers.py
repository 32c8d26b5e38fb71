"""Message handlers stated as data, merged stock tables and id look-ups by arrival day."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import streams
from larder.session import join_path
from larder.sources.tables import SCHEMAS
from larder.streaming import handlers, messages
from larder.streaming.sinks import BatchTables

START = dt.datetime(2024, 5, 1, 8)


def message(key, minute, msg_type, body, sent=None):
    at = START + dt.timedelta(minutes=minute)
    return (key, msg_type, 1, at if sent is None else START + dt.timedelta(minutes=sent), at, body if isinstance(body, str) else json.dumps(body))


def add_file(spark, folder, name, rows):
    """One more file of made-up messages in a stream's folder."""
    spark.createDataFrame(rows, SCHEMAS["messages"]).coalesce(1).write.parquet(f"{folder}-{name}")
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(f"{folder}-{name}"):
        if f.endswith(".parquet"):
            os.rename(f"{folder}-{name}/{f}", f"{folder}/{name}.parquet")


# Made-up messages: copies in one file and in two, cut-off, null and missing fields.
FIRST = [
    message("a", 0, "weather", {"location_id": 7, "temperature": 3.5, "note": "x"}),
    message("a", 4, "weather", {"location_id": 8, "temperature": 9.5}),
    message("b", 1, "delivery", {"delivery_id": 5, "status": None}),
    message("c", 1, "delivery", '{"delivery_id": 5, "sta'),
    message("d", 2, None, {"location_id": 7}),
    message("e", 2, "Weather", {"location_id": 7, "temperature": 1}),
    message("f", 3, "pricing", {"product_id": 11, "price": 2.5}),
    message("g", 3, "inventory", '[{"product_id": 1, "location_id": 2, "inventory_level": 3}]'),
]
SECOND = [
    message("f", 9, "pricing", {"product_id": 11, "price": 2.5}),
    message("h", 60 * 24 * 40, "returns", {"order no.": 77, "reason": "late"}),
    message("i", 10, "inventory", {"product_id": 1, "location_id": 2, "inventory_level": 3}),
    message("c", -5, "delivery", {"delivery_id": 6, "status": "Completed"}),
]
EXPECTED = {
    ("a", "weather", "handled", 7), ("b", "delivery", "failed", None), ("c", "delivery", "handled", 6), ("d", None, "no_handler", None),
    ("e", "Weather", "no_handler", None), ("f", "pricing", "handled", 11), ("g", "inventory", "failed", None),
    ("h", "returns", "handled", 77), ("i", "inventory", "handled", 1),
}


def test_messages_are_handled_once_across_restarts(spark, workdir):
    folder, out = join_path(workdir, "in"), join_path(workdir, "out")
    registry = handlers.HANDLERS | {"returns": "`order no.` bigint, reason string"}
    add_file(spark, folder, "first", FIRST)
    handlers.stream_custom_handlers(spark, folder, out, registry)
    add_file(spark, folder, "second", SECOND)
    for _ in range(2):  # the last run finds nothing new
        found = handlers.stream_custom_handlers(spark, folder, out, registry).collect()
        assert {tuple(r) for r in found} == EXPECTED and len(found) == len(EXPECTED)
    tables = BatchTables(spark, join_path(out, "tables"))
    assert [tuple(r) for r in handlers.handled(tables, "weather").collect()] == [("a", 7, 3.5)]
    assert [tuple(r) for r in handlers.handled(tables, "pricing").collect()] == [("f", 11, 2.5)]
    assert [tuple(r) for r in handlers.handled(tables, "returns").collect()] == [("h", 77, "late")]
    assert {(r.message_id, r.outcome) for r in handlers.errors(tables).collect()} == {("b", "failed"), ("d", "no_handler"), ("e", "no_handler"), ("g", "failed")}


def test_batch_stopped_before_its_commit_is_repeated_whole(spark, workdir, monkeypatch):
    folder, out = join_path(workdir, "in"), join_path(workdir, "out")
    add_file(spark, folder, "first", FIRST)
    write, written = type(spark.range(1).write).parquet, []

    def stop_in_the_middle(self, path, *args, **kwargs):
        written.append(path)
        if len(written) == 4:
            raise OSError("made-up failure")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", stop_in_the_middle)
    with pytest.raises(Exception):
        handlers.stream_custom_handlers(spark, folder, out)
    monkeypatch.undo()
    assert BatchTables(spark, join_path(out, "tables")).commits().isEmpty()
    found = handlers.stream_custom_handlers(spark, folder, out).collect()
    assert sorted(r.message_id for r in found) == list("abcdefg")
    assert handlers.handled(BatchTables(spark, join_path(out, "tables")), "weather").count() == 1


def test_handlers_from_a_file(spark, sf001, workdir):
    path = join_path(workdir, "handlers.json")
    with open(path, "w") as f:
        json.dump({"weather": "location_id bigint"}, f)
    found = streams.stream_custom_handlers(spark, sf001, join_path(workdir, "out"), path)
    kinds = {(r.msg_type == "weather", r.outcome) for r in found.select("msg_type", "outcome").distinct().collect()}
    assert kinds == {(True, "handled"), (True, "failed"), (False, "no_handler")}


def test_default_handlers_equal_a_plain_reading(spark, sf001, duck, workdir):
    first = {}
    for key, msg_type, received, body in duck.execute("SELECT message_id, msg_type, received_at, body FROM messages ORDER BY received_at DESC").fetchall():
        first[key] = (msg_type, body)
    fields = {"weather": ["location_id", "temperature"], "delivery": ["delivery_id", "status"], "inventory": ["product_id", "location_id", "inventory_level"], "pricing": ["product_id", "price"]}
    expected = set()
    for key, (msg_type, body) in first.items():
        try:
            parsed = json.loads(body)
        except ValueError:
            parsed = {}
        taken = [parsed.get(f) for f in fields.get(msg_type, [])]
        outcome = "no_handler" if msg_type not in fields else "failed" if None in taken else "handled"
        expected.add((key, msg_type, outcome, taken[0] if outcome == "handled" else None))
    found = streams.stream_custom_handlers(spark, sf001, workdir).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_stock_batches_write_only_changed_keys(spark, workdir):
    folder, out = join_path(workdir, "in"), join_path(workdir, "out")

    def level(key, minute, product, amount):
        return message(key, minute, "inventory", {"product_id": product, "location_id": 1, "inventory_level": amount})

    expected = {}
    for batch, rows in enumerate([[("m1", 1, 1, 10), ("m2", 2, 2, 20)], [("m3", 3, 1, 11)], [("m0", 0, 1, 9), ("m4", 4, 3, 30)], [("m5", 5, 2, 21)]]):
        add_file(spark, folder, f"{batch}", [level(*r) for r in rows])
        for key, minute, product, amount in rows:
            expected[product] = max(expected.get(product, (-1, 0)), (minute, amount))
        found = messages.stream_upsert_latest(spark, folder, out, merge_every=3)
        assert {r.product_id: r.inventory_level for r in found.collect()} == {p: a for p, (_, a) in expected.items()}
    written = {(r.table, r.batch_id): r.rows for r in BatchTables(spark, join_path(out, "tables")).commits().collect()}
    assert written == {("stock_changes", 0): 2, ("stock_changes", 1): 1, ("stock_changes", 2): 2, ("stock", 2): 3, ("stock_changes", 3): 1}


def test_copies_are_found_without_opening_older_days(spark, workdir):
    folder, out = join_path(workdir, "in"), join_path(workdir, "out")
    day = 24 * 60
    add_file(spark, folder, "0", [message("old", 0, "x", "{}"), message("p", 3 * day, "x", "{}")])
    messages.stream_dedup(spark, folder, out)
    # A file of the first day that can't be read would stop a batch that opens it.
    tables = BatchTables(spark, join_path(out, "tables"))
    broken = [f for f in tables.read("messages").where(F.col("day") == "2024-05-01").inputFiles() if "day=2024-05-01" in f]
    assert len(broken) == 1
    with open(broken[0].removeprefix("file://"), "wb") as f:
        f.write(b"damaged for this test")
    add_file(spark, folder, "1", [message("p", 3 * day + 5, "x", "{}"), message("q", 3 * day + 6, "x", "{}")])
    messages.run_available_now(messages.message_stream(spark, folder).writeStream.foreachBatch(messages._dedup_batch(tables, "1 DAY")), join_path(out, "checkpoint"))
    assert {r.message_id for r in tables.read("messages", messages.SEEN_SCHEMA).where("day > '2024-05-01'").collect()} == {"p", "q"}
