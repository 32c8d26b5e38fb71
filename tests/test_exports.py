"""Exports read back equal to their source; audit lines are kept whether readable or not."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from larder.plans import storage as jobs
from larder.session import join_path
from larder.sources import audit, exports
from larder.sources.storage import same_multiset
from larder.sources.tables import SCHEMAS, TABLE_NAMES, Tables

from tables import table

# Made-up texts that formats tend to lose.
HARD = ["", " ", " padded ", 'say "x"', "a,b;c\td", "two\nlines", "two\r\nlines", "end\r", "\\", "\\n", 'back\\"', "é 日本 🎉", "<b>&amp;</b>", "null", "#no", "'", "]]>", "\n", '"', '""', ",", "-"]


def hard_suppliers(spark):
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    return table(spark, "suppliers", *[{"supplier_id": i, "name": t, "email": t if i % 2 else None, "created_at": at} for i, t in enumerate(HARD)], {"supplier_id": 1}, {"supplier_id": 1}, {})


@pytest.mark.parametrize("kind", list(exports.FORMATS))
def test_hard_texts_come_back(spark, workdir, kind):
    rows = hard_suppliers(spark)
    written = exports.write_exports({"suppliers": rows}, [exports.Export("suppliers", kind.upper(), workdir)])
    assert same_multiset(exports.read_export(spark, written[0], SCHEMAS["suppliers"]), rows)


def test_all_tables_in_all_formats_equal_their_source(spark, sf001, workdir):
    found = {(r.table_name, r.format): (r.rows, r.nulls, r.characters) for r in jobs.export_formats(spark, sf001, workdir).collect()}
    source = {t: tuple(exports.measure_rows(Tables(spark, sf001).get(t), SCHEMAS[t]).first()) for t in TABLE_NAMES}
    assert found == {(t, f): m for t, m in source.items() for f in exports.FORMATS}


@pytest.mark.parametrize("kind", list(exports.FORMATS))
def test_exports_are_compressed_unless_told_otherwise(spark, workdir, kind):
    rows = table(spark, "suppliers", *[{"supplier_id": i, "name": "the same name " * 5} for i in range(2000)])
    packed, plain = exports.write_exports({"suppliers": rows.coalesce(1)}, [
        exports.Export("suppliers", kind, join_path(workdir, "packed"), {"maxRecordsPerFile": "1500"}), exports.Export("suppliers", kind, join_path(workdir, "plain"), {"compression": "none"})])
    sizes = [[r.length for r in spark.read.format("binaryFile").load(e.destination).select("length").collect()] for e in (packed, plain)]
    assert [len(s) for s in sizes] == [2, 1] and 5 * sum(sizes[0]) < sum(sizes[1])
    assert all(same_multiset(exports.read_export(spark, e, SCHEMAS["suppliers"]), rows) for e in (packed, plain))


def test_a_later_export_replaces_the_first(spark, workdir):
    export = exports.Export("suppliers", "csv", workdir, {"sep": ";"})
    exports.write_exports({"suppliers": hard_suppliers(spark)}, [export])
    exports.write_exports({"suppliers": hard_suppliers(spark).where("supplier_id = 3")}, [export])
    newest = exports.newest_export(spark, export)
    assert exports.read_export(spark, newest, SCHEMAS["suppliers"]).select("name").collect() == [(HARD[3],)]
    assert spark.read.text(newest.destination).first()[0].startswith("supplier_id;name;")


def test_nothing_is_written_when_a_format_is_unknown(spark, workdir):
    wanted = [exports.Export("suppliers", "csv", join_path(workdir, "a")), exports.Export("suppliers", "xlsx", join_path(workdir, "b"))]
    with pytest.raises(ValueError, match="xlsx"):
        exports.write_exports({"suppliers": hard_suppliers(spark)}, wanted)
    with pytest.raises(Exception):
        exports.newest_export(spark, wanted[0])


def test_audit_lines(spark, workdir):
    # Made-up log lines, some of them broken.
    lines = [
        '{"log_id": 1, "timestamp": "2024-03-01T10:00:00.000001", "action": "failed_login", "user": "ann"}',
        '{"log_id": 2, "timestamp": "2024-03-01T10:00:01", "action": "delete_record", "details": {"resource": "inventory", "n": [1, {"a": null}]}}',
        '{"log_id": 3, "action": "delete_record", "details": {"resource": "routes"}}',
        '{"log_id": 4', "", "  not json ", "[1, 2]", '"text"', "null", '{"log_id": "x", "action": "export_data"}', "{}",
    ]
    with open(join_path(workdir, "log.jsonl"), "w") as f:
        f.write("\n".join(lines))
    rows = audit.import_audit_log(spark, join_path(workdir, "log.jsonl"), workdir).collect()
    assert len(rows) == len(lines)
    assert sorted(r.corrupt_line for r in rows if r.corrupt_line is not None) == sorted(["", '{"log_id": 4', "  not json ", "[1, 2]", '"text"', "null"])
    assert all(r.patterns is None and r.log_id is None for r in rows if r.corrupt_line is not None)
    events = {r.log_id: r for r in rows if r.corrupt_line is None and r.log_id}
    assert (events[1].ts, events[1].user_name, events[1].patterns) == (dt.datetime(2024, 3, 1, 10, 0, 0, 1), "ann", ["p1"])
    assert json.loads(events[2].details) == {"resource": "inventory", "n": [1, {"a": None}]} and events[2].patterns == ["p2"]
    assert events[3].patterns == [] and events[3].ts is None
    assert sorted(r.patterns for r in rows if r.corrupt_line is None and r.log_id is None) == [[], ["p3"]]
