"""Formatting helpers and the delivery-window check against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from larder.functions import formatting as fmt
from larder.operators import routes
from larder.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 1, 0, 0)


def test_formatting(spark):
    df = spark.createDataFrame(
        [(1234.567, 12.345, 93784.0, 850.4, 12345.0, 13.5), (-5.0, 0.0, 0.0, 0.0, None, 0.25)],
        "money double, pct double, secs double, m double, m2 double, h double")
    got = df.select(fmt.format_currency("money").alias("c"), fmt.format_currency("money", "EUR").alias("e"),
                    fmt.format_percentage("pct").alias("p"), fmt.format_duration("secs").alias("d"),
                    fmt.format_distance("m").alias("m"), fmt.format_distance("m2").alias("m2"),
                    fmt.hour_clock("h").alias("h")).collect()
    assert tuple(got[0]) == ("$1,234.57", "€1,234.57", "12.3%", "1d 2h 3m 4s", "850m", "12.3km", "13:30")
    assert tuple(got[1]) == ("$-5.00", "€-5.00", "0.0%", "0s", "0m", "0m", "00:15")


def test_checks_and_json(spark):
    # Made-up addresses and payloads for the test.
    df = spark.createDataFrame([("a.b@shop.com", "2024-02-30", '{"cpi": 2.5}'),
                                ("bad@x", "2024-02-28", '{"cpi": '),
                                ("ok-1@mail.co.uk", "28/02/2024", None)], "e string, d string, j string")
    got = df.select(fmt.is_valid_email("e").alias("e"), fmt.is_valid_date("d").alias("d"),
                    fmt.is_valid_json("j").alias("j"), fmt.json_field("j", "cpi", "double").alias("c"),
                    fmt.row_hash("e", "d").alias("h")).collect()
    assert [r["e"] for r in got] == [True, False, True]
    assert [r["d"] for r in got] == [False, True, False]
    assert [r["j"] for r in got] == [True, False, False]
    assert [r["c"] for r in got] == [2.5, None, None]
    assert len({r["h"] for r in got}) == 3 and all(len(r["h"]) == 64 for r in got)


def test_window_check_follows_the_tour(spark):
    locs = [(0, 40.0, -74.0), (1, 40.0, -73.5), (2, 40.0, -73.0)]
    loc = spark.createDataFrame(
        [(i, f"L{i}", "Store", "C", la, lo, "a", 1, ("08:00", "20:00"), "UTC", T0) for i, la, lo in locs],
        SCHEMAS["locations"])
    dl = spark.createDataFrame(
        [(10, None, T0.date(), 1, 0, 1, 5, 1.0, 1.0, "Pending", T0.replace(hour=0), T0.replace(hour=3), T0, T0),
         (11, None, T0.date(), 1, 0, 2, 5, 1.0, 1.0, "Pending", T0.replace(hour=2), T0.replace(hour=2), T0, T0)],
        SCHEMAS["deliveries"])
    got = {r["delivery_id"]: r for r in routes.delivery_window_check(dl, loc).collect()}
    seq = {r["delivery_id"]: r for r in routes.sequence_routes_greedy(dl, loc).collect()}
    assert seq[10]["seq"] == 1 and seq[11]["seq"] == 2
    assert got[10]["arrival_hour"] == pytest.approx(seq[10]["leg_km"] / 50.0)
    assert got[11]["arrival_hour"] == pytest.approx((seq[10]["leg_km"] + seq[11]["leg_km"]) / 50.0)
    assert got[10]["on_time"] and not got[11]["on_time"]
    assert got[10]["fits_day"]


def test_command_line_lists_every_job():
    from larder.__main__ import describe, jobs
    found = jobs()
    assert "sales.daily_sales_moving_averages" in found and "streams.stream_dedup" in found
    assert all(describe(n, f) for n, f in found.items())


def test_jdbc_modes_and_relations():
    from larder.sources import jdbc

    assert [jdbc.save_mode(m) for m in ("append", "replace", "fail")] == \
        ["append", "overwrite", "errorifexists"]
    with pytest.raises(ValueError):
        jdbc.save_mode("upsert")
    assert jdbc.as_relation("sales") == "sales"
    assert jdbc.as_relation(" SELECT a FROM t WHERE b > 1") == "(SELECT a FROM t WHERE b > 1) src"
    assert jdbc.as_relation("with x as (select 1) select * from x").startswith("(with x")
