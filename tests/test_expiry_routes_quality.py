"""Expiry formulas, route operators and validation rules against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from larder.operators import expiry, routes
from larder.sources.tables import SCHEMAS

from conftest import assert_same_rows

T0 = dt.datetime(2024, 1, 1, 8, 0)
D0 = dt.date(2024, 1, 1)


def test_quality_and_days_until_worked_values(spark):
    df = spark.createDataFrame([(5.0, 0.1, 4.0, 60.0, 0.7), (2.0, 0.05, 4.0, 60.0, 0.7),
                                (9.0, 0.1, 4.0, 60.0, 0.7), (3.0, 0.0, 4.0, 60.0, 0.7)],
                               "age double, k double, t double, h double, m double")
    q = expiry.quality_score(F.col("age"), F.col("k"), F.col("t"), F.col("h"))
    rows = df.select(q.alias("q"), expiry.days_until(q, F.col("m"), F.col("k")).alias("d")).collect()
    assert rows[0]["q"] == pytest.approx(math.exp(-0.5), abs=1e-6)
    assert rows[1]["q"] == pytest.approx(0.904837, abs=1e-6) and rows[1]["d"] == 6
    assert rows[2]["q"] == pytest.approx(0.406570, abs=1e-6) and rows[2]["d"] == 0
    assert rows[3]["d"] is None


def test_days_until_equals_day_by_day_loop(spark):
    rnd = random.Random(11)
    cases = [(rnd.uniform(0.3, 1.0), rnd.uniform(0.01, 0.4), rnd.uniform(0.2, 0.9)) for _ in range(300)]
    df = spark.createDataFrame(cases, "q double, k double, m double")
    got = [r[0] for r in df.select(expiry.days_until(F.col("q"), F.col("m"), F.col("k"))).collect()]
    for (q, k, m), g in zip(cases, got):
        if q <= m:
            assert g == 0
            continue
        n = 1
        while q * math.exp(-k * n) > m:
            n += 1
        assert g == n


def test_first_partner_follows_list_order(spark):
    df = spark.createDataFrame([("Food",), ("Beauty",), ("Books",), ("Unknown",)], "c string")
    got = [r[0] for r in df.select(expiry.first_partner(F.col("c"))).collect()]
    assert got == ["Food Bank North", "Shelter Kitchen", "Reuse Hub", "Reuse Hub"]


def _deliveries(spark, rows):
    """Deliveries from (id, pickup, destination, day offset, demand, status)."""
    data = [(i, None, D0 + dt.timedelta(days=d), 1, p, q, u, 3.0, 1.0, s, T0, T0, T0, T0)
            for i, p, q, d, u, s in rows]
    return spark.createDataFrame(data, SCHEMAS["deliveries"])


def _locations(spark, pts, city="C"):
    data = [(i, f"L{i}", "Store", city, lat, lon, "a", 10, ("08:00", "20:00"), "UTC", T0)
            for i, (lat, lon) in pts.items()]
    return spark.createDataFrame(data, SCHEMAS["locations"])


def _next_fit(order, units, capacity=1000):
    """Next-fit loads in the given order; no demand, a negative or an oversized one travels alone."""
    load, cur, n, out = 0, 0, 0, {}
    for i in order:
        u = units[i]
        x = capacity + 1 if u is None or u < 0 or u > capacity else u
        if n > 0 and cur + x <= capacity:
            cur, n = cur + x, n + 1
        else:
            load, cur, n = load + 1, x, 1
        out[i] = (load, n)
    return out


def assign_capacity_sweep_folded(deliveries: DataFrame, locations: DataFrame,
                                 capacity: int = routes.VEHICLE_CAPACITY) -> DataFrame:
    """Next-fit loads by one ``aggregate`` fold over each depot-day's sorted stops.

    The plain sequential statement of the sweep: it holds a whole depot-day
    in one array, so it serves as the reference for ``assign_capacity_sweep``
    on small inputs.
    """
    stops = routes._stops(deliveries, locations)
    groups = (stops.groupBy("pickup_location_id", "date")
              .agg(F.array_sort(F.collect_list(F.struct(
                  "angle", "delivery_id", F.col("demand_units").cast("long").alias("units"))))
                  .alias("s")))
    fold = F.expr(f"""
      aggregate(s,
        named_struct('load', 0, 'units', 0L, 'seq', 0, 'out',
          CAST(array() AS array<struct<delivery_id:bigint,load_no:int,seq:int>>)),
        (acc, x) -> IF(acc.seq > 0 AND acc.units + x.units <= {int(capacity)},
          named_struct('load', acc.load, 'units', acc.units + x.units, 'seq', acc.seq + 1,
            'out', array_append(acc.out, named_struct('delivery_id', x.delivery_id,
              'load_no', acc.load, 'seq', acc.seq + 1))),
          named_struct('load', acc.load + 1, 'units', x.units, 'seq', 1,
            'out', array_append(acc.out, named_struct('delivery_id', x.delivery_id,
              'load_no', acc.load + 1, 'seq', 1)))),
        acc -> acc.out)""")
    assigned = (groups.select("pickup_location_id", "date", F.explode(fold).alias("r"))
                .select("r.delivery_id", "pickup_location_id", "date", "r.load_no", "r.seq"))
    units = stops.select("delivery_id", F.col("demand_units").cast("long").alias("u"))
    x = assigned.join(units, "delivery_id")
    load_units = (x.groupBy("pickup_location_id", "date", "load_no")
                  .agg(F.sum("u").alias("load_units")))
    return (x.join(load_units, ["pickup_location_id", "date", "load_no"])
            .select("delivery_id", "pickup_location_id", "date", "load_no", "seq", "load_units"))


def test_capacity_sweep_splits_a_hot_depot_day_exactly(spark):
    # Made-up stops: one depot-day holds 3000 of them (zero, missing and
    # oversized demands included), a second depot-day a few; the sweep runs
    # over 16 range partitions with tiny Arrow batches, so segments span
    # partitions and batches.
    rnd = random.Random(11)
    pts = {0: (40.0, -74.0), 1: (41.0, -73.0)}
    pts.update({i: (40.0 + rnd.uniform(-0.5, 0.5), -74.0 + rnd.uniform(-0.5, 0.5))
                for i in range(2, 60)})
    rows = []
    for i in range(3000):
        u = rnd.choice([0, 5, 90, 250, 399, 700, 1000, 1001, None])
        rows.append((10_000 + i, 0, rnd.randrange(2, 60), 0, u, "Completed"))
    rows += [(20_000 + i, 1, rnd.randrange(2, 60), 1, 300, "Completed") for i in range(7)]
    rows += rows[:5]  # redelivered copies
    dl, loc = _deliveries(spark, rows), _locations(spark, pts)
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                         "spark.sql.execution.arrow.maxRecordsPerBatch")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = routes.assign_capacity_sweep(dl, loc).collect()
        folded = assign_capacity_sweep_folded(dl, loc).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in folded])
    units = {r[0]: r[4] for r in rows}
    dest = {r[0]: r[2] for r in rows}
    for depot in (0, 1):
        ids = sorted({r[0] for r in rows if r[1] == depot})
        angle = {i: math.atan2(pts[dest[i]][0] - pts[depot][0], pts[dest[i]][1] - pts[depot][1])
                 for i in ids}
        expect = _next_fit(sorted(ids, key=lambda i: (angle[i], i)), units)
        assert {r["delivery_id"]: (r["load_no"], r["seq"]) for r in got
                if r["pickup_location_id"] == depot} == expect
    assert len(got) == 3007
