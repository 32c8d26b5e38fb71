"""Cleaning of small made-up tables: repeats, nulls, NaN and infinities, outliers and ranges."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from larder.operators import cleaning, inventory, search
from larder.plans import storage as jobs
from larder.sources.tables import SCHEMAS, TABLE_NAMES

from conftest import assert_same_rows
from tables import table

NAN, INF = float("nan"), float("inf")
DAY = dt.date(2024, 3, 1)


def test_products_lose_outliers_column_by_column(spark):
    usual = [{"product_id": i, "unit_price": 10.0, "unit_weight": 1.0, "shelf_life_days": 5, "reorder_point": 3, "safety_stock": 2, "lead_time_days": -1} for i in range(20)]
    odd = [usual[0] | {"product_id": 30, "unit_price": 5_000.0}, usual[0] | {"product_id": 31, "unit_price": NAN}, usual[0] | {"product_id": 32, "unit_weight": None}]
    found = {r.product_id: r for r in cleaning.clean_products(table(spark, "products", *usual, *odd, usual[3])).collect()}
    assert set(found) == {*range(20), 31, 32}
    assert found[31].unit_price == 10.0 and found[32].unit_weight == 1.0
    assert all(r.lead_time_days == 1.0 for r in found.values())


def test_locations_are_filled_and_clipped(spark):
    rows = [{"location_id": 1, "latitude": 95.0, "longitude": -200.0, "capacity": -10}, {"location_id": 2, "latitude": None, "longitude": INF, "capacity": None},
            {"location_id": 3, "latitude": 5.0, "longitude": 7.0, "capacity": 30}]
    found = cleaning.clean_locations(table(spark, "locations", *rows, rows[0])).select("location_id", "latitude", "longitude", "capacity").collect()
    assert_same_rows(found, [(1, 90.0, -180.0, 10.0), (2, 50.0, -96.5, 10.0), (3, 5.0, 7.0, 30.0)])


def test_suppliers_and_vehicles_are_stacked(spark):
    suppliers = table(spark, "suppliers", {"supplier_id": 1, "lead_time_days": -4, "minimum_order_quantity": 10}, {"supplier_id": 2, "lead_time_days": None, "minimum_order_quantity": 20, "payment_terms_days": 30})
    vehicles = table(spark, "vehicles", {"vehicle_id": 1, "capacity": 100, "fuel_efficiency": NAN, "maintenance_cost_per_km": 0.5}, {"vehicle_id": 2, "capacity": None, "fuel_efficiency": 8.0, "maintenance_cost_per_km": 1.5})
    assert_same_rows(cleaning.clean_suppliers_vehicles(suppliers, vehicles).collect(), [
        ("supplier", 1, 4.0, 10.0, 30.0), ("supplier", 2, 4.0, 20.0, 30.0), ("vehicle", 1, 100.0, 8.0, 0.5), ("vehicle", 2, 100.0, 8.0, 1.5)])


def test_weather_is_filled_before_it_is_clipped(spark):
    rows = [{"date": DAY, "location_id": i, "temperature": t, "humidity": h, "precipitation": 1.0, "wind_speed": w} for i, (t, h, w) in enumerate([(999.0, -5.0, 3.0), (10.0, 50.0, None), (None, NAN, 300.0), (12.0, 60.0, 5.0)])]
    found = {r.location_id: (r.temperature, r.humidity, r.wind_speed) for r in cleaning.clean_weather(table(spark, "weather", *rows)).collect()}
    assert found == {0: (50.0, 0.0, 3.0), 1: (10.0, 50.0, 5.0), 2: (12.0, 50.0, 200.0), 3: (12.0, 60.0, 5.0)}


def test_promotions_and_facts(spark):
    rows = [{"event_id": 1, "start_date": DAY, "end_date": DAY - dt.timedelta(9)}, {"event_id": 2, "start_date": DAY, "impact_factor": INF}, {"event_id": 3, "start_date": DAY, "end_date": DAY, "impact_factor": 2.0}]
    found = {r.event_id: (r.end_date, r.impact_factor) for r in cleaning.clean_promotions(table(spark, "promotions", *rows, rows[2])).collect()}
    assert found == {1: (DAY + dt.timedelta(1), 1.0), 2: (None, 1.0), 3: (DAY, 2.0)}
    facts = table(spark, "deliveries", {"delivery_id": 1, "distance": -3.0, "duration": NAN}, {"delivery_id": 2, "distance": None, "duration": 2.0}, {"delivery_id": 2, "distance": None, "duration": 2.0})
    assert_same_rows(cleaning.clean_fact(facts, ["distance", "duration"]).select("delivery_id", "distance", "duration").collect(), [(1, 3.0, 0.0), (2, 0.0, 2.0)])


def test_transactions_count_once(spark):
    rows = [{"transaction_id": 1, "quantity": 2}, {"transaction_id": 1, "quantity": 2}, {"transaction_id": 2}]
    assert sorted((r.transaction_id, r.quantity) for r in cleaning.dedup_transactions(table(spark, "transactions", *rows)).collect()) == [(1, 2), (2, None)]


def test_batch_run_engineers_cleaned_rows(spark, workdir):
    # One made-up folder of tables; the dirty stock row and delivery must come out clean in the features.
    at = dt.datetime(2024, 3, 1, 12)
    rows = {
        "inventory": [{"date": DAY, "product_id": 1, "location_id": 1, "inventory_level": -40, "reorder_point": 10, "safety_stock": 5, "outgoing": 4, "created_at": at}],
        "deliveries": [{"delivery_id": 1, "date": DAY, "vehicle_id": 1, "pickup_location_id": 1, "delivery_location_id": 2, "distance": -100.0, "duration": 2.0, "status": "Completed", "created_at": at}],
        "locations": [{"location_id": i, "latitude": 1.0 * i, "longitude": 2.0, "capacity": 10} for i in (1, 2)], "vehicles": [{"vehicle_id": 1, "capacity": 100, "type": "Van"}],
    }
    for name in TABLE_NAMES:
        table(spark, name, *rows.get(name, [])).write.parquet(f"{workdir}/in/{name}.parquet")
    out = {(r.stage, r.output): r for r in jobs.batch_analytics_run(spark, f"{workdir}/in", f"{workdir}/out").collect()}
    assert {n for s, n in out if s == "clean"} == {"products", "suppliers", "vehicles", "locations", "weather", "promotions", "transactions", "inventory", "deliveries"}
    assert spark.read.parquet(out["clean", "inventory"].location).first().inventory_level == 40
    assert spark.read.parquet(out["clean", "deliveries"].location).first().status == "Completed"
    assert spark.read.parquet(out["engineer", "delivery_features"].location).first().speed == 50.0
    findings = spark.read.parquet(out["validate", "findings"].location).where("table_name = 'deliveries' and bad_rows > 0")
    assert findings.count() > 0  # the raw rows are the ones that are judged


def test_raw_load_keeps_broken_json_apart(spark, workdir):
    for name in TABLE_NAMES:
        rows = [{"message_id": "a", "body": "{}"}, {"message_id": "b", "body": '{"x": '}, {"message_id": "c"}] if name == "messages" else []
        table(spark, name, *rows).write.parquet(f"{workdir}/in/{name}.parquet")
    found = {r.table_name: tuple(r[1:]) for r in jobs.load_raw_tables(spark, f"{workdir}/in", f"{workdir}/out").collect()}
    assert found == {name: (3, 2, 1) if name == "messages" else (0, 0, 0) for name in TABLE_NAMES}


def test_changed_rows_by_time(spark, sf001, duck, workdir):
    found = {r.table_name: (r.rows, r.max_change) for r in jobs.incremental_extract(spark, sf001, "2024-12-20 00:00:00", f"{workdir}/inc").collect()}
    columns = {"products": "updated_at", "transactions": "created_at", "inventory": "created_at", "weather": "created_at", "deliveries": "updated_at"}
    assert found == {t: duck.execute(f"SELECT count(*), max({c}) FROM {t} WHERE {c} >= TIMESTAMP '2024-12-20'").fetchone() for t, c in columns.items()}
    for _ in range(2):  # a second run replaces the first
        rows = jobs.copy_differential(spark, sf001, "2024-11-01 00:00:00", f"{workdir}/diff")
        assert rows.count() == duck.execute("SELECT count(*) FROM deliveries WHERE updated_at > TIMESTAMP '2024-11-01'").fetchone()[0]


def test_opening_level_is_that_of_the_first_date(spark):
    rows = [{"date": DAY + dt.timedelta(d), "product_id": p, "location_id": 1, "inventory_level": n} for p, d, n in [(1, 0, None), (1, 1, 9), (2, 0, 4), (2, 0, 6), (2, 0, -1), (2, 1, 8), (3, 0, -2)]]
    assert [(r.product_id, r.open_date, r.opening) for r in inventory.opening_levels(table(spark, "inventory", *rows)).collect()] == [(2, DAY, 6)]


def test_routes_are_sorted_by_date(spark):
    routes = table(spark, "routes", *[{"route_id": i, "depot_location_id": 1, "route_date": DAY + dt.timedelta(d), "status": "completed"} for i, d in ((1, 2), (2, 1), (3, 3))])
    places = spark.createDataFrame([], SCHEMAS["locations"])
    found = search.search_routes(routes, places, query="", sort_by="date", order="asc").orderBy(F.col("position"))
    assert [r.route_id for r in found.collect()] == [2, 1, 3]
