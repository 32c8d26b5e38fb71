"""Reports, search, ordering and preparation on small tables with known results."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.errors import AnalysisException

from larder.operators import (expiry, features, forecast, inventory, kpis, preparation,
                              reports, routes, rules, search)
from conftest import assert_same_rows
from tables import sales, stock, table

D = dt.date


def test_weather_report_counts_faults_as_readings_only(spark):
    sunny = {"date": D(2024, 12, 31), "location_id": 1, "temperature": 10.0, "condition": " sunny "}
    got = reports.weather_report(table(
        spark, "weather", sunny, sunny, {"date": D(2024, 12, 31), "location_id": 2, "temperature": 999.0, "condition": "SUNNY"},
        {"date": D(2024, 12, 1), "location_id": 1, "temperature": 4.0}))
    assert_same_rows(got.collect(), [
        ("recent", "Sunny", 2, 10.0, 10.0, 10.0), ("recent", None, 2, 10.0, 10.0, 10.0), ("all", "Sunny", 2, 10.0, 10.0, 10.0),
        ("all", "Unknown", 1, 4.0, 4.0, 4.0), ("all", None, 3, 7.0, 4.0, 10.0)])


def test_forecast_uses_weekday_then_month_then_overall_mean(spark):
    tx = sales(spark, *[(1, loc, day, q) for loc in (1, 2) for day, q in ((D(2024, 1, 1), 2), (D(2024, 1, 2), 9), (D(2024, 1, 8), 4))])
    one = tx.where("location_id = 1")
    spread = 1.96 * (4 * 1 + 21 * math.sqrt(26 / 3)) / 30
    # Four Mondays of 3, five Tuesdays of 9 and 21 other days of 5.
    assert_same_rows(forecast.forecast_report(forecast.daily_forecasts(one)).collect(), [(1, 5.4, 3.0, 9.0, 5.4 - spread, 5.4 + spread)])
    alerts = forecast.stock_to_forecast_alert(stock(spark, (1, 1, D(2024, 1, 8), 32, 5), (1, 2, D(2024, 1, 8), 33, 5), (2, 1, D(2024, 1, 8), 0, 5)), tx)
    assert_same_rows(alerts.collect(), [(1, 1, 32, 162.0, 32 / 162, "warning")])


def test_forecasts_of_all_products_contain_those_of_the_largest(spark, sf001):
    from larder.sources.tables import Tables
    tx = Tables(spark, sf001).transactions
    every = {(r[0], r[1]): r[2:] for r in forecast.daily_forecasts(tx).collect()}
    for r in forecast.seasonal_baseline_forecast(tx, top=5).collect():
        assert every[r[0], r[1]] == pytest.approx(tuple(r[2:]))


def test_leaderboards_break_ties_by_id_and_skip_unknown(spark):
    day = D(2024, 1, 1)
    tx = sales(spark, (3, 1, day, 5), (1, 1, day, 5), (2, 1, day, 9), (None, 1, day, 99))
    lanes = table(spark, "deliveries", *[{"delivery_id": i, "vehicle_id": v, "pickup_location_id": 1, "delivery_location_id": to, "duration": h}
                                         for i, (v, to, h) in enumerate([(7, 4, 2.0), (7, 3, 2.0), (8, 5, None)])])
    ranked = (reports.Ranking("sold", "products", "quantity_sum", 2), reports.Ranking("slow", "lanes", "mean_duration", 5),
              reports.Ranking("quick", "vehicles", "mean_duration", 5, smallest_first=True))
    got = reports.top_performers(tx, stock(spark, (1, 1, day, 5, 5)), lanes, table(spark, "vehicles", {"vehicle_id": 7}), ranked)
    assert_same_rows(got.collect(), [("sold", 1, 2, None, 9.0), ("sold", 2, 1, None, 5.0), ("slow", 1, 1, 3, 2.0), ("slow", 2, 1, 4, 2.0),
                                     ("quick", 1, 7, None, 2.0)])


def test_scorecard_of_one_product_and_store(spark):
    tx = sales(spark, (1, 1, D(2024, 7, 1), 10), (1, 1, D(2024, 7, 2), 20), (1, 1, D(2024, 1, 5), 30), (1, 1, D(2023, 1, 5), 999), (2, 1, D(2024, 7, 1), 4))
    goods = table(spark, "products", {"product_id": 1, "lead_time_days": 4, "category": "Food", "decay_rate": 0.1, "min_quality_threshold": 0.99,
                                      "donation_threshold": 1.0}, {"product_id": 2, "lead_time_days": -1})
    got = {r["product_id"]: r for r in reports.product_store_scorecard(tx, stock(spark, (1, 1, D(2024, 7, 2), 20, 5)), goods, table(spark, "weather")).collect()}
    one, two = got[1], got[2]
    assert (one["total"], one["mean_daily"], one["std_daily"]) == (60, 20.0, 10.0)
    assert (one["summer"], one["winter"]) == (0.75, 1.5)
    assert one["safety_stock"] == pytest.approx(1.6448536 * 20) and one["reorder_point"] == pytest.approx(80 + 1.6448536 * 20)
    assert one["stockout_probability"] == pytest.approx(0.5, abs=1e-6) and one["turnover"] == 365.0
    assert (one["expiring"], one["donatable"]) == (20, 20)
    assert two["safety_stock"] is two["stock"] is two["turnover"] is two["winter"] is None and two["expiring"] == 0


def test_load_plan_summary(spark):
    plan = spark.createDataFrame([(1, 5, D(2024, 1, 1), 1, 1, 500), (2, 5, D(2024, 1, 1), 1, 2, 500), (3, 5, D(2024, 1, 1), 2, 1, 1500)],
                                 "delivery_id long, pickup_location_id long, date date, load_no int, seq int, load_units long")
    assert_same_rows(routes.load_plan_summary(plan).collect(), [(5, D(2024, 1, 1), 2, 3, 2000, 1.0, 0.5, 1.5)])


def test_item_search_takes_text_literally(spark):
    day = D(2024, 1, 1)
    items = stock(spark, *[(p, 1, day, p - 1, 1) for p in (1, 2, 3, 4)])
    goods = table(spark, "products", {"product_id": 1, "name": "b 100% Rye", "category": " food"}, {"product_id": 2, "name": "a 100 Rye", "category": "FOOD "},
                  {"product_id": 3, "sku": "FOOD-3"}, {"product_id": 4, "name": "Crème", "category": "Beauty"})
    find = lambda **how: [(r["position"], r["product_id"]) for r in search.search_items(items, goods, **how).orderBy("position").collect()]
    assert find() == [(1, 2), (2, 1), (3, 3)]
    assert find(query="0% R") == [(1, 1)]
    assert find(query="creme") == [] and find(query="CRÈME") == [(1, 4)]
    assert find(query="", category=" Food", status="low stock") == [(1, 2)]
    assert find(query="", sort_by="inventory_level", order="desc") == [(1, 4), (2, 3), (3, 2), (4, 1)]


def test_route_search(spark):
    places = table(spark, "locations", {"location_id": 1, "name": "North Distribution"}, {"location_id": 1, "name": "DISTRIBUTION 1"}, {"location_id": 2, "city": "Ulm"})
    trips = table(spark, "routes", *[{"route_id": i, "depot_location_id": depot, "route_date": D(2024, 1, day), "status": status}
                                     for i, depot, day, status in [(1, 1, 5, " Completed"), (2, 1, 9, "completed"), (3, 1, 9, "COMPLETED"), (4, 2, 9, "completed"),
                                                                   (5, None, 9, "completed"), (6, 1, 9, "planned")]])
    find = lambda **how: [tuple(r)[:2] for r in search.search_routes(trips, places, **how).orderBy("position").collect()]
    assert find() == [(1, 2), (2, 3), (3, 1)]
    assert find(query="", start="2024-01-06") == [(1, 2), (2, 3), (3, 4), (4, 5)]


def test_user_rules_are_checked_before_reading(spark):
    tables = {"inventory": stock(spark, (1, 1, D(2024, 1, 1), 5, 3), (1, 1, D(2024, 1, 1), 2, 3), (1, 1, D(2024, 1, 1), None, 3))}
    rule = ("enough", "ERROR", "inventory", "inventory_level >= reorder_point")
    assert [tuple(r) for r in rules.custom_rules(tables, [rule]).collect()] == [("enough", "ERROR", "inventory", 3, 1, 1, 1)]
    for bad in ([rule, rule], [("x", "ERROR", "nowhere", "true")], [("x", "ERROR", "inventory", "inventory_level + 1")]):
        with pytest.raises(ValueError):
            rules.custom_rules(tables, bad)
    with pytest.raises(AnalysisException):
        rules.custom_rules(tables, [("x", "ERROR", "inventory", "no_such_column > 1")])


def ordering_tables(spark):
    """Ten units a day of two products, two days' lead time and little stock."""
    days = [D(2024, 1, d) for d in (1, 2, 3)]
    tx = sales(spark, *[(p, 1, d, 10) for p in (1, 2) for d in days])
    goods = table(spark, "products", *[{"product_id": p, "supplier_id": s, "unit_price": -2.0, "lead_time_days": 2, "order_cost": 1.0, "holding_cost": 1.0}
                                       for p, s in ((1, 7), (2, 8))])
    return tx, stock(spark, (1, 1, days[2], 5, 3), (2, 1, days[2], 5, 3)), goods


def test_preparation_imputes_scales_and_encodes(spark):
    days = [D(2024, 1, d) for d in (1, 2, 3)]
    air = table(spark, "weather", {"date": days[0], "location_id": 1, "temperature": 4.0}, {"date": days[1], "location_id": 1, "temperature": float("inf")},
                {"date": days[2], "location_id": 1, "temperature": 8.0})
    goods = table(spark, "products", {"product_id": 1, "category": " food"}, {"product_id": 2})
    rows = preparation.modelling_rows(sales(spark, (1, 1, days[0], 2), (2, 1, days[1], 4), (1, 1, days[2], 6)),
                                      stock(spark, (1, 1, days[0], 10, 1), (2, 1, days[1], None, 1), (1, 1, days[2], 30, 1), (1, 1, D(2024, 1, 9), 1, 1)), goods, air).persist()
    out, fitted = preparation.transform_chain(rows)
    got = out.orderBy("date").collect()
    side = math.sqrt(1.5)
    for c in ("sales", "inventory", "temperature"):
        assert [r[c] for r in got] == pytest.approx([-side, 0.0, side])
    assert [r["dummies"] for r in got] == [[0], [1], [0]] and [r["weekday"] for r in got] == [0, 1, 2]
    assert got[1]["sales_to_inventory"] == pytest.approx(0.2) and got[0]["source"] == "daily"
    assert [r["level"] for r in fitted.where("kind = 'encoding'").orderBy("value").collect()] == ["Food", "Unknown"]
    for how, middle in (("median", 20.0), ("most_frequent", 10.0), ("constant", 0.0)):
        plain = preparation.transform_chain(rows, "none", how, "label", {})[0].orderBy("date").collect()
        assert (plain[1]["inventory"], plain[1]["code"]) == (middle, 1)
    assert [r["sales"] for r in preparation.transform_chain(rows, "minmax", encoding="none")[0].orderBy("date").collect()] == [0.0, 0.5, 1.0]
    assert preparation.transform_chain(rows.limit(0))[0].collect() == []


def test_scaled_and_encoded_weather(spark):
    feats, fitted = features.scale_encode_features(table(spark, "weather", *[
        {"date": D(2024, 1, d), "location_id": 1, "temperature": t, "condition": c} for d, t, c in ((1, 2.0, "RAINY "), (2, 6.0, "sunny"), (3, None, None))]))
    got = [tuple(r)[2:] for r in feats.orderBy("date").collect()]
    assert got == [(-1.0, 0.0, "Rainy", 0, [1, 0, 0], [0, 0]), (1.0, 1.0, "Sunny", 1, [0, 1, 0], [1, 0]), (None, None, "Unknown", 2, [0, 0, 1], [0, 1])]
    assert fitted.where("kind = 'encoder'").count() == 3


def test_stock_reports(spark):
    goods = table(spark, "products", {"product_id": 1, "category": "food ", "unit_price": 3.0}, {"product_id": 2, "unit_price": 1.0})
    items = stock(spark, (1, 1, D(2024, 1, 1), 99, 5), (1, 1, D(2024, 1, 2), 4, 5), (2, 1, D(2024, 1, 2), -3, 5))
    assert_same_rows(inventory.inventory_report_rollup(items, goods).collect(), [
        ("Food", 1, 1, 1, 4, 12.0, 1), ("Unknown", 2, 1, 1, 0, 0.0, 1), ("Food", None, None, 1, 4, 12.0, 1), ("Unknown", None, None, 1, 0, 0.0, 1),
        (None, None, None, 2, 4, 12.0, 2)])
    page = inventory.inventory_listing_page(items, goods, page=1, limit=1).collect()
    assert [tuple(r) for r in page] == [(1, 1, 4, "Low Stock", 12.0, 2, False, True)]
    used = table(spark, "inventory", *[{"product_id": 1, "location_id": 1, "date": D(2024, 1, d), "inventory_level": 20, "outgoing": n} for d, n in ((1, 2), (2, 6))])
    assert_same_rows(inventory.inventory_turnover(used).collect(), [(1, 4.0, 20, 73.0, 5.0)])


def test_business_metrics(spark):
    tx = sales(spark, (1, 1, D(2024, 12, 30), 10), (1, 1, D(2024, 11, 20), 5))
    items, goods = stock(spark, (1, 1, D(2024, 11, 1), 5, 1), (1, 1, D(2024, 12, 30), 10, 1)), table(spark, "products", {"product_id": 1, "unit_price": 3.0})
    trips = table(spark, "deliveries", {"delivery_id": 1, "status": " COMPLETED", "date": D(2024, 12, 30)}, {"delivery_id": 2, "status": "in transit", "date": D(2024, 12, 30)})
    m = kpis.analytics_metrics(tx, trips, items, goods).first()
    assert tuple(m) == (30.0, 2, 15.0, 50.0, 30.0, 2.0)
    k = kpis.dashboard_kpis(tx, items, goods, trips).first()
    assert (k["sales_30d"], k["sales_trend"], k["stock_value"], k["stock_value_trend"], k["active_deliveries"]) == (20.0, 100.0, 30.0, 100.0, 1)


def test_perishable_stock(spark):
    day = D(2024, 1, 3)
    goods = table(spark, "products", {"product_id": 1, "category": "Food", "decay_rate": math.log(2), "min_quality_threshold": 0.2, "donation_threshold": 0.5,
                                      "shelf_life_days": 4, "unit_price": 10.0})
    lots, air = stock(spark, (1, 1, D(2024, 1, 2), 8, 1), (1, 1, day, 8, 1)), table(spark, "weather")
    # Quality halves every day: 0.5 after one day, under 0.2 after two more.
    assert_same_rows(expiry.predict_expiry(lots, goods, air).collect(), [(1, 1, 0.5, 2, D(2024, 1, 5), "Food Bank North")])
    acts = {r["scope"]: r for r in expiry.waste_actions(lots, goods, air).collect()}
    assert (acts["lot"]["action"], acts["lot"]["priority"]) == ("discount_30", "medium") and (acts["all"]["lots"], acts["all"]["donatable"]) == (1, 1)
    assert_same_rows(expiry.freshness_donation_value(lots, goods, air).collect(), [(1, 1, 0.85, 10 * 8 * 0.925 * 0.9)])
    sold = sales(spark, (1, 1, day, 3))
    assert_same_rows(expiry.markdown_decision(lots, goods, air, sold).collect(), [(1, 1, "markdown_excess", 6.0, 2.0)])
