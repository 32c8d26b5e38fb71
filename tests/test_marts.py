"""Sales, stock, delivery and log marts on small made-up tables with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from larder.operators import correlate, features, forecast, inventory, logs, routes, sales

from conftest import assert_same_rows
from tables import table

DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 12)


def days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


def lines(spark, *rows):
    """Transactions from (product, location, day, quantity, price, type)."""
    return table(spark, "transactions", *[{"transaction_id": i, "product_id": p, "location_id": loc, "ts": AT + days(d), "quantity": q, "price": price, "transaction_type": kind}
                                          for i, (p, loc, d, q, price, kind) in enumerate(rows)])


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [(1, " food", 5.0, 0, 2.0, 10), (1, "Toys", 5.0, 1, 2.0, 90), (2, "TOYS ", 1.0, 0, None, 30), (3, None, 1.0, 0, 1.0, None), (4, "toys", 1.0, 0, 4.0, 5)]
    return table(spark, "products", *[{"product_id": p, "category": c, "unit_price": price, "updated_at": AT + days(d), "unit_weight": w, "shelf_life_days": s} for p, c, price, d, w, s in rows])


def test_category_marts(spark, catalogue):
    sold = lines(spark, (1, 7, 0, 5, 2.0, "sale"), (2, 7, 0, 5, 1.0, " SALE"), (4, 8, 1, 9, 1.0, "sale"), (3, None, 1, 1, 6.0, "sale"), (1, 7, 1, 50, 2.0, "waste"), (9, 8, 1, 4, None, "sale"))
    assert_same_rows(sales.top_products_per_category(sold, catalogue).where("category = 'Toys'").collect(), [("Toys", 1, 4, 9), ("Toys", 2, 1, 5), ("Toys", 3, 2, 5)])
    assert_same_rows(sales.category_share_store_sales(sold, catalogue).collect(), [
        ("category", "Toys", 24.0, 3, 0.8), ("category", "Unknown", 6.0, 1, 0.2), ("store", "7", 15.0, 2, 0.625), ("store", "8", 9.0, 1, 0.375)])
    assert_same_rows(sales.approx_quantiles_distinct(sold, catalogue).collect(), [("Toys", 3, 1.0, 1.0, 2.0, 3), ("Unknown", 1, 6.0, 6.0, 6.0, 1)])


def test_waste_report(spark, catalogue):
    rows = lines(spark, (1, 7, 0, 6, 2.0, "sale"), (1, 7, 0, 2, 3.0, "Waste "), (2, 7, 0, 2, None, "waste"), (3, 7, 31, 1, 1.0, "waste"), (1, 7, 31, 9, 1.0, "sale"), (1, 7, 31, 1, 1.0, "waste"),
                 (1, 7, 100, -1, 1.0, "sale"), (1, 7, 0, 70, 1.0, "restock"), (1, 7, 0, None, 1.0, "waste"))
    march, april, june = dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 6, 1)
    assert_same_rows(sales.waste_report(rows, catalogue).collect(), [
        (march, "Toys", 4, 6, 6.0, 0.4, None), (march, None, 4, 6, 6.0, 0.4, None), (april, "Toys", 1, 9, 1.0, 0.1, -0.3), (april, "Unknown", 1, 0, 1.0, 1.0, None),
        (april, None, 2, 9, 2.0, 2 / 11, 2 / 11 - 0.4), (june, "Toys", 0, -1, 0.0, None, None), (june, None, 0, -1, 0.0, None, None)])


def test_demand_effects_rest_on_the_last_reading(spark):
    sold = lines(spark, (1, 7, 0, 30, 1.0, "sale"), (1, 8, 0, 5, 1.0, "sale"), (1, 9, 0, 5, 1.0, "sale"))
    events = table(spark, "promotions", {"event_id": 1, "location_id": 7, "start_date": DAY, "end_date": DAY, "impact_factor": 1.5})
    readings = [(7, "Sunny", 0), (7, " RAINY", 1), (8, "sunny ", 0), (8, "sunny ", 0), (9, None, 2)]
    weather = table(spark, "weather", *[{"date": DAY, "location_id": loc, "condition": c, "created_at": AT + days(d)} for loc, c, d in readings])
    assert_same_rows(sales.demand_effects(sold, events, weather).collect(), [(DAY, 7, 30, -20.0, 15.0, 35.0), (DAY, 8, 5, 20.0, 0.0, -15.0), (DAY, 9, 5, 0.0, 0.0, 5.0)])


def test_log_statistics(spark):
    rows = [(0, " error", "api", 10.0), (0, "INFO", "api", None), (3, "info", "db", 30.0), (5, "DEBUG", "db", 0.0)]
    found = {(r.kind, r.name): r for r in logs.log_stats(table(spark, "app_logs", *[{"log_id": i, "ts": dt.datetime(2024, 1, 1, h), "level": lv, "module": m, "response_time_ms": t} for i, (h, lv, m, t) in enumerate(rows)])).collect()}
    assert {k: r["count"] for k, r in found.items() if k[0] != "all"} == {("level", "ERROR"): 1, ("level", "INFO"): 2, ("level", "DEBUG"): 1, ("module", "api"): 2, ("module", "db"): 2, ("peak_hour", "0"): 2, ("peak_hour", "3"): 1, ("peak_hour", "5"): 1}
    total = next(r for k, r in found.items() if k[0] == "all")
    assert (total["count"], total.error_rate, total.mean_response_ms) == (4, 0.25, 10.0)


def test_correlations(spark):
    sold = lines(spark, *[(1, 7, d, q, p, "sale") for d, q, p in [(0, 1, 4.0), (1, 2, 2.0), (2, 4, 1.0)]])
    weather = table(spark, "weather", *[{"date": DAY + days(d), "location_id": 7, "temperature": t, "condition": c, "created_at": AT} for d, t, c in [(0, 10.0, "sunny"), (1, 20.0, "Sunny "), (2, 40.0, "rainy"), (2, 999.0, "rainy")]])
    assert_same_rows(correlate.weather_sales_correlation(sold, weather).collect(), [("All", 3, 1.0), ("Sunny", 2, 1.0), ("Rainy", 1, None)])
    found = {(r.metric_a, r.metric_b): r["corr"] for r in correlate.metric_correlation_matrix(sold.where("ts > '2024-03-02'")).collect()}
    assert len(found) == 9 and found["quantity", "price"] == pytest.approx(-1.0) and found["price", "price"] == 1.0
    stock = table(spark, "inventory", *[{"date": DAY + days(d), "product_id": 1, "location_id": 7, "inventory_level": n} for d, n in [(0, 8), (1, 6), (2, 2), (3, 0)]])
    trips = table(spark, "deliveries", *[{"delivery_id": d, "date": DAY + days(d), "delivery_location_id": 7, "duration": t, "status": s} for d, t, s in [(0, 4.0, "Delayed "), (1, 3.0, "Completed"), (2, 1.0, "Pending"), (3, 0.0, "Completed")]])
    assert tuple(correlate.cross_functional_metrics(sold, stock, trips).first()) == pytest.approx((-1.0, 1.0, 0.25, 0.25, 0.5625))


def test_demand_features(spark):
    demand = [(1, 1, d, 10 * (d + 1), 1.0, "sale") for d in range(8)]  # 2024-03-01 is a Friday
    weather = table(spark, "weather", *[{"date": DAY, "location_id": i, "temperature": t, "precipitation": p} for i, (t, p) in enumerate([(10.0, 2.0), (999.0, 4.0)])])
    holiday = table(spark, "promotions", {"event_id": 1, "type": " HOLIDAY", "start_date": DAY + days(2), "end_date": DAY + days(3), "location_id": 1})
    found = features.demand_features(lines(spark, *demand, (1, 2, 0, 5, 1.0, "sale"), (1, 1, 0, 99, 1.0, "waste")), weather, holiday).orderBy("day").collect()
    assert [r.demand for r in found] == [15, 20, 30, 40, 50, 60, 70, 80]
    assert [r.is_weekend for r in found] == [0, 1, 1, 0, 0, 0, 0, 0]
    assert [r.is_holiday for r in found] == [0, 0, 1, 1, 0, 0, 0, 0]
    assert (found[0].temperature, found[0].temp_sq, found[0].precipitation, found[1].temperature) == (10.0, 100.0, 3.0, None)
    assert [r.lag1 for r in found] == [None, 15, 20, 30, 40, 50, 60, 70] and (found[7].lag7, found[7].lag14) == (15, None)
    assert (found[1].roll7_mean, found[7].roll7_mean, found[7].roll14_mean) == (17.5, 50.0, 45.625)
    assert found[3].wd_sin == pytest.approx(0) and found[3].wd_cos == pytest.approx(1)  # Monday


def test_model_metrics(spark):
    rated = lambda *rows: spark.createDataFrame(rows, "label double, prediction double")
    values = lambda frame: {r.metric: r.value for r in frame.collect()}
    good = values(forecast.regression_metrics(rated((1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)), "label"))
    assert good == pytest.approx({"mae": 0.5, "rmse": 1.0, "r2": 0.2, "confidence": 0.2})
    poor = values(forecast.regression_metrics(rated((1.0, 3.0), (3.0, 1.0)), "label"))
    assert poor == pytest.approx({"mae": 2.0, "rmse": 2.0, "r2": -3.0, "confidence": 0.0})
    classes = values(forecast.classification_metrics(rated((1.0, 1.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0), (1.0, 1.0)), "label"))
    assert classes == pytest.approx({"accuracy": 0.6, "precision": 2 / 3, "recall": 2 / 3, "f1": 2 / 3})
    assert values(forecast.classification_metrics(rated((0.0, 0.0)), "label")) == {"accuracy": 1.0, "precision": None, "recall": None, "f1": None}
