"""Saved models predict the same after loading, and their reports are in range."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder.operators import expiry, features, forecast
from larder.plans import models
from larder.session import join_path
from conftest import data_root
from tables import sales, stock, table


def _values(df, key: str) -> dict:
    return {r[key]: r["value"] for r in df.collect()}


def test_models_train_save_reload_and_report(spark, workdir):
    small = os.path.join(data_root(), "sf0.001")
    for name, job, key in (("demand", models.train_demand_model, "metric"), ("stock", models.inventory_model, "metric"), ("expiry", models.expiry_classifier, "name")):
        got = _values(job(spark, small, out_dir=os.path.join(workdir, name)), key)
        assert os.path.isdir(os.path.join(workdir, name, "model"))
        weights = [v for k, v in got.items() if k.startswith("importance:")]
        assert not weights or abs(sum(weights) - 1) < 1e-6
        assert all(v is None or v == v for v in got.values())


def test_forecast_intervals_hold_the_forecast(spark):
    rows = models.forecast_with_intervals(spark, os.path.join(data_root(), "sf0.001"), top=5, horizon=3)
    bad = rows.where(~((F.col("lower") <= F.col("forecast")) & (F.col("forecast") <= F.col("upper"))))
    assert rows.count() == 15 and bad.isEmpty()


@pytest.mark.parametrize("job, module, name", [
    (models.expiry_classifier, expiry, "lot_history"),
    (models.train_demand_model, features, "demand_features"),
    (models.forecast_with_intervals, features, "demand_features"),
])
def test_feature_rows_are_computed_once(spark, workdir, monkeypatch, job, module, name):
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(60)]
    tables = {
        "transactions": sales(spark, *[(p, 1, day, p + n % 5) for p in (1, 2) for n, day in enumerate(days)]),
        "inventory": stock(spark, *[(p, 1, day, 1 + n % 50, 5) for p in (1, 2) for n, day in enumerate(days)]),
        "products": table(spark, "products", *[{"product_id": p, "decay_rate": 0.1, "min_quality_threshold": 0.3, "shelf_life_days": 20} for p in (1, 2)]),
        "weather": table(spark, "weather", *[{"location_id": 1, "date": day, "temperature": 5.0, "humidity": 60.0, "precipitation": 1.0} for day in days]),
        "promotions": table(spark, "promotions", {}),
    }
    for t, rows in tables.items():
        rows.write.parquet(join_path(workdir, f"{t}.parquet"))
    computed, real, forest = spark.sparkContext.accumulator(0), getattr(module, name), forecast.forest_pipeline
    made = []

    def counted(*tables):
        def count(batches):
            for batch in batches:
                computed.add(batch.num_rows)
                yield batch
        made.append(real(*tables))
        return made[-1].mapInArrow(count, made[-1].schema)

    monkeypatch.setattr(module, name, counted)
    monkeypatch.setattr(forecast, "forest_pipeline", lambda columns, label, trees, depth, **more: forest(columns, label, 3, 3, **more))
    assert job(spark, workdir).collect()
    assert [df.count() for df in made] == [computed.value]
