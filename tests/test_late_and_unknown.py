"""Rows that arrive late, share an instant or lack a value: nothing is lost, nothing is made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from larder.operators import expiry
from larder.plans import analytics
from larder.session import join_path
from larder.sources.copies import WatermarkCopy
from larder.sources.tables import SCHEMAS, Tables
from larder.streaming import kpi, messages


def test_retention_keeps_every_column_of_the_stored_log(spark, sf001, workdir):
    store = join_path(workdir, "log")
    Tables(spark, sf001).app_logs.write.parquet(store)
    columns = spark.read.parquet(store).columns
    shown = analytics.retention_filter(spark, sf001, days=30, store=store)
    assert spark.read.parquet(store).columns == columns
    assert shown.columns == ["log_id", "ts", "level", "module", "message"]
    assert 0 < shown.count() < Tables(spark, sf001).app_logs.count()


def test_copy_takes_rows_of_the_mark_that_arrive_later(spark, workdir):
    at = dt.datetime(2024, 1, 1, 12)
    rows = [(1, at - dt.timedelta(hours=1)), (2, at), (3, at), (3, at), (4, at + dt.timedelta(hours=1))]
    source = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    job = WatermarkCopy(spark, workdir)
    assert [job.run(source.where(w))["rows"] for w in ("id < 3", "id < 4", "id < 4", "true", "true")] == [2, 2, 0, 1, 0]
    assert sorted(r.id for r in job.table(source.schema).collect()) == [1, 2, 3, 3, 4]


def _sale(spark, i: int, created: dt.datetime):
    row = {"transaction_id": i, "product_id": 1, "location_id": 5, "quantity": 2, "price": 1.5, "transaction_type": "sale", "ts": created, "created_at": created}
    return spark.createDataFrame([tuple(row.get(f.name) for f in SCHEMAS["transactions"])], SCHEMAS["transactions"])


def test_late_sales_and_redelivered_ones_in_later_files(spark, workdir):
    source, now = join_path(workdir, "in"), dt.datetime(2024, 6, 10, 9)
    _sale(spark, 1, now).write.mode("append").parquet(source)
    kpi.stream_kpi_refresh(spark, source, join_path(workdir, "out"))
    _sale(spark, 2, now - dt.timedelta(days=5)).unionByName(_sale(spark, 1, now)).write.mode("append").parquet(source)
    got = kpi.stream_kpi_refresh(spark, source, join_path(workdir, "out")).collect()
    assert [(r.location_id, r.lines, r.sales_value) for r in got] == [(5, 2, 6.0)]


def test_late_messages_count_in_their_hour(spark, sf001, workdir):
    source, batch = join_path(workdir, "in"), Tables(spark, sf001).messages.orderBy("received_at").limit(400)
    rows = spark.createDataFrame(batch.collect(), batch.schema)
    newest = rows.orderBy(F.desc("received_at")).limit(200)
    for part in (newest, rows.exceptAll(newest)):  # the older half comes second
        part.coalesce(1).write.mode("append").parquet(source)
        got = messages.stream_quality(spark, source, join_path(workdir, "out"))
    assert got.agg(F.sum("messages")).first()[0] == 400
    assert os.path.isdir(join_path(workdir, "out"))


def test_unknown_decay_gives_unknown_quality(spark):
    one = spark.createDataFrame([(None, 1.0), (0.1, 1.0)], "k double, age double")
    got = one.select(expiry.quality_score(F.col("age"), F.col("k"), F.lit(4.0), F.lit(60.0)).alias("q")).collect()
    assert got[0].q is None and 0.9 < got[1].q < 0.91
    lot = "category string, T double, shelf_life_days int, days_left int, unit_price double, level int"
    fresh = expiry.freshness_value(spark.createDataFrame([("Food", 5.0, 10, None, 1.0, 3), ("Food", 5.0, 10, 0, 1.0, 3)], lot)).collect()
    assert fresh[0].freshness is None and fresh[0].donation_value is None and fresh[1].freshness is not None
