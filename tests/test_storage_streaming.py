"""Copies, snapshots and partition writes survive restarts and reruns; streams equal batch twins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from larder.operators import logs as log_ops
from larder.operators.common import sales_lines
from larder.plans import storage as storage_jobs
from larder.session import join_path
from larder.sources import copies, storage
from larder.sources.tables import SCHEMAS, Tables
from larder.streaming import kpi, logs, messages

from conftest import assert_same_rows


def test_watermark_copy_survives_stop_and_restart(spark, sf001, workdir):
    src = Tables(spark, sf001).transactions
    job = copies.WatermarkCopy(spark, join_path(workdir, "target"))
    cuts = copies.arrival_cutoffs(src, "created_at", 3)
    job.run(src.where(F.col("created_at") <= F.lit(cuts[0]).cast("timestamp_ntz")))
    with pytest.raises(copies.StoppedBeforeCommit):
        job.run(src.where(F.col("created_at") <= F.lit(cuts[1]).cast("timestamp_ntz")),
                stop_before_commit=True)
    job.run(src.where(F.col("created_at") <= F.lit(cuts[1]).cast("timestamp_ntz")))
    job.run(src)
    assert job.run(src)["rows"] == 0
    target = job.table(SCHEMAS["transactions"])
    assert storage.same_multiset(target, src.where(F.col("created_at").isNotNull()))


def test_processed_partitions_rerun_is_idempotent(spark, sf001, workdir):
    first = storage_jobs.write_processed_partitions(spark, sf001, workdir).collect()
    second = storage_jobs.write_processed_partitions(spark, sf001, workdir).collect()
    assert_same_rows(first, second)
    sales = spark.read.parquet(join_path(workdir, "sales"))
    assert sales.count() == sum(r["rows"] for r in first if r["dataset"] == "sales")


def test_snapshot_is_immutable_and_round_trips(spark, sf001, workdir):
    out = storage_jobs.snapshot_backup_restore(spark, sf001, workdir).collect()
    assert all(r["identical"] and r["snapshot_rows"] == r["restored_rows"] for r in out)
    t = Tables(spark, sf001)
    name = storage.snapshot_name()
    storage.take_snapshot({"vehicles": t.vehicles}, join_path(workdir, "s"), name)
    with pytest.raises(Exception):
        storage.take_snapshot({"vehicles": t.vehicles}, join_path(workdir, "s"), name)


def test_tagged_export_round_trip(spark, sf001, workdir):
    out = storage_jobs.import_tagged_rows(spark, sf001, workdir).collect()
    assert {r["table_name"] for r in out} == {"products", "suppliers", "locations", "vehicles"}
    assert all(r["identical"] for r in out)


def test_micro_batches_match_brute_force_and_restart(spark, sf001, duck, workdir):
    log_dir = join_path(workdir, "log")
    first = storage_jobs.micro_batch_run(spark, sf001, log_dir=log_dir, batches_per_job=7).collect()
    again = storage_jobs.micro_batch_run(spark, sf001, log_dir=log_dir).collect()
    assert_same_rows(first, again)
    expected = duck.execute("""
      WITH t AS (SELECT *, CAST(ts AS DATE) AS d FROM transactions),
      b AS (SELECT *, CAST(floor(datediff('day', (SELECT MIN(d) FROM t), d) / 30) + 1 AS INT) AS batch_id FROM t),
      v AS (SELECT DISTINCT batch_id, transaction_id, quantity, transaction_type FROM b
            WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL)
      SELECT a.batch_id, a.f, a.l, a.n, COALESCE(v.n, 0), COALESCE(v.q, 0) FROM
        (SELECT batch_id, MIN(d) AS f, MAX(d) AS l, COUNT(*) AS n FROM b GROUP BY 1) a LEFT JOIN
        (SELECT batch_id, COUNT(*) AS n, SUM(CASE WHEN lower(trim(transaction_type)) = 'sale' THEN quantity END) AS q
         FROM v GROUP BY 1) v USING (batch_id)""").fetchall()
    assert_same_rows(first, expected)


@pytest.fixture(scope="module")
def message_files(spark, sf001, tmp_path_factory):
    """The message table split into three files in arrival order (a growing folder)."""
    src = Tables(spark, sf001).messages.withColumn("_i", F.monotonically_increasing_id())
    n = src.count()
    folder = str(tmp_path_factory.mktemp("messages"))
    parts = []
    for k in range(3):
        part = src.where((F.col("_i") >= k * n // 3) & (F.col("_i") < (k + 1) * n // 3)).drop("_i")
        parts.append(part)
    return folder, parts


def _add_file(folder, k, df):
    """Write one part file in a staging folder beside the stream folder, then place it."""
    path = os.path.join(os.path.dirname(folder), f"staging-{k}")
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(path, f), os.path.join(folder, f"messages-{k}.parquet"))


def test_message_streams_restart_and_equal_batch(spark, sf001, message_files, workdir):
    folder, parts = message_files
    _add_file(folder, 0, parts[0])
    _add_file(folder, 1, parts[1])
    roots = {n: join_path(workdir, n) for n in ("dispatch", "dedup", "upsert", "quality")}
    messages.stream_ingest_dispatch(spark, folder, roots["dispatch"], max_files=1)
    messages.stream_dedup(spark, folder, roots["dedup"], max_files=1)
    messages.stream_upsert_latest(spark, folder, roots["upsert"], max_files=1)
    _add_file(folder, 2, parts[2])
    dispatch = messages.stream_ingest_dispatch(spark, folder, roots["dispatch"], max_files=1)
    dedup = messages.stream_dedup(spark, folder, roots["dedup"], max_files=1)
    upsert = messages.stream_upsert_latest(spark, folder, roots["upsert"], max_files=1)
    quality = messages.stream_quality(spark, folder, roots["quality"], max_files=1)

    batch = Tables(spark, sf001).messages
    routed = messages.with_route(batch).groupBy("route", "reason").agg(F.count("*").alias("rows"))
    assert_same_rows(dispatch.collect(), routed.collect())
    first = (batch.groupBy("message_id")
             .agg(F.min_by(F.struct("msg_type", "sent_at", "received_at"), "received_at").alias("m"))
             .select("message_id", "m.*"))
    assert_same_rows(dedup.collect(), first.collect())
    inv = (batch.where((F.col("msg_type") == "inventory") & F.try_parse_json("body").isNotNull())
           .select("message_id", "sent_at", F.from_json("body", messages.BODY_SCHEMAS["inventory"]).alias("b"))
           .select("message_id", "sent_at", "b.*")
           .where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull()
                  & F.col("inventory_level").isNotNull())
           .groupBy("product_id", "location_id")
           .agg(F.max_by(F.struct("inventory_level", "sent_at"), F.struct("sent_at", "message_id")).alias("r"))
           .select("product_id", "location_id", "r.*"))
    assert_same_rows(upsert.collect(), inv.collect())
    hourly = (batch.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"))
              .agg(F.count("*").alias("messages"),
                   F.count_if(F.try_parse_json("body").isNull()).alias("bad_json"),
                   F.count_if(F.col("msg_type").isNull()).alias("null_type")))
    assert_same_rows(quality.select("hour", "messages", "bad_json", "null_type").collect(),
                     hourly.collect())


def test_log_streams_equal_batch_twins(spark, sf001, workdir):
    src = os.path.join(sf001, "app_logs.parquet")
    batch = Tables(spark, sf001).app_logs
    err = logs.stream_error_rate_5m(spark, src, join_path(workdir, "err"))
    assert_same_rows(err.collect(), log_ops.error_rate_windows(batch).collect())
    req = logs.stream_request_rate_5m(spark, src, join_path(workdir, "req"))
    assert_same_rows(req.collect(), log_ops.request_rate_windows(batch).collect())
    p90 = logs.stream_p90_latency(spark, src, join_path(workdir, "p90")).collect()
    twin = {r["window_start"]: r for r in log_ops.p90_latency_windows(batch).collect()}
    assert {r["window_start"] for r in p90} == set(twin)
    assert all(r["count"] == twin[r["window_start"]]["count"] for r in p90)


def test_sustained_alert_stream_equals_batch_and_reruns_cleanly(spark, sf001, workdir):
    src = os.path.join(sf001, "app_logs.parquet")
    out = join_path(workdir, "sustained")
    got = logs.stream_sustained_alert(spark, src, out).drop("alert").collect()
    twin = log_ops.sustained_episodes(log_ops.error_rate_windows(Tables(spark, sf001).app_logs))
    assert got
    assert_same_rows(got, twin.collect())
    again = logs.stream_sustained_alert(spark, src, out).drop("alert").collect()
    assert_same_rows(again, got)


def test_sustained_alert_closes_runs_at_gaps(spark, workdir):
    # Made-up log lines: ten minutes of errors, a 50-minute silence, then
    # half an hour of normal traffic with one short error burst.
    import datetime as dt
    base = dt.datetime(2024, 3, 1, 10, 0)
    names = SCHEMAS["app_logs"].fieldNames()

    def line(i, minute, level):
        values = {"log_id": i, "ts": base + dt.timedelta(minutes=minute, seconds=7),
                  "level": level, "module": "api", "message": "made up"}
        return tuple(values.get(n) for n in names)

    rows = [line(i, m, "ERROR") for i, m in enumerate(range(10))]
    rows += [line(100 + m, m, "ERROR" if m in (70, 71) else "INFO") for m in range(60, 90)]
    rows.append(line(5, 5, "ERROR"))  # a redelivered line
    src = join_path(workdir, "made_up_logs")
    spark.createDataFrame(rows, SCHEMAS["app_logs"]).coalesce(1).write.parquet(src)
    got = logs.stream_sustained_alert(spark, src, join_path(workdir, "gaps")).drop("alert")
    twin = log_ops.sustained_episodes(log_ops.error_rate_windows(spark.read.parquet(src)))
    assert_same_rows(got.collect(), twin.collect())
    first = got.orderBy("start").first()
    assert (first["start"], first["end"]) == (base - dt.timedelta(minutes=4),
                                              base + dt.timedelta(minutes=9))


def test_kpi_stream_equals_batch(spark, sf001, workdir):
    src = os.path.join(sf001, "transactions.parquet")
    got = kpi.stream_kpi_refresh(spark, src, workdir).collect()
    lines = sales_lines(Tables(spark, sf001).transactions).where(
        F.col("price").isNotNull() & F.col("location_id").isNotNull())
    expected = lines.groupBy("location_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("price")).alias("sales_value"))
    assert_same_rows(got, expected.collect())


def test_stream_windows_do_not_depend_on_session_time_zone(spark, sf001, workdir):
    src = os.path.join(sf001, "app_logs.parquet")
    batch = log_ops.error_rate_windows(Tables(spark, sf001).app_logs).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        err = logs.stream_error_rate_5m(spark, src, join_path(workdir, "err_tz")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(err, batch)
