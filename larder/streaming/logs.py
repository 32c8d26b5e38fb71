"""Log-stream jobs: sliding 5-minute error rate, request rate, p90 latency and
the sustained error-rate alert.

Two stages: lines are first de-duplicated by log_id under a 10-minute
watermark into a file sink (exactly once through the sink's own log), then
the sliding-window aggregate runs over that sink in update mode, and every
updated window is committed through ``BatchTables``.  The final value of a
window is its row from the newest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from larder.functions.stats import count_if
from larder.functions.text import norm_upper
from larder.session import join_path
from larder.sources.tables import SCHEMAS
from larder.streaming.sinks import (EVENT_TIME, BatchTables, file_stream,
                                    run_available_now, utc_wall_clock, with_event_time)

WATERMARK = "10 minutes"


def dedup_logs(spark: SparkSession, source: str, out_root: str,
               max_files: int | None = None) -> str:
    """Stage 1: log lines once per log_id, appended to a parquet file sink."""
    lines = (with_event_time(file_stream(spark, SCHEMAS["app_logs"], source, max_files), "ts")
             .withWatermark("_et", WATERMARK)
             .dropDuplicatesWithinWatermark(["log_id"]))
    target = join_path(out_root, "lines")
    run_available_now(lines.writeStream.format("parquet").option("path", target)
                      .outputMode("append"), join_path(out_root, "checkpoint_lines"))
    return target


def _windows(spark: SparkSession, lines_dir: str) -> DataFrame:
    return (file_stream(spark, SCHEMAS["app_logs"], lines_dir, extra=EVENT_TIME)
            .withWatermark("_et", WATERMARK))


def _run_update(spark, agg: DataFrame, out_root: str, name: str, keys: list[str]) -> DataFrame:
    tables = BatchTables(spark, join_path(out_root, "tables"))
    run_available_now(agg.writeStream.outputMode("update")
                      .foreachBatch(lambda b, i: tables.write(b, name, i)),
                      join_path(out_root, f"checkpoint_{name}"))
    return tables.latest(name, keys)


def stream_error_rate_5m(spark: SparkSession, source: str, out_root: str,
                         threshold: float = 0.05, max_files: int | None = None) -> DataFrame:
    """Sliding 5-minute error rate (1-minute steps) over the log stream, firing above 5 %."""
    lines = dedup_logs(spark, source, out_root, max_files)
    agg = (_windows(spark, lines).groupBy(F.window("_et", "5 minutes", "1 minute").alias("w"))
           .agg(F.count("*").alias("total"), count_if(norm_upper("level") == "ERROR").alias("errors"))
           .select(utc_wall_clock("w.start").alias("window_start"), utc_wall_clock("w.end").alias("window_end"),
                   "total", "errors"))
    out = _run_update(spark, agg, out_root, "error_rate", ["window_start"])
    rate = F.col("errors") / F.col("total")
    return out.select("window_start", "window_end", "total", "errors", rate.alias("rate"),
                      (rate > threshold).alias("firing"))


def stream_request_rate_5m(spark: SparkSession, source: str, out_root: str,
                           max_files: int | None = None) -> DataFrame:
    """Sliding 5-minute request count, rate per second and mean latency per endpoint."""
    lines = dedup_logs(spark, source, out_root, max_files)
    agg = (_windows(spark, lines).where(F.col("endpoint").isNotNull())
           .groupBy("endpoint", F.window("_et", "5 minutes", "1 minute").alias("w"))
           .agg(F.count("*").alias("requests"), F.avg("response_time_ms").alias("mean_ms"))
           .select("endpoint", utc_wall_clock("w.start").alias("window_start"), "requests", "mean_ms"))
    out = _run_update(spark, agg, out_root, "request_rate", ["endpoint", "window_start"])
    return out.select("endpoint", "window_start", "requests",
                      (F.col("requests") / 300.0).alias("per_second"), "mean_ms")


def stream_p90_latency(spark: SparkSession, source: str, out_root: str,
                       threshold_ms: float = 1000.0, accuracy: int = 10000,
                       max_files: int | None = None) -> DataFrame:
    """Approximate 90th percentile latency per sliding 5-minute window, firing above 1 s."""
    lines = dedup_logs(spark, source, out_root, max_files)
    agg = (_windows(spark, lines).where(F.col("response_time_ms").isNotNull())
           .groupBy(F.window("_et", "5 minutes", "1 minute").alias("w"))
           .agg(F.count("*").alias("count"),
                F.percentile_approx("response_time_ms", 0.9, accuracy).alias("p90"))
           .select(utc_wall_clock("w.start").alias("window_start"), "count", "p90"))
    out = _run_update(spark, agg, out_root, "p90", ["window_start"])
    return out.select("window_start", "count", "p90", (F.col("p90") > threshold_ms).alias("firing"))


EPISODE_SCHEMA = ("alert string, start timestamp_ntz, end timestamp_ntz, "
                  "fired_at timestamp_ntz, peak_rate double")
RUN_STATE_SCHEMA = "start_m long, last_m long, peak double"
_MINUTE_MS = 60_000
_CLOSED_SCHEMA = StructType([StructField("window_start", TimestampNTZType()),
                             StructField("total", LongType()), StructField("errors", LongType())])


def closed_error_windows(spark: SparkSession, lines_dir: str, out_root: str) -> str:
    """Stage 2 of the sustained alert: each 5-minute error-rate window once it is final.

    Append mode emits a window only after the watermark has passed its end,
    so every row in the sink is final and the sink grows in event-time order.
    """
    agg = (_windows(spark, lines_dir).groupBy(F.window("_et", "5 minutes", "1 minute").alias("w"))
           .agg(F.count("*").alias("total"), count_if(norm_upper("level") == "ERROR").alias("errors"))
           .select(utc_wall_clock("w.start").alias("window_start"), "total", "errors"))
    target = join_path(out_root, "closed_windows")
    run_available_now(agg.writeStream.format("parquet").option("path", target)
                      .outputMode("append"), join_path(out_root, "checkpoint_closed_windows"))
    return target


def _track_runs(threshold: float, min_minutes: int):
    """The state function: extend, close and time out runs of firing windows."""
    import pandas as pd

    def episode(alert, start_m, last_m, peak):
        ts = pd.to_datetime([start_m, last_m, start_m + min_minutes], unit="m")
        return (alert, ts[0], ts[1], ts[2], peak)

    def track(key, batches, state):
        alert = key[0]
        done = []
        run = state.get if state.exists else None
        if state.hasTimedOut:
            state.remove()
            if run is not None and run[1] - run[0] + 1 >= min_minutes:
                done.append(episode(alert, *run))
            run = None
        else:
            rows = pd.concat(list(batches), ignore_index=True).sort_values("window_start")
            minutes = rows["window_start"].to_numpy("datetime64[m]").astype("int64")
            rates = (rows["errors"] / rows["total"]).to_numpy()
            for m, rate in zip(minutes, rates):
                m = int(m)
                if run is not None and m > run[1] + 1:
                    if run[1] - run[0] + 1 >= min_minutes:
                        done.append(episode(alert, *run))
                    run = None
                if rate > threshold:
                    run = (m, m, float(rate)) if run is None else \
                        (run[0], max(run[1], m), max(run[2], float(rate)))
                elif run is not None:
                    if run[1] - run[0] + 1 >= min_minutes:
                        done.append(episode(alert, *run))
                    run = None
            if run is None:
                if state.exists:
                    state.remove()
            else:
                state.update(run)
                wm = state.getCurrentWatermarkMs()
                state.setTimeoutTimestamp(max((run[1] + 2) * _MINUTE_MS, wm + 1))
        if done:
            yield pd.DataFrame(done, columns=["alert", "start", "end", "fired_at", "peak_rate"])

    return track


def stream_sustained_alert(spark: SparkSession, source: str, out_root: str,
                           threshold: float = 0.05, min_minutes: int = 5,
                           max_files: int | None = None) -> DataFrame:
    """Error-rate episodes that stay above ``threshold`` for ``min_minutes`` before firing.

    Three streams: de-duplicated lines, final sliding windows (append mode),
    then ``applyInPandasWithState`` keyed by alert name, holding only the
    open run (first and last firing minute, peak rate).  A run closes on a
    window below the threshold, on a gap in the minutes, or when the
    watermark passes its last minute (an event-time timer).  The keyed input
    is one row per window minute, so one alert key carries minutes, never
    log lines.  Episodes still open when the input ends stay in the state
    until later data or the watermark closes them.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    lines = dedup_logs(spark, source, out_root, max_files)
    windows_dir = closed_error_windows(spark, lines, out_root)
    windows = (with_event_time(file_stream(spark, _CLOSED_SCHEMA, windows_dir), "window_start")
               .withWatermark("_et", "1 minute")
               .withColumn("alert", F.lit("error_rate")))
    episodes = windows.groupBy("alert").applyInPandasWithState(
        _track_runs(threshold, min_minutes), EPISODE_SCHEMA, RUN_STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)
    target = join_path(out_root, "episodes")
    run_available_now(episodes.writeStream.format("parquet").option("path", target)
                      .outputMode("append"), join_path(out_root, "checkpoint_episodes"))
    return spark.read.schema(EPISODE_SCHEMA).parquet(target)
