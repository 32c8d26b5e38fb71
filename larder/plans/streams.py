"""Streaming jobs over a folder's tables, run until the input is drained.

Each job reads its table as a file stream (``availableNow``), keeps its
checkpoint and sink tables in ``out_root`` (default: a fresh folder below the
shared folder) and returns the final result read from the committed sink.
Restarting with the same ``out_root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import run_dir
from larder.sources.tables import table_path
from larder.streaming import handlers, kpi, logs, messages


def stream_ingest_dispatch(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Route messages to typed tables or the dead-letter table; rows per route and reason."""
    return messages.stream_ingest_dispatch(spark, table_path(path, "messages"),
                                           out_root or run_dir(spark, "stream_ingest_dispatch"))


def stream_dedup(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Messages once per id, keeping the first arrival, within a one-day watermark."""
    return messages.stream_dedup(spark, table_path(path, "messages"),
                                 out_root or run_dir(spark, "stream_dedup"))


def stream_upsert_latest(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Latest stock level per product and location from inventory messages."""
    return messages.stream_upsert_latest(spark, table_path(path, "messages"),
                                         out_root or run_dir(spark, "stream_upsert_latest"))


def stream_quality(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Messages, malformed bodies and missing types per hour of arrival, with an alert."""
    return messages.stream_quality(spark, table_path(path, "messages"),
                                   out_root or run_dir(spark, "stream_quality"))


def stream_error_rate_5m(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Sliding 5-minute error rate over the log stream, firing above 5 %."""
    return logs.stream_error_rate_5m(spark, table_path(path, "app_logs"),
                                     out_root or run_dir(spark, "stream_error_rate_5m"))


def stream_sustained_alert(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Error-rate episodes above 5 % for 5 minutes, tracked by a stateful stream."""
    return logs.stream_sustained_alert(spark, table_path(path, "app_logs"),
                                       out_root or run_dir(spark, "stream_sustained_alert"))


def stream_request_rate_5m(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Sliding 5-minute request rate and mean latency per endpoint."""
    return logs.stream_request_rate_5m(spark, table_path(path, "app_logs"),
                                       out_root or run_dir(spark, "stream_request_rate_5m"))


def stream_p90_latency(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Approximate p90 latency per sliding 5-minute window, firing above 1 s."""
    return logs.stream_p90_latency(spark, table_path(path, "app_logs"),
                                   out_root or run_dir(spark, "stream_p90_latency"))


def stream_kpi_refresh(spark: SparkSession, path: str, out_root: str | None = None) -> DataFrame:
    """Running sales KPIs per location from the transaction stream."""
    return kpi.stream_kpi_refresh(spark, table_path(path, "transactions"),
                                  out_root or run_dir(spark, "stream_kpi_refresh"))


def stream_custom_handlers(spark: SparkSession, path: str, out_root: str | None = None, registry: str | None = None) -> DataFrame:
    """Every message handled once by the handler of its type; ``registry`` is a JSON file of further or other handlers."""
    found = handlers.HANDLERS if registry is None else handlers.read_handlers(spark, registry)
    return handlers.stream_custom_handlers(spark, table_path(path, "messages"), out_root or run_dir(spark, "stream_custom_handlers"), found)
