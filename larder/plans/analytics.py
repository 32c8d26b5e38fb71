"""Log, audit and correlation jobs over the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import correlate, deliveries, inventory, logs, queue, sales
from larder.session import join_path, run_dir
from larder.sources.tables import Tables


def log_stats(spark: SparkSession, path: str) -> DataFrame:
    return logs.log_stats(Tables(spark, path).app_logs)


def recent_alerts(spark: SparkSession, path: str) -> DataFrame:
    return logs.recent_alerts(Tables(spark, path).app_logs)


def security_matches(spark: SparkSession, path: str) -> DataFrame:
    return logs.security_matches(Tables(spark, path).app_logs)


def slow_endpoints(spark: SparkSession, path: str, threshold_ms: float = 200.0) -> DataFrame:
    return logs.slow_endpoints(Tables(spark, path).app_logs, threshold_ms)


def threshold_alerts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return logs.threshold_alerts(t.app_logs, t.inventory)


def retention_filter(spark: SparkSession, path: str, days: int = 90,
                     store: str | None = None) -> DataFrame:
    """Apply log retention to a stored log, replacing it with the kept rows.

    The stored log defaults to a copy of the folder's app_logs in a fresh run
    folder.  The kept rows are checkpointed first (lineage cut, data in the
    shared checkpoint folder), so overwriting the store never reads from
    the files it is replacing.
    """
    if store is None:
        store = join_path(run_dir(spark, "retention_filter"), "app_logs")
        Tables(spark, path).app_logs.write.mode("overwrite").parquet(store)
    current = spark.read.parquet(store)
    kept = logs.retention_kept(current, days).checkpoint()
    kept.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store).select("log_id", "ts", "level", "module", "message")


def sustained_alert(spark: SparkSession, path: str) -> DataFrame:
    """Episodes of at least 5 consecutive firing minutes of the 5-minute error rate."""
    return logs.sustained_episodes(logs.error_rate_windows(Tables(spark, path).app_logs))


def weather_sales_correlation(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return correlate.weather_sales_correlation(t.transactions, t.weather)


def product_correlations(spark: SparkSession, path: str, top: int = 50) -> DataFrame:
    return correlate.product_correlations(Tables(spark, path).transactions, top)


def metric_correlation_matrix(spark: SparkSession, path: str) -> DataFrame:
    return correlate.metric_correlation_matrix(Tables(spark, path).transactions)


def cross_functional_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return correlate.cross_functional_metrics(t.transactions, t.inventory, t.deliveries)


def analysis_recommendations(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    summary = sales.sales_summary_trend(t.transactions)
    inv_all = inventory.inventory_summary(t.inventory, overall_only=True)
    dlv_all = deliveries.delivery_overview(t.deliveries)
    cross = correlate.cross_functional_metrics(t.transactions, t.inventory, t.deliveries)
    return correlate.analysis_recommendations(summary, inv_all, dlv_all, cross)


def search_logs(spark: SparkSession, path: str, levels=("ERROR",), start=None, end=None,
                equals: dict | None = None) -> DataFrame:
    return logs.search_logs(Tables(spark, path).app_logs, levels, start, end, equals)


def message_priority_order(spark: SparkSession, path: str) -> DataFrame:
    return queue.message_priority_order(Tables(spark, path).messages)
