"""Sales jobs: read the raw tables of a folder and build one sales mart each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import kpis, sales
from larder.sources.tables import Tables


def daily_sales_moving_averages(spark: SparkSession, path: str) -> DataFrame:
    return sales.daily_sales_moving_averages(Tables(spark, path).transactions)


def monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_sales(Tables(spark, path).transactions)


def sales_summary_trend(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_summary_trend(Tables(spark, path).transactions)


def product_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.product_performance(Tables(spark, path).transactions)


def location_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.location_performance(Tables(spark, path).transactions)


def top_products_per_category(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.top_products_per_category(t.transactions, t.products)


def sales_report_grouping_sets(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_report_grouping_sets(Tables(spark, path).transactions)


def sales_trend_pct(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return sales.sales_trend_pct(Tables(spark, path).transactions, as_of)


def seasonal_patterns(spark: SparkSession, path: str) -> DataFrame:
    return sales.seasonal_patterns(Tables(spark, path).transactions)


def seasonal_factors(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.seasonal_factors(t.transactions, t.promotions)


def category_share_store_sales(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.category_share_store_sales(t.transactions, t.products)


def sales_by_hour(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.sales_by_hour(t.transactions, t.deliveries)


def sales_analytics_filtered(spark: SparkSession, path: str, range_days: int = 30,
                             category: str = "all", store="all") -> DataFrame:
    t = Tables(spark, path)
    return sales.sales_analytics_filtered(t.transactions, t.products, range_days, category, store)


def promotion_interval_join(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.promotion_interval_join(t.transactions, t.promotions)


def approx_quantiles_distinct(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.approx_quantiles_distinct(t.transactions, t.products)


def analytics_metrics(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return kpis.analytics_metrics(t.transactions, t.deliveries, t.inventory, t.products)


def dashboard_kpis(spark: SparkSession, path: str, as_of: str = "2024-12-31") -> DataFrame:
    t = Tables(spark, path)
    return kpis.dashboard_kpis(t.transactions, t.inventory, t.products, t.deliveries, as_of)


def recent_transactions(spark: SparkSession, path: str, n: int = 30) -> DataFrame:
    return sales.recent_transactions(Tables(spark, path).transactions, n)


def formatted_daily_report(spark: SparkSession, path: str, currency: str = "USD") -> DataFrame:
    t = Tables(spark, path)
    return kpis.formatted_daily_report(t.transactions, t.deliveries, currency)


def demand_effects(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.demand_effects(t.transactions, t.promotions, t.weather)


def waste_report(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return sales.waste_report(t.transactions, t.products)
