"""Headline KPI rows that combine sales, stock and delivery aggregates.

Each metric is a one-row aggregate; they are combined with scalar subqueries
(``DataFrame.scalar``) so no join of any kind is needed to put them side by
side, and Catalyst runs each aggregate once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import ntz_lit
from larder.functions import formatting as fmt

from larder.functions.stats import pct_change
from larder.functions.text import norm_lower
from larder.operators.common import (current_stock, latest_catalogue,
                                     sales_lines, unique_deliveries)


def _one_row(spark, **metrics) -> DataFrame:
    return spark.range(1).select(*[m.alias(k) for k, m in metrics.items()])


def stock_value(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Sum of non-negative current level x current unit price (nulls ignored)."""
    prices = latest_catalogue(products, "unit_price")
    cur = current_stock(inventory)
    return (cur.join(prices, "product_id", "left")
            .agg(F.coalesce(F.sum(F.col("level") * F.col("unit_price")), F.lit(0.0)).alias("value")))


def analytics_metrics(transactions: DataFrame, deliveries: DataFrame,
                      inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales, order count, average order value, success rate, turnover."""
    spark = transactions.sparkSession
    lines = sales_lines(transactions).where(F.col("price").isNotNull())
    s = lines.agg(F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("t"),
                  F.count("*").alias("n"))
    d = unique_deliveries(deliveries).agg(
        (F.avg((norm_lower("status") == "completed").cast("double")) * 100.0).alias("r"))
    total = s.select("t").scalar()
    orders = s.select("n").scalar()
    value = stock_value(inventory, products).select("value").scalar()
    return _one_row(spark,
                    total_sales=total, orders=orders,
                    avg_order_value=F.try_divide(total, orders),
                    success_rate=d.select("r").scalar(),
                    inventory_value=value,
                    turnover=F.when(value != 0, F.try_divide(total, value / 2.0)))


def dashboard_kpis(transactions: DataFrame, inventory: DataFrame, products: DataFrame,
                   deliveries: DataFrame, as_of: str | _dt.date = "2024-12-31") -> DataFrame:
    """Sales, stock value and active deliveries as of a date, with 30-day trends."""
    spark = transactions.sparkSession
    day = _dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, _dt.date) else as_of
    end_ts = _dt.datetime.combine(day, _dt.time(23, 59, 59, 999999))
    asof = ntz_lit(end_ts)
    d30 = F.expr("INTERVAL 30 DAYS")
    lines = sales_lines(transactions.where(
        F.col("price").isNotNull() & (F.col("ts") > asof - d30 - d30) & (F.col("ts") <= asof)))
    value = F.col("quantity") * F.col("price")
    s = lines.agg(
        F.coalesce(F.sum(F.when((F.col("ts") > asof - d30) & (F.col("ts") <= asof), value)),
                   F.lit(0.0)).alias("cur"),
        F.coalesce(F.sum(F.when((F.col("ts") > asof - d30 - d30) & (F.col("ts") <= asof - d30),
                                value)), F.lit(0.0)).alias("prev"))
    dl = F.lit(day)
    sv = stock_value(inventory.where(F.col("date") <= dl), products)
    sv_prev = stock_value(inventory.where(F.col("date") <= F.date_sub(dl, 30)), products)
    dv = unique_deliveries(deliveries).where(norm_lower("status") == "in transit")
    act = dv.agg(
        F.count_distinct(F.when((F.col("date") > F.date_sub(dl, 30)) & (F.col("date") <= dl),
                                F.col("delivery_id"))).alias("cur"),
        F.count_distinct(F.when((F.col("date") > F.date_sub(dl, 60))
                                & (F.col("date") <= F.date_sub(dl, 30)),
                                F.col("delivery_id"))).alias("prev"))
    cur, prev = s.select("cur").scalar(), s.select("prev").scalar()
    v, vp = sv.select("value").scalar(), sv_prev.select("value").scalar()
    a, ap = act.select("cur").scalar(), act.select("prev").scalar()
    return _one_row(spark,
                    sales_30d=cur, sales_trend=pct_change(cur, prev),
                    stock_value=v, stock_value_trend=pct_change(v, vp),
                    active_deliveries=a, active_trend=pct_change(a.cast("double"), ap.cast("double")))


def formatted_daily_report(transactions: DataFrame, deliveries: DataFrame,
                           currency: str = "USD") -> DataFrame:
    """Daily sales and delivery figures with display text for a report.

    Revenue as currency, change against the previous sales day as a percent,
    mean delivery distance in m / km and mean delivery time as 1d 2h 3m 4s.
    """
    lines = sales_lines(transactions).where(F.col("price").isNotNull())
    sales_day = (lines.groupBy(F.to_date("ts").alias("day"))
                 .agg(F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    dl = (unique_deliveries(deliveries).groupBy(F.col("date").alias("day"))
          .agg(F.avg(F.when(F.col("distance") >= 0, F.col("distance"))).alias("mean_km"),
               F.avg("duration").alias("mean_hours")))
    w = Window.orderBy("day")  # one row per day
    x = (sales_day.join(dl, "day", "left")
         .withColumn("change_pct", F.try_divide(F.col("revenue") - F.lag("revenue").over(w),
                                                F.abs(F.lag("revenue").over(w))) * 100.0))
    return x.select(
        "day", "revenue", "change_pct", "mean_km", "mean_hours",
        fmt.format_date("day").alias("day_text"),
        fmt.format_currency("revenue", currency).alias("revenue_text"),
        fmt.format_percentage("change_pct").alias("change_text"),
        fmt.format_distance(F.col("mean_km") * 1000.0).alias("distance_text"),
        fmt.format_duration(F.col("mean_hours") * 3600.0).alias("duration_text"))
