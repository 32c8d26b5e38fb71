"""Reports across the business: weather, leaderboards and a scorecard per product and store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import Z_95
from larder.functions.text import norm_title
from larder.operators.common import current_stock, daily_demand, deduplicated, latest_catalogue, sales_lines
from larder.operators.deliveries import lane_performance, vehicle_performance
from larder.operators.expiry import stock_lots
from larder.operators.inventory import inventory_summary
from larder.operators.policy import one_day_stockout, yearly_turnover
from larder.operators.sales import location_performance, product_performance

EXPIRING_DAYS = 7


def weather_report(weather: DataFrame, days: int = 30) -> DataFrame:
    """Readings and mean, lowest and highest temperature per condition, recently and overall.

    A row without a condition covers all readings of its period.  Temperatures
    outside [-50, 50] are sensor faults: they count as readings only.
    """
    newest = weather.select(F.max("date")).scalar()
    readings = deduplicated(weather).select(
        F.coalesce(F.col("date") > F.date_sub(newest, days), F.lit(False)).alias("is_recent"),
        F.coalesce(norm_title("condition"), F.lit("Unknown")).alias("condition"),
        F.when(F.col("temperature").between(-50, 50), F.col("temperature")).alias("t"))
    periods = F.when(F.col("is_recent"), F.array(F.lit("recent"), F.lit("all"))).otherwise(F.array(F.lit("all")))
    return (readings.select(F.explode(periods).alias("period"), "condition", "t")
            .groupingSets([["period", "condition"], ["period"]], "period", "condition")
            .agg(F.count("*").alias("readings"), F.avg("t").alias("mean_temperature"),
                 F.min("t").alias("min_temperature"), F.max("t").alias("max_temperature")))


@dataclass(frozen=True)
class Ranking:
    """The first ``length`` rows of ``source`` by ``measure``, the largest first unless ``smallest_first``."""
    name: str
    source: str
    measure: str
    length: int
    smallest_first: bool = False


DEFAULT_RANKINGS = (
    Ranking("products_by_quantity", "products", "quantity_sum", 5),
    Ranking("locations_by_quantity", "locations", "quantity_sum", 5),
    Ranking("products_by_stockout", "product_stock", "stockout_rate", 10),
    Ranking("locations_by_stock", "location_stock", "mean_level", 10),
    Ranking("lanes_by_duration", "lanes", "mean_duration", 10),
    Ranking("vehicles_by_trips", "vehicles", "trips", 10),
    Ranking("vehicles_by_short_duration", "vehicles", "mean_duration", 5, smallest_first=True),
)


def top_performers(transactions: DataFrame, inventory: DataFrame, deliveries: DataFrame, vehicles: DataFrame,
                   rankings: tuple[Ranking, ...] = DEFAULT_RANKINGS) -> DataFrame:
    """Leaderboards of products, locations, lanes and vehicles; ties go to the smaller id."""
    stock = inventory_summary(inventory)
    sources = {
        "products": (product_performance(transactions), "product_id"),
        "locations": (location_performance(transactions), "location_id"),
        "product_stock": (stock.where("scope = 'product'"), "key_id"),
        "location_stock": (stock.where("scope = 'location'"), "key_id"),
        "lanes": (lane_performance(deliveries), "pickup_location_id"),
        "vehicles": (vehicle_performance(deliveries, vehicles), "vehicle_id"),
    }
    out = None
    for r in rankings:
        df, key = sources[r.source]
        to_id = F.col("delivery_location_id") if r.source == "lanes" else F.lit(None)
        value = F.col("value").asc() if r.smallest_first else F.col("value").desc()
        best = (df.select(F.col(key).alias("id"), to_id.cast("long").alias("to_id"), F.round(F.col(r.measure).cast("double"), 6).alias("value"))
                .where(F.col("id").isNotNull() & F.col("value").isNotNull())
                .orderBy(value, "id", "to_id").limit(r.length))
        # One task numbers the few rows that are left.
        part = best.select(F.lit(r.name).alias("ranking"), F.row_number().over(Window.orderBy(value, "id", "to_id")).alias("rank"), "id", "to_id", "value")
        out = part if out is None else out.unionByName(part)
    return out


def product_store_scorecard(transactions: DataFrame, inventory: DataFrame, products: DataFrame, weather: DataFrame,
                            start: str = "2024-01-01", end: str = "2024-12-31", z: float = Z_95) -> DataFrame:
    """Demand in a period, stock policy and stock at risk for every product sold at every store."""
    keys = ["product_id", "location_id"]
    # Copies of a sale are identical, so the period is cut before they are removed.
    sold = sales_lines(transactions.where(F.to_date("ts").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    month = F.month("day")
    demand = daily_demand(sold, keys).groupBy(*keys).agg(
        F.sum("demand").cast("long").alias("total"), F.avg("demand").alias("mean_daily"), F.stddev_samp("demand").alias("std_daily"),
        F.avg(F.when(month.isin(6, 7, 8), F.col("demand"))).alias("summer_mean"),
        F.avg(F.when(month.isin(12, 1, 2), F.col("demand"))).alias("winter_mean"))
    stock = current_stock(inventory).select(*keys, F.col("level").cast("long").alias("stock"))
    lots = stock_lots(inventory, products, weather).select(*keys, "days_left", "partner")
    x = (demand.join(stock, keys, "left").join(lots, keys, "left")
         .join(latest_catalogue(products, "lead_time_days"), "product_id", "left"))
    d, s, level = F.col("mean_daily"), F.coalesce("std_daily", F.lit(0.0)), F.col("stock")
    lead = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days").cast("double"))
    safety = z * s * F.sqrt(lead)
    held = F.coalesce(level, F.lit(0)).cast("long")
    return x.select(
        *keys, "total", "mean_daily", "std_daily",
        F.try_divide("summer_mean", d).alias("summer"), F.try_divide("winter_mean", d).alias("winter"), "stock",
        safety.alias("safety_stock"), (d * lead + safety).alias("reorder_point"),
        F.when(level.isNotNull(), one_day_stockout(d, s, level)).alias("stockout_probability"),
        F.when(level.isNotNull(), yearly_turnover(d, level)).alias("turnover"),
        F.when(F.col("days_left") <= EXPIRING_DAYS, held).otherwise(F.lit(0)).cast("long").alias("expiring"),
        F.when(F.col("partner").isNotNull(), held).otherwise(F.lit(0)).cast("long").alias("donatable"))
