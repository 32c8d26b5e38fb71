"""Expiry, freshness and waste decisions for current stock lots.

Quality decays exponentially with age and with distance from ideal storage
conditions.  The day on which quality reaches its minimum is found in closed
form, ceil(ln(q / m) / k), instead of stepping day by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import title_or_unknown
from larder.operators.common import (current_stock, daily_demand,
                                     latest_catalogue, sales_lines)

IDEAL_TEMPERATURE = 4.0
IDEAL_HUMIDITY = 60.0


@dataclass(frozen=True)
class Partner:
    """A donation partner; ``accepts`` None means every category."""
    name: str
    accepts: tuple[str, ...] | None


# Donation partners in order of preference and the categories each accepts.
DEFAULT_PARTNERS = (
    Partner("Food Bank North", ("Food",)),
    Partner("Shelter Kitchen", ("Food", "Beauty")),
    Partner("Reuse Hub", None),
)

# Linear freshness decay per day by category (default 0.1), and the share of
# retail value a donation is worth by category (default 0.6).
CATEGORY_DECAY = {"Food": 0.3, "Beauty": 0.05, "Electronics": 0.02}
DEFAULT_DECAY = 0.1
CATEGORY_DONATION_FACTOR = {"Food": 0.9, "Clothing": 0.7, "Beauty": 0.8, "Books": 0.5}
DEFAULT_DONATION_FACTOR = 0.6


def _lookup(col: F.Column, table: dict[str, float], default: float) -> F.Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v)))
    return expr.otherwise(F.lit(default))


def first_partner(category: F.Column, partners=DEFAULT_PARTNERS) -> F.Column:
    """Name of the first partner accepting the category (a fixed, small list)."""
    expr = None
    for p in partners:
        cond = F.lit(True) if p.accepts is None else category.isin(list(p.accepts))
        expr = F.when(cond, F.lit(p.name)) if expr is None else expr.when(cond, F.lit(p.name))
    return expr


def quality_score(age: F.Column, k: F.Column, temp: F.Column, hum: F.Column) -> F.Column:
    """exp(-k age) exp(-0.1 |T - 4|) exp(-0.05 |H - 60|), clamped to [0, 1]; null if an input is."""
    q = (F.exp(-k * age) * F.exp(-0.1 * F.abs(temp - IDEAL_TEMPERATURE))
         * F.exp(-0.05 * F.abs(hum - IDEAL_HUMIDITY)))
    return F.when(q.isNotNull(), F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0)))


def days_until(q: F.Column, m: F.Column, k: F.Column) -> F.Column:
    """Smallest n >= 1 with q exp(-k n) <= m; 0 if q <= m already; null if k <= 0."""
    n0 = F.greatest(F.lit(1), F.ceil(F.log(q / m) / k).cast("int"))
    fixed = (F.when((n0 > 1) & (q * F.exp(-k * (n0 - 1)) <= m), n0 - 1)
             .when(q * F.exp(-k * n0) > m, n0 + 1).otherwise(n0))
    return (F.when(k.isNull() | (k <= 0), F.lit(None).cast("int"))
            .when(q <= m, F.lit(0)).otherwise(fixed))


def _arrival_dates(inventory: DataFrame) -> DataFrame:
    return (inventory.groupBy("product_id", "location_id")
            .agg(F.max(F.when(F.col("incoming") > 0, F.col("date"))).alias("_last_in"),
                 F.min("date").alias("_first")))


def _day_weather(weather: DataFrame) -> DataFrame:
    return (weather.where(F.col("location_id").isNotNull() & F.col("date").isNotNull())
            .groupBy("location_id", "date")
            .agg(F.max_by(F.struct("temperature", "humidity"), F.struct("created_at", "temperature")).alias("_w"))
            .select("location_id", "date", F.col("_w.temperature").alias("T"),
                    F.col("_w.humidity").alias("H")))


def stock_lots(inventory: DataFrame, products: DataFrame, weather: DataFrame) -> DataFrame:
    """Current stock lots (level > 0) with quality, days_left, expiry and partner."""
    cat = latest_catalogue(products, "category", "decay_rate", "min_quality_threshold",
                           "donation_threshold", "shelf_life_days", "unit_price").select(
        "product_id", title_or_unknown("category").alias("category"), "decay_rate",
        "min_quality_threshold", "donation_threshold", "shelf_life_days", "unit_price")
    lots = (current_stock(inventory).where(F.col("level") > 0)
            .join(_arrival_dates(inventory), ["product_id", "location_id"])
            .join(_day_weather(weather), ["location_id", "date"], "left")
            .join(cat, "product_id", "left"))
    age = F.datediff("date", F.coalesce("_last_in", "_first")).cast("double")
    q = quality_score(age, F.col("decay_rate"), F.coalesce("T", F.lit(IDEAL_TEMPERATURE)),
                      F.coalesce("H", F.lit(IDEAL_HUMIDITY)))
    lots = lots.withColumn("quality", q).withColumn(
        "days_left", days_until(F.col("quality"), F.col("min_quality_threshold"), F.col("decay_rate")))
    return (lots.withColumn("expiry_date", F.date_add("date", F.col("days_left")))
            .withColumn("partner", F.when(F.col("quality") <= F.col("donation_threshold"),
                                          first_partner(F.coalesce("category", F.lit("Unknown"))))))


def predict_expiry(inventory: DataFrame, products: DataFrame, weather: DataFrame) -> DataFrame:
    """Per stock lot: quality now, days until minimum quality, expiry date and donation partner."""
    return stock_lots(inventory, products, weather).select(
        "product_id", "location_id", "quality", "days_left", "expiry_date", "partner")


def waste_actions(inventory: DataFrame, products: DataFrame, weather: DataFrame) -> DataFrame:
    """Action per lot from days left and quality, plus one overall metrics row."""
    lots = stock_lots(inventory, products, weather).where(F.col("days_left").isNotNull()).persist()
    d, q = F.col("days_left"), F.col("quality")
    action = (F.when(d <= 1, F.when(F.col("partner").isNotNull(), "donate").otherwise("discount_50"))
              .when(d <= 7, F.when(q > 0.8, "bundle").otherwise("discount_30"))
              .when(d <= 30, "reduce_order_20"))
    priority = F.when(d <= 1, "high").when(d <= 7, "medium").when(d <= 30, "low")
    per = (lots.where(d <= 30)
           .select(F.lit("lot").alias("scope"), "product_id", "location_id",
                   action.alias("action"), priority.alias("priority")))
    allr = lots.agg(F.count("*").alias("lots"), F.count_if(d <= 7).alias("expiring_7d"),
                    F.count_if(F.col("partner").isNotNull()).alias("donatable"),
                    F.avg("quality").alias("mean_quality")) \
        .select(F.lit("all").alias("scope"), "*")
    return per.unionByName(allr, allowMissingColumns=True)


def freshness_value(lots: DataFrame) -> DataFrame:
    """Linear freshness by category decay and storage condition, and donation value."""
    cat = F.coalesce("category", F.lit("Unknown"))
    factor = (F.when(F.col("T") < 8, 0.8).when(F.col("T") > 25, 1.2).otherwise(1.0))
    rate = _lookup(cat, CATEGORY_DECAY, DEFAULT_DECAY)
    sl = F.col("shelf_life_days").cast("double")
    fresh = 1.0 - rate * factor * F.try_divide(sl - F.col("days_left"), sl)
    lots = lots.withColumn("freshness", F.when(fresh.isNotNull(), F.greatest(F.lit(0.0), fresh)))
    value = (F.abs("unit_price") * F.col("level") * (0.5 + 0.5 * F.col("freshness"))
             * _lookup(cat, CATEGORY_DONATION_FACTOR, DEFAULT_DONATION_FACTOR))
    return lots.withColumn("donation_value", value)


def freshness_donation_value(inventory: DataFrame, products: DataFrame,
                             weather: DataFrame) -> DataFrame:
    """Per stock lot: linear freshness and the value of donating it."""
    return freshness_value(stock_lots(inventory, products, weather)).select(
        "product_id", "location_id", "freshness", "donation_value")


def markdown_decision(inventory: DataFrame, products: DataFrame, weather: DataFrame,
                      transactions: DataFrame) -> DataFrame:
    """Dispose, markdown, markdown the excess over expected demand, or maintain."""
    lots = freshness_value(stock_lots(inventory, products, weather))
    mean_sales = (daily_demand(sales_lines(transactions), ["product_id", "location_id"])
                  .groupBy("product_id", "location_id").agg(F.avg("demand").alias("_d")))
    x = lots.join(mean_sales, ["product_id", "location_id"], "left")
    d = F.col("days_left")
    expected = F.when(d == 0, F.lit(0.0)).otherwise(F.coalesce("_d", F.lit(0.0)) * d)
    x = x.withColumn("expected", expected)
    lvl = F.col("level").cast("double")
    decision = (F.when(d == 0, "dispose").when(F.col("freshness") < 0.3, "markdown")
                .when(F.col("expected") < lvl, "markdown_excess").otherwise("maintain"))
    excess = F.when(decision == "markdown_excess", lvl - F.col("expected")).otherwise(F.lit(0.0))
    return x.select("product_id", "location_id", decision.alias("decision"), "expected",
                    excess.alias("excess"))


def lot_history(inventory: DataFrame, products: DataFrame, weather: DataFrame,
                transactions: DataFrame) -> DataFrame:
    """Every stock row as a lot snapshot with features and an expires-before-sold label.

    Used to train the expiry classifier: age counts from the latest arrival
    on or before that day (a per-series running max), and the label says
    whether the stock would outlive its quality at the location's mean daily
    sales.
    """
    inv = (inventory.where(F.col("inventory_level") > 0)
           .dropDuplicates(["product_id", "location_id", "date"]))
    w = (Window.partitionBy("product_id", "location_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    inv = (inv.withColumn("_last_in", F.max(F.when(F.col("incoming") > 0, F.col("date"))).over(w))
           .withColumn("_first", F.min("date").over(w)))
    cat = latest_catalogue(products, "category", "decay_rate", "min_quality_threshold",
                           "shelf_life_days").select(
        "product_id", title_or_unknown("category").alias("category"), "decay_rate",
        "min_quality_threshold", "shelf_life_days")
    sales = (daily_demand(sales_lines(transactions), ["product_id", "location_id"])
             .groupBy("product_id", "location_id").agg(F.avg("demand").alias("mean_sales")))
    x = (inv.join(_day_weather(weather), ["location_id", "date"], "left")
         .join(cat, "product_id").join(sales, ["product_id", "location_id"], "left"))
    age = F.datediff("date", F.coalesce("_last_in", "_first")).cast("double")
    t = F.coalesce("T", F.lit(IDEAL_TEMPERATURE))
    h = F.coalesce("H", F.lit(IDEAL_HUMIDITY))
    x = (x.withColumn("age", age)
         .withColumn("temp_dev", F.abs(t - IDEAL_TEMPERATURE))
         .withColumn("humidity_dev", F.abs(h - IDEAL_HUMIDITY))
         .withColumn("quality", quality_score(F.col("age"), F.col("decay_rate"), t, h))
         .withColumn("days_left", days_until(F.col("quality"), F.col("min_quality_threshold"),
                                             F.col("decay_rate")))
         .withColumn("shelf_fraction", F.try_divide(F.col("age"),
                                                    F.col("shelf_life_days").cast("double")))
         .withColumn("mean_sales", F.coalesce("mean_sales", F.lit(0.0)))
         .withColumn("level", F.col("inventory_level").cast("double")))
    label = (F.col("days_left") * F.col("mean_sales") < F.col("level")).cast("double")
    return (x.where(F.col("days_left").isNotNull() & F.col("decay_rate").isNotNull())
            .withColumn("will_expire", label))
