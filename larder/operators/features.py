"""Feature tables for models: calendar parts, lags, rolling windows, enrichment,
scaling and encodings.

Lags and rolling windows are row based (the n-th previous row of the same
series, not the n-th previous calendar day), and always partitioned by the
series key over daily rows, so a window partition is one series.
Scalers and encoders are fitted with one aggregation each; their parameters
are a handful of numbers and levels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import norm_title
from larder.operators.common import deduplicated, latest_catalogue, sales_lines
from larder.operators.sales import holiday_days

def _strict(fn, col: str, rows: int, w) -> F.Column:
    frame = w.rowsBetween(-(rows - 1), 0)
    return F.when(F.count(col).over(frame) == rows, fn(col).over(frame))


def sales_feature_table(transactions: DataFrame, products: DataFrame, weather: DataFrame,
                        promotions: DataFrame) -> DataFrame:
    """Daily sales per (product, location) with calendar, lags, rolling stats, enrichment."""
    keys = ["product_id", "location_id"]
    daily = (sales_lines(transactions)
             .where(F.col("product_id").isNotNull() & F.col("location_id").isNotNull())
             .groupBy(*keys, F.to_date("ts").alias("day")).agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy(*keys).orderBy("day")
    feats = daily.select(
        *keys, "day", "quantity", F.year("day").alias("year"), F.month("day").alias("month"),
        F.weekday("day").alias("weekday"),
        F.lag("quantity", 1).over(w).alias("lag1"), F.lag("quantity", 7).over(w).alias("lag7"),
        F.lag("quantity", 30).over(w).alias("lag30"),
        _strict(F.avg, "quantity", 7, w).alias("roll7_mean"),
        _strict(F.stddev_samp, "quantity", 7, w).alias("roll7_std"))
    cat = latest_catalogue(products, "category", "unit_price")
    temp = (weather.groupBy(F.col("date").alias("day"), "location_id")
            .agg(F.avg("temperature").alias("temperature")))
    events = (promotions.where(F.col("location_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy("location_id", F.col("start_date").alias("day"))
              .agg(F.max(F.coalesce("impact_factor", F.lit(1.0))).alias("_f")))
    return (feats.join(cat, "product_id", "left")
            .join(temp, ["day", "location_id"], "left")
            .join(events, ["location_id", "day"], "left")
            .select(*keys, "day", "quantity", "year", "month", "weekday", "lag1", "lag7", "lag30",
                    "roll7_mean", "roll7_std", "category", "unit_price", "temperature",
                    F.col("_f").isNotNull().alias("has_event"),
                    F.coalesce("_f", F.lit(1.0)).alias("event_factor")))


def inventory_feature_table(inventory: DataFrame) -> DataFrame:
    """Daily stock rows per (product, location) with cover ratio, flags, lags and rolling stats.

    The rows are clustered once by (product, location); the per-day pick of
    the largest level and the series windows both reuse that clustering.
    """
    keys = ["product_id", "location_id"]
    inv = (deduplicated(inventory).where(F.col("inventory_level").isNotNull())
           .repartition(*keys))
    day = (inv.groupBy(*keys, "date")
           .agg(F.max_by(F.struct("inventory_level", "reorder_point", "safety_stock"),
                         F.struct("inventory_level", "reorder_point", "safety_stock")).alias("_r"))
           .select(*keys, "date", F.col("_r.inventory_level").alias("level"),
                   F.col("_r.reorder_point").alias("rop"), F.col("_r.safety_stock").alias("ss")))
    w = Window.partitionBy(*keys).orderBy("date")
    return day.select(
        *keys, "date", "level", F.weekday("date").alias("weekday"),
        F.try_divide(F.col("level").cast("double"), F.when(F.col("rop") != 0, F.col("rop")))
        .alias("days_of_inventory"),
        (F.col("level") < F.col("ss")).cast("int").alias("stockout_flag"),
        F.lag("level", 1).over(w).alias("lag1"), F.lag("level", 7).over(w).alias("lag7"),
        _strict(F.avg, "level", 7, w).alias("roll7_mean"),
        _strict(F.stddev_samp, "level", 7, w).alias("roll7_std"))


def fit_scaler(df: DataFrame, col: str) -> dict[str, float | None]:
    """Mean, population std, min and max of a column over its non-null values."""
    r = df.agg(F.avg(col).alias("mean"), F.stddev_pop(col).alias("std"),
               F.min(col).alias("min"), F.max(col).alias("max")).first()
    return r.asDict()


def apply_scaling(col: str, p: dict) -> tuple[F.Column, F.Column]:
    """z-score (0 when std is 0) and min-max (0 when max = min); nulls stay null."""
    x = F.col(col)
    std, lo, hi = p["std"], p["min"], p["max"]
    z = (x - F.lit(p["mean"])) / F.lit(std) if std else F.lit(0.0)
    mm = (x - F.lit(lo)) / F.lit(hi - lo) if (lo is not None and hi != lo) else F.lit(0.0)
    return F.when(x.isNotNull(), z), F.when(x.isNotNull(), mm)


def scale_encode_features(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scaled temperature and encoded condition; returns (features, fitted parameters)."""
    spark = weather.sparkSession
    base = deduplicated(weather)
    cond = F.coalesce(norm_title("condition"), F.lit("Unknown"))
    p = fit_scaler(base, "temperature")
    levels = base.select(F.array_sort(F.collect_set(cond)).alias("levels"))
    z, mm = apply_scaling("temperature", p)
    onehot = F.transform("levels", lambda v: (v == F.col("condition")).cast("int"))
    feats = (base.withColumn("condition", cond).withColumn("levels", levels.scalar())
             .select("date", "location_id", z.alias("temperature_z"), mm.alias("temperature_mm"), "condition",
                     (F.array_position("levels", F.col("condition")) - 1).cast("int").alias("code"), onehot.alias("onehot"),
                     F.slice(onehot, 2, F.greatest(F.size("levels"), F.lit(1))).alias("dummies")))
    scaler = [("scaler", "temperature", k, float(v) if v is not None else None, None) for k, v in p.items()]
    params = (spark.createDataFrame(scaler, "kind string, feature string, name string, value double, level string")
              .unionByName(levels.select(F.posexplode("levels").alias("value", "level")).select(
                  F.lit("encoder").alias("kind"), F.lit("condition").alias("feature"), F.lit("level").alias("name"),
                  F.col("value").cast("double"), "level")))
    return feats, params


def demand_features(transactions: DataFrame, weather: DataFrame,
                    promotions: DataFrame) -> DataFrame:
    """Daily product demand with calendar, cyclic, weather, holiday, lag and rolling features."""
    daily = (sales_lines(transactions).where(F.col("product_id").isNotNull())
             .groupBy("product_id", F.to_date("ts").alias("day"))
             .agg(F.sum("quantity").alias("demand")))
    wx = (weather.groupBy(F.col("date").alias("day"))
          .agg(F.avg(F.when(F.col("temperature").between(-50, 50), F.col("temperature")))
               .alias("temperature"),
               F.avg(F.when(F.col("precipitation").between(0, 1000), F.col("precipitation")))
               .alias("precipitation")))
    hol = holiday_days(promotions).withColumn("_hol", F.lit(1))
    w = Window.partitionBy("product_id").orderBy("day")

    def roll(n):
        return F.avg("demand").over(w.rowsBetween(-(n - 1), 0))

    wd = F.weekday("day").cast("double")
    x = daily.join(wx, "day", "left").join(hol, "day", "left")
    return x.select(
        "product_id", "day", "demand",
        F.weekday("day").isin(5, 6).cast("int").alias("is_weekend"),
        F.coalesce("_hol", F.lit(0)).cast("int").alias("is_holiday"),
        F.sin(2 * math.pi * wd / 7).alias("wd_sin"), F.cos(2 * math.pi * wd / 7).alias("wd_cos"),
        F.sin(2 * math.pi * F.month("day") / 12).alias("m_sin"),
        "temperature", (F.col("temperature") * F.col("temperature")).alias("temp_sq"),
        "precipitation",
        *[F.lag("demand", n).over(w).alias(f"lag{n}") for n in (1, 7, 14, 30)],
        roll(7).alias("roll7_mean"), roll(14).alias("roll14_mean"), roll(30).alias("roll30_mean"))


DEMAND_FEATURE_COLUMNS = ["is_weekend", "is_holiday", "wd_sin", "wd_cos", "m_sin", "temperature",
                          "temp_sq", "precipitation", "lag1", "lag7", "lag14", "lag30",
                          "roll7_mean", "roll14_mean", "roll30_mean"]
