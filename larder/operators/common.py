"""Canonical views over the raw tables that most jobs share.

These fix, in one place, how dirty input is read: which transactions are sales
lines, how redelivered copies collapse, which catalogue row is current, which
stock row is current and which coordinates of a location are trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import valid_coordinates
from larder.functions.text import norm_lower, title_or_unknown


def sales_lines(transactions: DataFrame) -> DataFrame:
    """Sales transactions once per transaction_id, with a quantity.

    The type is compared trimmed and lower-cased; returns (negative
    quantities) stay as they are.  Redelivered copies are identical, so the
    de-duplication keeps any one of them; filtering first keeps the shuffle
    small.
    """
    return (transactions
            .where((norm_lower("transaction_type") == "sale") & F.col("quantity").isNotNull())
            .dropDuplicates(["transaction_id"]))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Total sold quantity per calendar day of ``ts``."""
    return (lines.groupBy(F.to_date("ts").alias("day"))
            .agg(F.sum("quantity").alias("quantity")))


def unique_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries once per delivery_id (rows sharing an id are copies)."""
    return deliveries.dropDuplicates(["delivery_id"])


def latest_catalogue(products: DataFrame, *columns: str) -> DataFrame:
    """Current catalogue row per product: latest updated_at, then highest price.

    Pass the attribute ``columns`` a job needs: only those (and the ordering
    columns) are read from the scan, instead of every catalogue column.
    """
    cols = list(columns) or [c for c in products.columns if c != "product_id"]
    return (products.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.max_by(F.struct(*cols), F.struct("updated_at", "unit_price")).alias("_r"))
            .select("product_id", "_r.*"))


def product_categories(products: DataFrame) -> DataFrame:
    """product_id -> trimmed, title-cased category of the current row ('Unknown' if missing)."""
    return latest_catalogue(products, "category").select(
        "product_id", title_or_unknown("category").alias("category"))


def location_coordinates(locations: DataFrame) -> DataFrame:
    """Trusted coordinates per location: the valid row with the smallest latitude."""
    return (locations.where(valid_coordinates("latitude", "longitude")
                            & F.col("location_id").isNotNull())
            .groupBy("location_id")
            .agg(F.min(F.struct("latitude", "longitude")).alias("_c"))
            .select("location_id", F.col("_c.latitude").alias("lat"),
                    F.col("_c.longitude").alias("lon")))


def current_stock(inventory: DataFrame, clamp_negative: bool = True) -> DataFrame:
    """Stock row at the latest date per (product, location).

    Null levels count as 0; with ``clamp_negative`` negative levels count as 0
    as well.  Among rows of that date the largest level wins.  Returns
    product_id, location_id, date, level, reorder_point, safety_stock.
    """
    lvl = F.coalesce(F.col("inventory_level"), F.lit(0))
    if clamp_negative:
        lvl = F.greatest(lvl, F.lit(0))
    return (inventory.withColumn("_lvl", lvl)
            .groupBy("product_id", "location_id")
            .agg(F.max_by(F.struct("date", "_lvl", "reorder_point", "safety_stock"),
                          F.struct("date", "_lvl", "reorder_point", "safety_stock")).alias("_r"))
            .select("product_id", "location_id", F.col("_r.date").alias("date"),
                    F.col("_r._lvl").alias("level"),
                    F.col("_r.reorder_point").alias("reorder_point"),
                    F.col("_r.safety_stock").alias("safety_stock")))


def stock_position(inventory: DataFrame) -> DataFrame:
    """Per product: the sum over locations of current (non-negative) levels."""
    return (current_stock(inventory).groupBy("product_id")
            .agg(F.sum("level").cast("long").alias("position")))


def daily_demand(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Summed sales quantity per ``keys`` and day (null keys dropped)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (lines.where(cond).groupBy(*keys, F.to_date("ts").alias("day"))
            .agg(F.sum("quantity").alias("demand")))


def demand_stats(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: days sold, mean and sample deviation of daily demand."""
    return (daily_demand(lines, keys).groupBy(*keys)
            .agg(F.count("*").alias("days"),
                 F.avg("demand").alias("mean_daily"),
                 F.stddev_samp("demand").alias("std_daily")))


def deduplicated(df: DataFrame) -> DataFrame:
    """Exact repeated rows removed."""
    return df.dropDuplicates()


def global_positions(df: DataFrame, *order: F.Column, name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without a one-partition window.

    The rows are range-partitioned by the sort; each partition's row count
    gives its offset (a table with one row per partition), and a row's
    position is its partition offset plus its index inside the partition.
    """
    ranked = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    sizes = ranked.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (ranked.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce("_off", F.lit(0))
                        + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)) + 1)
            .drop("_pid", "_mid", "_off"))
