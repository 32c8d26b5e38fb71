"""Cleaning of the raw tables: repeats, nulls, outliers, ranges and signs.

NaN and infinities in measures are treated as nulls throughout.

Medians are exact (linear interpolation) and computed with the distributed
``exact_quantiles``; the few fitted numbers (one median, mean or deviation
per column) are the only values brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.quantiles import exact_quantiles
from larder.functions.stats import finite
from larder.operators.common import deduplicated


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) rows for the given numeric columns."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), finite(c).alias("value"))
        for c in cols])))


def column_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (one fitted number each)."""
    med = exact_quantiles(_long_form(df, cols), ["column"], "value", [0.5], prefix="m")
    got = {r["column"]: r["m0"] for r in med.collect()}
    return {c: got.get(c) for c in cols}


def fill_with(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls of each column by its fitted value, as double."""
    return df.withColumns({c: F.coalesce(finite(c), F.lit(v).cast("double"))
                           for c, v in values.items()})


def clean_products(products: DataFrame) -> DataFrame:
    """Repeats dropped, median fill, sequential |z| < 3 filter, absolute values."""
    cols = ["unit_price", "unit_weight", "shelf_life_days", "reorder_point",
            "safety_stock", "lead_time_days"]
    base = fill_with(deduplicated(products), column_medians(deduplicated(products), cols))
    base = base.persist()
    kept = base
    for c in cols:
        st = kept.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        if st["s"] is not None and st["s"] != 0:
            kept = kept.where(F.abs((F.col(c) - F.lit(st["m"])) / F.lit(st["s"])) < 3)
    out = kept.withColumns({c: F.abs(F.col(c)) for c in cols})
    return out.select("product_id", "sku", "name", "category", "supplier_id", *cols, "updated_at")


def clean_locations(locations: DataFrame) -> DataFrame:
    """Repeats dropped, median fill, coordinates clipped, capacity made non-negative."""
    base = deduplicated(locations)
    filled = fill_with(base, column_medians(base, ["latitude", "longitude", "capacity"]))
    return filled.select(
        "location_id", "name", "type",
        F.least(F.greatest("latitude", F.lit(-90.0)), F.lit(90.0)).alias("latitude"),
        F.least(F.greatest("longitude", F.lit(-180.0)), F.lit(180.0)).alias("longitude"),
        F.abs("capacity").alias("capacity"))


SUPPLIER_MEASURES = ["lead_time_days", "minimum_order_quantity", "payment_terms_days"]
VEHICLE_MEASURES = ["capacity", "fuel_efficiency", "maintenance_cost_per_km"]


def clean_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Repeats dropped, median fill and absolute values in ``cols``; other columns unchanged."""
    base = deduplicated(df)
    filled = fill_with(base, column_medians(base, cols))
    return filled.withColumns({c: F.abs(F.col(c)) for c in cols})


def clean_suppliers_vehicles(suppliers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Suppliers and vehicles with median fill and absolute values, stacked."""
    s = clean_numeric(suppliers, SUPPLIER_MEASURES).select(
        F.lit("supplier").alias("entity"), F.col("supplier_id").alias("id"),
        *[F.col(c).alias(n) for c, n in zip(SUPPLIER_MEASURES, "abc")])
    v = clean_numeric(vehicles, VEHICLE_MEASURES).select(
        F.lit("vehicle").alias("entity"), F.col("vehicle_id").alias("id"),
        *[F.col(c).alias(n) for c, n in zip(VEHICLE_MEASURES, "abc")])
    return s.unionByName(v)


WEATHER_RANGES = {"temperature": (-50.0, 50.0), "humidity": (0.0, 100.0),
                  "precipitation": (0.0, 1000.0), "wind_speed": (0.0, 200.0)}


def clean_weather(weather: DataFrame) -> DataFrame:
    """Repeats dropped, median fill (before clipping), clip to physical ranges."""
    base = deduplicated(weather)
    filled = fill_with(base, column_medians(base, list(WEATHER_RANGES)))
    return filled.select(
        "date", "location_id",
        *[F.least(F.greatest(c, F.lit(lo)), F.lit(hi)).alias(c)
          for c, (lo, hi) in WEATHER_RANGES.items()],
        "condition", "created_at")


def clean_promotions(promotions: DataFrame) -> DataFrame:
    """Missing impact becomes 1.0; an end before the start becomes start + 1 day."""
    return deduplicated(promotions).select(
        "event_id", "type", "start_date",
        F.when(F.col("end_date") < F.col("start_date"), F.date_add("start_date", 1))
        .otherwise(F.col("end_date")).alias("end_date"),
        "location_id", F.coalesce(finite("impact_factor"), F.lit(1.0)).alias("impact_factor"))


FACT_MEASURES = {"transactions": ["quantity", "price"],
                 "inventory": ["inventory_level", "reorder_point", "safety_stock"],
                 "deliveries": ["distance", "duration"]}


def clean_fact(df: DataFrame, measures: list[str]) -> DataFrame:
    """Repeats dropped, null measures set to 0, measures made non-negative."""
    return deduplicated(df).withColumns(
        {c: F.abs(F.coalesce(finite(c).cast(df.schema[c].dataType), F.lit(0).cast(df.schema[c].dataType))) for c in measures})


def fact_measure_totals(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Row count and measure sums per cleaned fact table."""
    parts = []
    for name, df in cleaned.items():
        ms = FACT_MEASURES[name]
        sums = [F.sum(F.col(c).cast("double")).alias(f"m{i + 1}") for i, c in enumerate(ms)]
        sums += [F.lit(None).cast("double").alias(f"m{i + 1}") for i in range(len(ms), 3)]
        parts.append(df.agg(F.count("*").alias("rows"), *sums)
                     .select(F.lit(name).alias("table_name"), "rows", "m1", "m2", "m3"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CLEAN_FACT_MEASURES_SQL = """
SELECT 'transactions' AS table_name, COUNT(*) AS rows, SUM(abs(COALESCE(quantity, 0)))::DOUBLE AS m1,
  SUM(abs(COALESCE(price, 0))) AS m2, NULL::DOUBLE AS m3 FROM (SELECT DISTINCT * FROM transactions)
UNION ALL
SELECT 'inventory', COUNT(*), SUM(abs(COALESCE(inventory_level, 0)))::DOUBLE, SUM(abs(reorder_point))::DOUBLE,
  SUM(abs(safety_stock))::DOUBLE FROM (SELECT DISTINCT * FROM inventory)
UNION ALL
SELECT 'deliveries', COUNT(*), SUM(abs(COALESCE(distance, 0))), SUM(abs(COALESCE(duration, 0))), NULL
FROM (SELECT DISTINCT * FROM deliveries)
"""


def dedup_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id (redelivered copies are identical)."""
    return transactions.dropDuplicates(["transaction_id"]).select(
        "transaction_id", "product_id", "location_id", "quantity", "price",
        "transaction_type", "ts", "created_at")


UNIQUE_KEYS = {"products": ["product_id"], "suppliers": ["supplier_id"],
               "locations": ["location_id"], "deliveries": ["delivery_id"],
               "inventory": ["product_id", "location_id", "date"],
               "weather": ["location_id", "date"]}


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once, per table, with their extra count."""
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        df = tables[name]
        nn = F.lit(True)
        for k in keys:
            nn = nn & F.col(k).isNotNull()
        parts.append(df.where(nn).groupBy(*keys).agg(F.count("*").alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"),
                             F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
                             .alias("key_text"),
                             "occurrences", (F.col("occurrences") - 1).alias("extra")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in ks)}) AS key_text,
  COUNT(*) AS occurrences, COUNT(*) - 1 AS extra FROM {t}
  WHERE {' AND '.join(f'{k} IS NOT NULL' for k in ks)} GROUP BY {', '.join(ks)} HAVING COUNT(*) > 1"""
    for t, ks in UNIQUE_KEYS.items())
