"""Declared schemas of the raw supply-chain tables and typed readers.

Every table is read with an explicit ``StructType`` rather than an inferred
one, so a file with a drifted schema fails loudly instead of silently changing
types.  Parquet readers prune columns and push filters down on their own; the
readers here only fix the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, I, D, S = LongType(), IntegerType(), DoubleType(), StringType()
TS, DT = TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "products": _s(
        ("product_id", L), ("sku", S), ("name", S), ("category", S),
        ("subcategory", S), ("supplier_id", L), ("unit_price", D),
        ("unit_weight", D), ("shelf_life_days", I), ("reorder_point", I),
        ("safety_stock", I), ("lead_time_days", I), ("order_cost", D),
        ("holding_cost", D), ("decay_rate", D), ("min_quality_threshold", D),
        ("donation_threshold", D), ("created_at", TS), ("updated_at", TS)),
    "suppliers": _s(
        ("supplier_id", L), ("name", S), ("contact_person", S), ("email", S),
        ("phone", S), ("address", S), ("lead_time_days", I),
        ("minimum_order_quantity", I), ("payment_terms_days", I),
        ("created_at", TS)),
    "locations": _s(
        ("location_id", L), ("name", S), ("type", S), ("city", S),
        ("latitude", D), ("longitude", D), ("address", S), ("capacity", I),
        ("operating_hours", _s(("open", S), ("close", S))), ("timezone", S),
        ("created_at", TS)),
    "vehicles": _s(
        ("vehicle_id", L), ("type", S), ("capacity", I),
        ("fuel_efficiency", D), ("maintenance_cost_per_km", D),
        ("driver_id", S), ("status", S), ("home_location_id", L),
        ("created_at", TS)),
    "weather": _s(
        ("date", DT), ("location_id", L), ("temperature", D), ("humidity", D),
        ("precipitation", D), ("wind_speed", D), ("condition", S),
        ("created_at", TS)),
    "promotions": _s(
        ("event_id", L), ("type", S), ("name", S), ("start_date", DT),
        ("end_date", DT), ("location_id", L), ("impact_factor", D),
        ("created_at", TS)),
    "inventory": _s(
        ("date", DT), ("product_id", L), ("location_id", L),
        ("inventory_level", I), ("reorder_point", I), ("safety_stock", I),
        ("incoming", I), ("outgoing", I), ("created_at", TS)),
    "transactions": _s(
        ("transaction_id", L), ("product_id", L), ("location_id", L),
        ("quantity", I), ("price", D), ("transaction_type", S), ("ts", TS),
        ("weather_conditions", S), ("economic_indicators", S),
        ("created_at", TS)),
    "deliveries": _s(
        ("delivery_id", L), ("route_id", L), ("date", DT), ("vehicle_id", L),
        ("pickup_location_id", L), ("delivery_location_id", L),
        ("demand_units", I), ("distance", D), ("duration", D), ("status", S),
        ("window_start", TS), ("window_end", TS), ("created_at", TS),
        ("updated_at", TS)),
    "routes": _s(
        ("route_id", L), ("vehicle_id", L), ("depot_location_id", L),
        ("route_date", DT), ("status", S), ("store_ids", S),
        ("stop_status", ArrayType(S, True)), ("planned_distance_km", D),
        ("actual_distance_km", D), ("estimated_minutes", I),
        ("actual_minutes", I), ("start_time", TS), ("end_time", TS),
        ("created_at", TS)),
    "messages": _s(
        ("message_id", S), ("msg_type", S), ("priority", I), ("sent_at", TS),
        ("received_at", TS), ("body", S)),
    "app_logs": _s(
        ("log_id", L), ("ts", TS), ("level", S), ("module", S),
        ("endpoint", S), ("status_code", I), ("response_time_ms", D),
        ("user_name", S), ("action", S), ("details", S), ("message", S)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Text columns that carry JSON documents, per table.
JSON_COLUMNS: dict[str, tuple[str, ...]] = {
    "transactions": ("weather_conditions", "economic_indicators"),
    "routes": ("store_ids",),
    "messages": ("body",),
    "app_logs": ("details",),
}

# Column that records when a row last changed, per table.
CHANGE_COLUMNS: dict[str, str] = {
    "products": "updated_at",
    "transactions": "created_at",
    "inventory": "created_at",
    "weather": "created_at",
    "deliveries": "updated_at",
}


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(path, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, p).inventory``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, path: str,
                names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """All raw tables of a folder as a ``{name: DataFrame}`` mapping."""
    return {n: read_table(spark, path, n) for n in names}
