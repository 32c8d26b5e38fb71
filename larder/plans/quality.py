"""Cleaning, validation and data-quality jobs over the raw tables of a folder.

Jobs with side outputs (cleaned tables, quarantined rows) write them under
``out_dir``, which defaults to a fresh folder below the cluster's shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import catalog, cleaning, quality
from larder.session import join_path, run_dir
from larder.sources.tables import Tables


def clean_products(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_products(Tables(spark, path).products)


def clean_locations(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_locations(Tables(spark, path).locations)


def clean_suppliers_vehicles(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return cleaning.clean_suppliers_vehicles(t.suppliers, t.vehicles)


def clean_weather(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_weather(Tables(spark, path).weather)


def clean_promotions(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.clean_promotions(Tables(spark, path).promotions)


def clean_fact_measures(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three fact tables, write them, and report counts and sums of what was written."""
    t = Tables(spark, path)
    out_dir = out_dir or run_dir(spark, "clean_fact_measures")
    written = {}
    for name, measures in cleaning.FACT_MEASURES.items():
        target = join_path(out_dir, name)
        cleaning.clean_fact(t.get(name), measures).write.mode("overwrite").parquet(target)
        written[name] = spark.read.parquet(target)
    return cleaning.fact_measure_totals(written)


def dedup_transactions(spark: SparkSession, path: str) -> DataFrame:
    return cleaning.dedup_transactions(Tables(spark, path).transactions)


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return cleaning.duplicate_keys({n: t.get(n) for n in cleaning.UNIQUE_KEYS})


def _tables(spark, path, names):
    t = Tables(spark, path)
    return {n: t.get(n) for n in names}


def validate_tables(spark: SparkSession, path: str) -> DataFrame:
    return quality.validate_tables(_tables(spark, path, quality.VALIDATED_TABLES))


def violating_rows(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Offending rows per rule, written to a quarantine table and returned from it."""
    rows = quality.violating_rows(_tables(spark, path, quality.VALIDATED_TABLES))
    target = join_path(out_dir or run_dir(spark, "violating_rows"), "quarantine")
    rows.write.mode("overwrite").partitionBy("table_name").parquet(target)
    return spark.read.parquet(target).select("table_name", "rule", "column", "row_json")


def referential_integrity(spark: SparkSession, path: str) -> DataFrame:
    names = {r[0] for r in quality.RELATIONS} | {r[2] for r in quality.RELATIONS}
    return quality.referential_integrity(_tables(spark, path, tuple(names)))


def validate_schema_rules(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return quality.validate_schema_rules(t.suppliers, t.vehicles, t.deliveries)


def record_validation(spark: SparkSession, path: str) -> DataFrame:
    return quality.record_validation(Tables(spark, path).deliveries)


QUALITY_TABLES = ("transactions", "inventory", "weather", "deliveries")


def quality_metrics(spark: SparkSession, path: str) -> DataFrame:
    return quality.quality_metrics(_tables(spark, path, QUALITY_TABLES))


def quality_alerts(spark: SparkSession, path: str, score_threshold: float = 0.995,
                   null_share_limit: float = 0.01) -> DataFrame:
    tables = _tables(spark, path, QUALITY_TABLES)
    metrics = quality.quality_metrics(tables)
    return quality.quality_alerts(metrics, tables, score_threshold, null_share_limit)


def validation_summary(spark: SparkSession, path: str) -> DataFrame:
    tables = _tables(spark, path, quality.VALIDATED_TABLES)
    return quality.validation_summary(quality.validate_tables(tables), tables)


def mask_sensitive(spark: SparkSession, path: str) -> DataFrame:
    return quality.mask_sensitive(Tables(spark, path).suppliers)


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    return quality.column_profile(
        _tables(spark, path, ("transactions", "inventory", "weather", "deliveries", "products")))


def impute_missing(spark: SparkSession, path: str, strategy: str = "median") -> DataFrame:
    return quality.impute_missing(Tables(spark, path).weather, strategy)


def schema_diff(spark: SparkSession, path: str) -> DataFrame:
    """Missing tables and missing, extra or retyped columns against the declared schemas."""
    return catalog.schema_diff_frame(spark, path)


def data_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Type, schema status, key role and observed null / distinct / repeated-key counts per column."""
    return catalog.data_dictionary(spark, path)


def required_tables(spark: SparkSession, path: str) -> DataFrame:
    """Whether each declared table exists with all its columns, and its row count."""
    return catalog.required_tables(spark, path)
