"""Delivery, distance and route jobs over the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import deliveries, routes
from larder.sources.tables import Tables


def delivery_summary(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.delivery_summary(Tables(spark, path).deliveries)


def vehicle_performance(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return deliveries.vehicle_performance(t.deliveries, t.vehicles)


def lane_performance(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.lane_performance(Tables(spark, path).deliveries)


def delivery_daily_performance(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.delivery_daily_performance(Tables(spark, path).deliveries)


def delivery_distance(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return deliveries.delivery_distance(t.deliveries, t.locations)


def histogram_bins(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.histogram_bins(Tables(spark, path).deliveries)


def delivery_feature_table(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return deliveries.delivery_feature_table(t.deliveries, t.vehicles, t.locations)


def distance_matrix_nearest(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    return routes.distance_matrix_nearest(Tables(spark, path).locations, k)


def assign_capacity_sweep(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return routes.assign_capacity_sweep(t.deliveries, t.locations)


def sequence_routes_greedy(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return routes.sequence_routes_greedy(t.deliveries, t.locations)


def route_legs_cost(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return routes.route_legs_cost(t.routes, t.locations, t.vehicles, t.deliveries)


def route_status_efficiency(spark: SparkSession, path: str) -> DataFrame:
    return routes.route_status_efficiency(Tables(spark, path).routes)


def route_stats_by_status(spark: SparkSession, path: str) -> DataFrame:
    return routes.route_stats_by_status(Tables(spark, path).routes)


def delivery_network(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.delivery_network(Tables(spark, path).deliveries)


def delivery_box_stats(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.delivery_box_stats(Tables(spark, path).deliveries)


def delivery_urgency(spark: SparkSession, path: str) -> DataFrame:
    return deliveries.delivery_urgency(Tables(spark, path).deliveries)


def delivery_window_check(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return routes.delivery_window_check(t.deliveries, t.locations)


def fleet_kpis(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return routes.fleet_kpis(t.routes, t.deliveries)


def route_stops_map(spark: SparkSession, path: str) -> DataFrame:
    """Every route's depot and stop points in visiting order with legs and deliveries served."""
    t = Tables(spark, path)
    return routes.route_stops_map(t.routes, t.locations, t.deliveries)
