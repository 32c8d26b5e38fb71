"""Text search over stock items and routes.

The text searched for is taken literally and without regard to case.  Every
match is returned with its position in the chosen order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import norm_lower, norm_title
from larder.operators.common import global_positions, latest_catalogue
from larder.operators.inventory import stock_items


def holds_text(query: str, *columns: str) -> Column:
    """Whether ``query`` stands anywhere in one of ``columns``, ignoring case."""
    found = F.lit(False)
    for c in columns:
        found = found | F.coalesce(F.contains(F.lower(c), F.lower(F.lit(query))), F.lit(False))
    return found


def _ordered(column: str, order: str) -> Column:
    column = {"date": "route_date"}.get(column, column)
    if order not in ("asc", "desc"):
        raise ValueError(f"order must be asc or desc, not {order!r}")
    return F.col(column).desc_nulls_last() if order == "desc" else F.col(column).asc_nulls_last()


def search_items(inventory: DataFrame, products: DataFrame, query: str = "food", category: str = "", status: str = "",
                 sort_by: str = "name", order: str = "asc") -> DataFrame:
    """Current stock items whose name, sku, category or subcategory holds ``query``."""
    items = stock_items(inventory).join(latest_catalogue(products, "name", "sku", "category", "subcategory"), "product_id", "left")
    if query:
        items = items.where(holds_text(query, "name", "sku", "category", "subcategory"))
    for column, wanted in (("category", category), ("status", status)):
        if wanted:
            items = items.where(norm_lower(column) == norm_lower(F.lit(wanted)))
    shown = items.select("product_id", "location_id", "name", norm_title("category").alias("category"), "status", "inventory_level")
    return (global_positions(shown, _ordered(sort_by, order), F.col("product_id").asc(), F.col("location_id").asc())
            .select("position", *shown.columns))


def search_routes(routes: DataFrame, locations: DataFrame, query: str = "distribution", status: str = "completed",
                  start: str = "2024-01-01", end: str = "2024-12-31", sort_by: str = "route_date", order: str = "desc") -> DataFrame:
    """Routes whose depot's name or city holds ``query``, by status and date; empty values filter nothing."""
    found = routes
    if start:
        found = found.where(F.col("route_date") >= F.lit(start).cast("date"))
    if end:
        found = found.where(F.col("route_date") <= F.lit(end).cast("date"))
    if status:
        found = found.where(norm_lower("status") == norm_lower(F.lit(status)))
    if query:
        depots = locations.where(holds_text(query, "name", "city")).select(F.col("location_id").alias("depot_location_id"))
        found = found.join(depots, "depot_location_id", "left_semi")
    shown = found.select("route_id", "depot_location_id", "route_date", norm_lower("status").alias("status"))
    return global_positions(shown, _ordered(sort_by, order), F.col("route_id").asc()).select("position", *shown.columns)
