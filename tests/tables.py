"""Small raw tables for tests, stated by the columns that matter."""

from __future__ import annotations

import datetime as dt

from larder.sources.tables import SCHEMAS


def table(spark, name, *rows):
    """A raw table of ``rows`` (mappings); columns that a row leaves out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def sales(spark, *rows):
    """Sales from (product, location, day, quantity) at a price of 2."""
    return table(spark, "transactions", *[
        {"transaction_id": i, "product_id": p, "location_id": loc, "quantity": q, "price": 2.0, "transaction_type": "sale",
         "ts": dt.datetime.combine(day, dt.time(12)), "created_at": dt.datetime.combine(day, dt.time(13))}
        for i, (p, loc, day, q) in enumerate(rows)])


def stock(spark, *rows):
    """End-of-day stock from (product, location, day, level, reorder point)."""
    return table(spark, "inventory", *[
        {"product_id": p, "location_id": loc, "date": day, "inventory_level": level, "reorder_point": rop} for p, loc, day, level, rop in rows])
