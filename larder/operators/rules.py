"""Checks that users state as data: named conditions over the columns of a table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


class RowRule(NamedTuple):
    """Rows of ``table_name`` should meet ``condition``, an SQL expression."""
    rule: str
    level: str
    table_name: str
    condition: str


DEFAULT_RULES = (
    RowRule("safety_within_reorder", "WARNING", "inventory", "safety_stock <= reorder_point"),
    RowRule("updated_after_created", "ERROR", "products", "updated_at >= created_at"),
    RowRule("ends_after_start", "ERROR", "routes", "end_time >= start_time"),
    RowRule("ingested_after_event", "ERROR", "transactions", "created_at >= ts"),
)


def custom_rules(tables: dict[str, DataFrame], rules=DEFAULT_RULES) -> DataFrame:
    """Rows that pass, fail or leave undecided each rule; one scan per table.

    Raises before any data is read if a name repeats, a table or column is
    unknown, or a condition is neither true nor false.
    """
    rules = [RowRule(*r) for r in rules]
    names = [r.rule for r in rules]
    if repeated := sorted({n for n in names if names.count(n) > 1}):
        raise ValueError(f"rule names must differ: {', '.join(repeated)}")
    if unknown := sorted({r.table_name for r in rules} - set(tables)):
        raise ValueError(f"unknown tables: {', '.join(unknown)}")
    for r in rules:
        if tables[r.table_name].select(F.expr(r.condition)).schema[0].dataType != BooleanType():
            raise ValueError(f"the condition of {r.rule} is not true or false")
    out = None
    for name in dict.fromkeys(r.table_name for r in rules):
        counts = [F.struct(F.lit(r.rule).alias("rule"), F.lit(r.level).alias("level"), F.count_if(F.expr(r.condition)).alias("passed"),
                           F.count_if(~F.expr(r.condition)).alias("failed")) for r in rules if r.table_name == name]
        part = (tables[name].agg(F.count("*").alias("rows"), F.array(*counts).alias("counts")).select("rows", F.inline("counts"))
                .select("rule", "level", F.lit(name).alias("table_name"), "rows", "passed", "failed",
                        (F.col("rows") - F.col("passed") - F.col("failed")).alias("unknown")))
        out = part if out is None else out.unionByName(part)
    return out
