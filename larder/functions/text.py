"""Text normalisation used to reconcile dirty categorical values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c: str | Column) -> Column:
    """Trimmed, lower-cased text: ' SALE ' -> 'sale'."""
    return F.lower(F.trim(_c(c)))


def norm_upper(c: str | Column) -> Column:
    """Trimmed, upper-cased text: ' error' -> 'ERROR'."""
    return F.upper(F.trim(_c(c)))


def norm_title(c: str | Column) -> Column:
    """Trimmed, title-cased text: 'IN TRANSIT ' -> 'In Transit'."""
    return F.initcap(F.lower(F.trim(_c(c))))


def title_or_unknown(c: str | Column) -> Column:
    """Title-cased text with 'Unknown' for null or blank values."""
    t = norm_title(c)
    return F.when(t.isNull() | (t == ""), F.lit("Unknown")).otherwise(t)


def mask(c: str | Column) -> Column:
    """'*' repeated to the value's length in characters; null stays null."""
    col = _c(c)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.repeat(F.lit("*"), F.char_length(col)))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (no trailing newline slack)."""
    inner = pattern
    if inner.startswith("^"):
        inner = inner[1:]
    if inner.endswith("$"):
        inner = inner[:-1]
    return _c(c).rlike("^(?:" + inner + r")\z")
