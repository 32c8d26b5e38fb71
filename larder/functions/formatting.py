"""Display and check helpers as column expressions (no Python UDFs).

Currency, percentages, dates, durations and distances are formatted for
reports; validity checks for dates, JSON and e-mail addresses, JSON field
access, time-zone conversion and content hashes complete the set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import full_match

# Currency symbols by ISO code (unknown codes print the code itself).
CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€", "GBP": "£", "JPY": "¥"}

# An e-mail address: one @ with text before it and a dotted name after it, no white space.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_currency(x, code: str = "USD") -> Column:
    """'$1,234.57': symbol, thousands separators, two decimals ('$-5.00' below zero)."""
    return F.concat(F.lit(CURRENCY_SYMBOLS.get(code, code)), F.format_number(_c(x), 2))


def format_percentage(x, decimals: int = 1) -> Column:
    """Percent value with ``decimals`` places: 12.345 -> '12.3%'."""
    return F.concat(F.format_number(_c(x), decimals), F.lit("%"))


def format_date(x, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(_c(x), pattern)


def format_datetime(x, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_c(x), pattern)


def format_duration(seconds) -> Column:
    """'1d 2h 3m 4s', leaving out zero parts; '0s' for zero; null stays null."""
    s = F.floor(_c(seconds)).cast("long")
    parts = F.array(
        F.when(F.floor(s / 86400) > 0, F.concat(F.floor(s / 86400).cast("string"), F.lit("d"))),
        F.when(F.floor(s % 86400 / 3600) > 0, F.concat(F.floor(s % 86400 / 3600).cast("string"), F.lit("h"))),
        F.when(F.floor(s % 3600 / 60) > 0, F.concat(F.floor(s % 3600 / 60).cast("string"), F.lit("m"))),
        F.when(s % 60 > 0, F.concat((s % 60).cast("string"), F.lit("s"))))
    text = F.concat_ws(" ", F.array_compact(parts))
    return F.when(s.isNull(), None).when(text == "", F.lit("0s")).otherwise(text)


def format_distance(meters) -> Column:
    """Below 1000 m in whole metres ('850m'), else km with one decimal ('12.3km'); '0m' if empty."""
    v = _c(meters)
    return (F.when(v.isNull() | (v == 0), F.lit("0m"))
            .when(v < 1000, F.concat(F.round(v).cast("long").cast("string"), F.lit("m")))
            .otherwise(F.concat(F.format_string("%.1f", v / 1000.0), F.lit("km"))))


def hour_clock(hours) -> Column:
    """Hours as a HH:MM clock time: 13.5 -> '13:30'."""
    total = F.round(_c(hours) * 60).cast("long")
    return F.concat(F.lpad(F.floor(total / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((total % 60).cast("string"), 2, "0"))


def convert_timezone(ts, from_tz: str, to_tz: str) -> Column:
    """Wall-clock time in ``from_tz`` converted to ``to_tz``."""
    return F.convert_timezone(F.lit(from_tz), F.lit(to_tz), _c(ts))


def is_valid_date(x, pattern: str = "yyyy-MM-dd") -> Column:
    return F.try_to_timestamp(_c(x), F.lit(pattern)).isNotNull()


def is_valid_json(x) -> Column:
    return F.try_parse_json(_c(x)).isNotNull()


def is_valid_email(x) -> Column:
    return F.coalesce(full_match(_c(x), EMAIL_PATTERN), F.lit(False))


def json_field(x, field: str, kind: str = "string") -> Column:
    """One top-level field of a JSON text column, cast to ``kind``; null if absent or malformed."""
    return F.try_variant_get(F.try_parse_json(_c(x)), f"$.{field}", kind)


def row_hash(*cols) -> Column:
    """SHA-256 of a row's columns serialised as JSON, for change detection."""
    return F.sha2(F.to_json(F.struct(*[_c(c) for c in cols])), 256)
