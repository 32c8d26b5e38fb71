"""Zone-less timestamps (TIMESTAMP_NTZ, UTC wall clock) built without the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, date or ISO text, read as wall-clock time.

    ``F.lit(datetime)`` would go through the local time zone first; ISO text
    casts without any zone.
    """
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def utc_instant(col) -> Column:
    """The instant of a zone-less timestamp read as UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def utc_wall_clock(col) -> Column:
    """The zone-less UTC wall-clock time of an instant, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return (ntz_lit("1970-01-01 00:00:00")
            + F.make_dt_interval(days=F.floor(micros / 86_400_000_000).cast("int"),
                                 secs=(F.pmod(micros, F.lit(86_400_000_000)) / 1_000_000)
                                 .cast("decimal(18,6)")))


def ntz_micros(col) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp read as UTC."""
    return F.unix_micros(utc_instant(col))


def ntz_from_micros(micros: int) -> _dt.datetime:
    """The naive UTC datetime of a microsecond count (for values brought to the driver)."""
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(microseconds=int(micros))
