"""Wall-clock time expressions.

Event times are ``timestamp_ntz``: they are read as written, whatever the
session time zone.  Spark's ``date_trunc`` and ``F.lit(datetime)`` produce
zoned timestamps, so the helpers here build NTZ values explicitly.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.config import format_ts, parse_ts


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(format_ts(parse_ts(value))).cast("timestamp_ntz")


def date_literal(value: str | date | datetime) -> Column:
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def hour_floor(ts: str | Column) -> Column:
    """Truncate a wall-clock timestamp to the start of its hour, staying NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def hour_sequence(start: str | datetime, last: str | datetime) -> Column:
    """Array of every wall-clock hour from ``start`` to ``last`` inclusive."""
    return F.sequence(ntz_literal(start), ntz_literal(last), F.expr("INTERVAL 1 HOUR"))


def weekday_name(ts: str | Column) -> Column:
    """English day name, capitalised (``Monday``)."""
    return F.date_format(_col(ts), "EEEE")
