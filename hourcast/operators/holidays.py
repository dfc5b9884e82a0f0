"""Holiday calendar expansion and per-hour holiday flags.

A calendar row is (region, primary_date, preholiday_days, postholiday_days).
Region matching is exact and case-sensitive; repeated rows and two names on
one date change nothing because every result is a distinct set of dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import TS
from hourcast.functions import date_literal

# Largest per-date flag table we hint as a broadcast: one row per day of the
# configured range, so the size is known before any job runs.
MAX_BROADCAST_DAYS = 200_000


def region_rows(calendar: DataFrame, region: str) -> DataFrame:
    return calendar.where((F.col("region") == F.lit(region)) & F.col("primary_date").isNotNull())


def holiday_days(calendar: DataFrame, region: str = "US") -> DataFrame:
    """Distinct holiday dates of one region."""
    return region_rows(calendar, region).select(F.col("primary_date").alias("holiday_date")).distinct()


def _window_dates(calendar: DataFrame, region: str) -> DataFrame:
    # Missing counts are 0; a negative count moves that end past the holiday, and a window that ends before it starts has no dates.
    first = F.date_sub(F.col("primary_date"), F.coalesce(F.col("preholiday_days"), F.lit(0)).cast("int"))
    last = F.date_add(F.col("primary_date"), F.coalesce(F.col("postholiday_days"), F.lit(0)).cast("int"))
    windows = region_rows(calendar, region).select(first.alias("first"), last.alias("last")).where("first <= last")
    return windows.select(F.explode(F.sequence("first", "last")).alias("window_date"))


def holiday_window_dates(calendar: DataFrame, region: str = "US") -> DataFrame:
    """Every date inside some holiday's window [date - pre, date + post]."""
    return _window_dates(calendar, region).distinct()


def holiday_adjacent_dates(calendar: DataFrame, region: str = "US") -> DataFrame:
    """Window dates that are not themselves a holiday of the region."""
    days = holiday_days(calendar, region)
    return (
        holiday_window_dates(calendar, region)
        .join(days, F.col("window_date") == F.col("holiday_date"), "left_anti")
        .select(F.col("window_date").alias("adjacent_date"))
    )


def date_flags(calendar: DataFrame, region: str, first_day: date, last_day: date) -> DataFrame:
    """One row per flagged date in [first_day, last_day]: is_holiday, is_holiday_adjacent.

    A window date that is no holiday is adjacent; the two flags exclude each other.  Restricting to the range
    bounds the table by the number of days in the range.
    """
    days = holiday_days(calendar, region).select(F.col("holiday_date").alias("flag_date"), F.lit(1).alias("h"))
    wins = _window_dates(calendar, region).select(F.col("window_date").alias("flag_date"), F.lit(0).alias("h"))
    return (
        days.unionByName(wins)
        .where(F.col("flag_date").between(date_literal(first_day), date_literal(last_day)))
        .groupBy("flag_date")
        .agg(F.max("h").cast("bigint").alias("is_holiday"))
        .select("flag_date", "is_holiday", (F.lit(1) - F.col("is_holiday")).cast("bigint").alias("is_holiday_adjacent"))
    )


def attach_date_flags(panel: DataFrame, flags: DataFrame, n_days: int, ts: str = TS) -> DataFrame:
    """Add the two 0/1 flags by the date of ``ts``; the row count is unchanged."""
    right = F.broadcast(flags) if n_days <= MAX_BROADCAST_DAYS else flags
    joined = panel.withColumn("_flag_date", F.to_date(F.col(ts))).join(
        right, F.col("_flag_date") == F.col("flag_date"), "left"
    )
    return joined.select(
        *[F.col(c) for c in panel.columns],
        F.coalesce(F.col("is_holiday"), F.lit(0).cast("bigint")).alias("is_holiday"),
        F.coalesce(F.col("is_holiday_adjacent"), F.lit(0).cast("bigint")).alias("is_holiday_adjacent"),
    )
