"""Daily weather covariates spread over the hourly panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import TS
from hourcast.functions import date_literal
from hourcast.operators.holidays import MAX_BROADCAST_DAYS

# Missing-value codes of the daily readings.
MISSING_TEMP_F = 9999.9
MISSING_PRCP_IN = 99.99


class ConflictingReadingsError(ValueError):
    """One date carries two different readings."""


def daily_covariate(weather: DataFrame, station: str) -> DataFrame:
    """One clean reading per date for one station; missing codes become NULL.

    Exact repeats count once.  A date with two different readings makes the
    job fail rather than pick one.
    """
    clean = (
        weather.where(F.col("station_id") == F.lit(station))
        .select(
            F.col("obs_date"),
            F.when(F.col("temp_f") == MISSING_TEMP_F, None).otherwise(F.col("temp_f")).cast("double").alias("temp_f"),
            F.when(F.col("prcp_in") == MISSING_PRCP_IN, None).otherwise(F.col("prcp_in")).cast("double").alias("prcp_in"),
        )
        .distinct()
    )
    conflicts = clean.groupBy("obs_date").count().where(F.col("count") > 1).limit(5).collect()
    if conflicts:
        dates = ", ".join(str(r["obs_date"]) for r in conflicts)
        raise ConflictingReadingsError(f"station {station} has conflicting readings on {dates}")
    return clean


def join_daily_covariates(panel: DataFrame, daily: DataFrame, first_day: date, last_day: date, ts: str = TS) -> DataFrame:
    """Spread one reading per date over every zone and hour of that date.

    A left join: hours of dates without a reading get NULLs.  The daily table
    is cut to the range's days first, which bounds its size for the broadcast.
    """
    value_cols = [c for c in daily.columns if c != "obs_date"]
    n_days = (last_day - first_day).days + 1
    in_range = daily.where(F.col("obs_date").between(date_literal(first_day), date_literal(last_day)))
    right = F.broadcast(in_range) if n_days <= MAX_BROADCAST_DAYS else in_range
    joined = panel.withColumn("_obs_date", F.to_date(F.col(ts))).join(
        right, F.col("_obs_date") == F.col("obs_date"), "left"
    )
    return joined.select(*[F.col(c) for c in panel.columns], *[F.col(c) for c in value_cols])
