"""Report queries behind the dashboard: seasonal profiles and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY, PREDICTION, TS, Y
from hourcast.functions import lower_quantile, weekday_name

PROFILE_KEYS = ("zone", "month_num", "weekday", "hour_of_day")


def climatology(panel: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Typical demand per (zone, month, weekday name, hour) over all history.

    ``median_pickups`` is the lower median (position ceil(n / 2)); with
    ``approx`` it comes from ``percentile_approx``.  ``n_obs`` counts hours.
    """
    median = (
        F.percentile_approx(F.col(Y), 0.5, accuracy) if approx else lower_quantile(Y, 0.5)
    )
    return panel.groupBy(
        F.col(KEY).alias("zone"),
        F.month(F.col(TS)).cast("bigint").alias("month_num"),
        weekday_name(TS).alias("weekday"),
        F.hour(F.col(TS)).cast("bigint").alias("hour_of_day"),
    ).agg(
        F.avg(F.col(Y).cast("double")).alias("avg_pickups"),
        median.cast("bigint").alias("median_pickups"),
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
    )


def _request_keys(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("pickup_location_id").isNotNull()).select(
        "request_id",
        F.col("pickup_location_id").alias("zone"),
        F.month(F.col("request_date")).cast("bigint").alias("month_num"),
        weekday_name(F.col("request_date")).alias("weekday"),
        F.col("hour_of_day").cast("bigint").alias("hour_of_day"),
    )


def climatology_lookup(profile: DataFrame, requests: DataFrame) -> DataFrame:
    """Typical demand for each request's (zone, date, hour); no row without history.

    An equi-join on the four profile keys.  The profile has at most
    zones x 12 x 7 x 24 rows, so Spark may broadcast it when small; repeated
    requests each keep their own row.
    """
    return _request_keys(requests).join(profile, list(PROFILE_KEYS), "inner").select(
        "request_id", "avg_pickups", "median_pickups", "n_obs"
    )


def day_profile(profile: DataFrame, requests: DataFrame) -> DataFrame:
    """Every hour's mean demand for the request's zone, month and weekday."""
    req = _request_keys(requests).drop("hour_of_day")
    return req.join(profile, ["zone", "month_num", "weekday"], "inner").select(
        "request_id", "hour_of_day", "avg_pickups"
    )


def forecast_vs_actual(scored: DataFrame, zones=None, pred: str = PREDICTION) -> DataFrame:
    """Hour, actual and predicted over the holdout for chosen zones, in time order."""
    rows = scored if zones is None else scored.where(F.col(KEY).isin(list(zones)))
    return rows.select(
        KEY, TS, F.col(Y).cast("bigint").alias("actual"), F.col(pred).cast("double").alias("predicted")
    ).orderBy(KEY, TS)
