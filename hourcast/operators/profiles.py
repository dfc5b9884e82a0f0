"""Demand profiles kept current month by month.

Each month's hours are reduced to sums, counts and quantile sketches, which are
stored with one partition a month.  Sketches merge, so the profile of all history
is made from these parts, and a new or corrected month costs only its own hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y
from hourcast.functions import ntz_literal, weekday_name
from hourcast.operators.incremental import MONTH, month_start
from hourcast.operators.reports import PROFILE_KEYS
from hourcast.sources.store import Store


def profile_parts(panel: DataFrame, sketch_size: int = 800) -> DataFrame:
    """One row per month and profile key: summed counts, number of hours and a sketch of the hours' counts.

    A sketch is exact up to ``sketch_size`` hours; beyond, ranks are off by less
    than half a per cent at the default size.
    """
    return panel.groupBy(
        F.date_format(TS, "yyyy-MM").alias(MONTH),
        F.col(KEY).alias("zone"),
        F.month(TS).cast("bigint").alias("month_num"),
        weekday_name(TS).alias("weekday"),
        F.hour(TS).cast("bigint").alias("hour_of_day"),
    ).agg(F.sum(Y).alias("pickups"), F.count(F.lit(1)).alias("n_obs"), F.kll_sketch_agg_bigint(F.col(Y).cast("bigint"), sketch_size).alias("sketch"))


def merged_profile(parts: DataFrame) -> DataFrame:
    """Mean, approximate median and number of hours per zone, month of the year, weekday and hour."""
    return parts.groupBy(*PROFILE_KEYS).agg(
        (F.sum("pickups").cast("double") / F.sum("n_obs")).alias("avg_pickups"),
        F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("sketch"), F.lit(0.5)).alias("median_pickups"),
        F.sum("n_obs").alias("n_obs"),
    )


def refresh_profile(store: Store, name: str, panel: DataFrame, since: datetime) -> DataFrame:
    """The profile of all of ``panel`` (zone, hour, count), of which only hours from ``since`` on are new or changed.

    Only the months from ``since`` on are read, and their parts replaced, so
    repeating a refresh changes nothing.  A zone that the stored parts lack has
    empty hours in every month; then, and the first time, all months are read.
    """
    recent = panel.where(F.col(TS) >= ntz_literal(month_start(since)))
    if store.exists(name):
        known = store.read(name).select(F.col("zone").alias(KEY)).distinct()
        if recent.select(KEY).distinct().join(known, KEY, "left_anti").isEmpty():
            store.overwrite_partitions(profile_parts(recent), name, MONTH)
            return merged_profile(store.read(name))
    return merged_profile(store.write(profile_parts(panel), name, [MONTH]))
