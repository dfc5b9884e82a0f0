"""Jobs from trip records to the leakage-safe hourly feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, ForecastConfig
from hourcast.operators import features as feat
from hourcast.operators import holidays as hol
from hourcast.operators import outages, panel
from hourcast.operators import weather as wx
from hourcast.operators.profiling import select_series_by_volume
from hourcast.plans.common import (
    DEFAULT,
    calendar,
    events,
    flags_for,
    stored_feature_table,
)
from hourcast.sources.store import default_store
from hourcast.sources.trips import read_table


def hourly_pickup_counts(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Pickups per zone and clock hour in the range; empty hours give no row."""
    return panel.hourly_counts(events(spark, data_dir), cfg.start, cfg.end)


def hour_spine(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every hour of the configured range, independent of the trip rows."""
    return panel.hour_spine(spark, cfg.start, cfg.end)


def zone_hour_grid(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every zone with a pickup in the range, paired with every hour of the range."""
    counts = panel.hourly_counts(events(spark, data_dir), cfg.start, cfg.end)
    return panel.zone_hour_grid(counts, cfg.start, cfg.end)


def gap_filled_demand(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Unbroken hourly pickup series per zone, zero for hours without pickups."""
    return panel.dense_demand(events(spark, data_dir), cfg.start, cfg.end)


def demand_lags(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The dense series with the count 1, 24 and 168 hours earlier."""
    return feat.add_lags(gap_filled_demand(spark, data_dir, cfg), cfg.lags)


def demand_rolling_means(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The dense series with the mean of the previous 24 and 168 hours."""
    return feat.add_rolling_means(gap_filled_demand(spark, data_dir, cfg), cfg.rolling_windows)


def calendar_parts(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Hour of day, day of week (1 = Sunday) and month of every hour of the range."""
    return feat.add_calendar(panel.hour_spine(spark, cfg.start, cfg.end))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each zone-hour forecast as the same zone's count one season (a week) earlier."""
    return feat.seasonal_naive(gap_filled_demand(spark, data_dir, cfg), cfg.season_hours)


def holiday_days(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Distinct holiday dates of the configured region."""
    return hol.holiday_days(calendar(spark, data_dir), cfg.region)


def holiday_window_dates(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every date inside some holiday window of the configured region."""
    return hol.holiday_window_dates(calendar(spark, data_dir), cfg.region)


def holiday_adjacent_dates(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Dates near a holiday that are not themselves a holiday."""
    return hol.holiday_adjacent_dates(calendar(spark, data_dir), cfg.region)


def holiday_flags(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Holiday and near-holiday 0/1 flags for every zone-hour of the dense panel."""
    dense = gap_filled_demand(spark, data_dir, cfg).select(KEY, TS)
    return hol.attach_date_flags(dense, flags_for(calendar(spark, data_dir), cfg), cfg.n_days)


def hourly_feature_table(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Build and store the zone-by-hour feature table (replacing any earlier one); read it back."""
    return stored_feature_table(spark, data_dir, cfg, rebuild=True)


def daily_weather_covariate(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One clean reading per date for the configured station; fails on conflicting readings."""
    return wx.daily_covariate(read_table(spark, data_dir, "daily_weather"), cfg.weather_station)


def weather_joined_features(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The feature table with the day's temperature and precipitation on every hour."""
    daily = daily_weather_covariate(spark, data_dir, cfg)
    ft = stored_feature_table(spark, data_dir, cfg)
    return wx.join_daily_covariates(ft, daily, cfg.start.date(), cfg.last_hour.date())


def volume_floor_feature_table(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The feature table restricted to zones that pass the first-month volume floor; stored.

    A series' features depend only on its own counts, so the other zones are
    dropped before the panel is built.
    """
    start, end = cfg.volume_window
    trips = events(spark, data_dir)
    kept = select_series_by_volume(trips, start, end, cfg.volume_floor).select(KEY)
    counts = panel.hourly_counts(trips, cfg.start, cfg.end).join(kept, KEY, "left_semi")
    store = default_store(spark, data_dir)
    counts = store.write(counts, "volume_floor_counts")
    ft = feat.build_features(panel.densify(counts, cfg.start, cfg.end), flags_for(calendar(spark, data_dir), cfg), cfg)
    return store.write(ft, "volume_floor_feature_table")


def repair_feed_outages(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Lags and rolling means in which days of a failed feed are replaced by the same weekday before; stored.

    The days themselves are stored as ``feed_outages``, with their pickups and
    what is usual.
    """
    store = default_store(spark, data_dir)
    demand = stored_feature_table(spark, data_dir, cfg).select(KEY, TS, "pickup_count")
    days = store.write(outages.daily_volume(demand), "daily_volume")
    store.write(days.where("is_outage"), "feed_outages")
    return store.write(outages.repaired_features(demand, days, cfg), "repaired_features")


class FeatureTableCheckError(AssertionError):
    """The stored feature table breaks one of its invariants."""


def feature_table_invariants(
    spark: SparkSession,
    data_dir: str,
    cfg: ForecastConfig = DEFAULT,
    ft: DataFrame | None = None,
    fail: bool = True,
    events_df: DataFrame | None = None,
) -> DataFrame:
    """One-row check of the stored feature table against the events it counts.

    Raises :class:`FeatureTableCheckError` when a law fails (with ``fail``).
    """
    ft = ft if ft is not None else stored_feature_table(spark, data_dir, cfg)
    # One row a zone; its set of hours is bounded by the range.
    by_zone = ft.groupBy(KEY).agg(
        F.size(F.collect_set(TS)).alias("hours"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("pickup_count").alias("pickups"),
        F.count_if((F.col("is_holiday") == 1) & (F.col("is_holiday_adjacent") == 1)).alias("both_flags"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    stats = by_zone.agg(
        F.count(KEY).alias("zones"),
        total("rows").alias("panel_rows"),
        total("pickups").alias("panel_pickups"),
        total("hours").alias("distinct_keys"),
        total("both_flags").alias("both_flags"),
    ).first()
    hours = ft.select(TS).distinct().count()
    ev = events_df if events_df is not None else events(spark, data_dir)
    range_events = panel.scan_time_range(ev, cfg.start, cfg.end).count()
    row = {
        "zones": int(stats["zones"]),
        "hours": hours,
        "panel_rows": int(stats["panel_rows"]),
        "panel_pickups": int(stats["panel_pickups"]),
        "range_events": int(range_events),
        "repeated_keys": int(stats["panel_rows"] - stats["distinct_keys"]),
        "both_flags": int(stats["both_flags"]),
    }
    problems = []
    if row["zones"] and row["hours"] != cfg.n_hours:
        problems.append(f"hours {row['hours']} != {cfg.n_hours}")
    if row["panel_rows"] != row["zones"] * row["hours"]:
        problems.append("panel_rows != zones x hours")
    if row["panel_pickups"] != row["range_events"]:
        problems.append("panel_pickups != range_events")
    if row["repeated_keys"]:
        problems.append("repeated (zone, hour) keys")
    if row["both_flags"]:
        problems.append("rows flagged both holiday and adjacent")
    if fail and problems:
        raise FeatureTableCheckError("; ".join(problems))
    schema = ", ".join(f"{k} bigint" for k in row)
    return spark.createDataFrame([tuple(row.values())], schema)
