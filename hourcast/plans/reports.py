"""Profiling and dashboard report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import ForecastConfig
from hourcast.operators import panel, profiling, reports
from hourcast.plans.common import DEFAULT, config_tag, events, origin, stored_feature_table
from hourcast.sources import files
from hourcast.sources.store import default_store
from hourcast.sources.trips import EVENT_DATE, TRIP_TIME, TRIP_ZONE, normalize_events, read_table, with_event_date


def monthly_trip_coverage(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trips per calendar month from the start of the history on; stray future months show."""
    return profiling.monthly_coverage(events(spark, data_dir), cfg.start).orderBy("yr", "mo")


def coverage_by_source_file(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trips per (source file, pickup month), flagging rows outside their file's month."""
    trips = read_table(spark, data_dir, "trip_records").select("source_file", TRIP_TIME)
    return profiling.coverage_by_source_file(trips)


def select_zones_by_volume(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Zones at or above the first-month volume floor, largest first; stored."""
    start, end = cfg.volume_window
    kept = profiling.select_series_by_volume(events(spark, data_dir), start, end, cfg.volume_floor)
    return default_store(spark, data_dir).write(kept, "selected_zones").orderBy(
        F.desc("month_trips"), "pickup_location_id"
    )


def volume_floor_summary(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """How many zones the first-month floor keeps and drops."""
    start, end = cfg.volume_window
    return profiling.volume_floor_summary(events(spark, data_dir), start, end, cfg.volume_floor)


def list_zones(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Zone ids that form series, numbered in text order."""
    return profiling.list_series(events(spark, data_dir), cfg.start, cfg.end)


def zone_volume_labeled(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trips per zone over the history with borough and zone name from the lookup."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return profiling.zone_volume_labeled(events(spark, data_dir), zones, cfg.start, cfg.end)


def duplicate_trip_report(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per source file: rows, distinct rows and exact repeats."""
    return profiling.duplicate_report(read_table(spark, data_dir, "trip_records"))


def validate_and_quarantine_trips(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Judge every trip row: kept, NULL zone or out of range; store both sides and count them.

    Kept rows become a date-partitioned event table (two columns, the time
    filter pushed into the scan); the other rows keep all their columns in a
    quarantine table partitioned by reason.  The report counts rows per source
    file and reason in one narrow scan, so every row is counted once.
    """
    trips = read_table(spark, data_dir, "trip_records")
    reason = profiling.quarantine_reason(cfg.start, cfg.end)
    store = default_store(spark, data_dir)
    in_range = panel.scan_time_range(trips, cfg.start, cfg.end, TRIP_TIME, TRIP_ZONE)
    kept = with_event_date(normalize_events(in_range))
    store.write(kept, "validated/events", [EVENT_DATE])
    dropped = trips.withColumn("reason", reason).where(F.col("reason") != F.lit("kept"))
    store.write(dropped, "validated/quarantine", ["reason"])
    return (
        trips.select("source_file", reason.alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def audit_staged_files(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every expected monthly file: ok, too small (partial upload) or missing."""
    listing = read_table(spark, data_dir, "staged_files")
    first, last = cfg.expected_months
    return files.audit_source_files(spark, listing, cfg.staging_folder, first, last, cfg.min_file_bytes).orderBy("month")


def profile_name(cfg: ForecastConfig) -> str:
    """A stored profile belongs to the settings it was made with."""
    return f"demand_profile/{config_tag(cfg)}"


def climatology_profile(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Typical demand per zone, month, weekday and hour with the exact lower median; stored."""
    profile = reports.climatology(stored_feature_table(spark, data_dir, cfg))
    return default_store(spark, data_dir).write(profile, profile_name(cfg), origin=origin(spark, data_dir, cfg))


def climatology_profile_approx(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The demand profile with an approximate median (cheaper on very long histories)."""
    return reports.climatology(stored_feature_table(spark, data_dir, cfg), approx=True)


def stored_profile(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    store = default_store(spark, data_dir)
    if not store.exists(profile_name(cfg), origin(spark, data_dir, cfg)):
        return climatology_profile(spark, data_dir, cfg)
    return store.read(profile_name(cfg))


def climatology_lookup(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Typical demand for each dashboard request's zone, date and hour."""
    return reports.climatology_lookup(stored_profile(spark, data_dir, cfg), read_table(spark, data_dir, "lookup_requests"))


def day_profile(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each request's zone-weekday-month profile, hour by hour."""
    out = reports.day_profile(stored_profile(spark, data_dir, cfg), read_table(spark, data_dir, "lookup_requests"))
    return out.orderBy("request_id", "hour_of_day")
