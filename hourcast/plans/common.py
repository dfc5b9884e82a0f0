"""Shared inputs of the jobs: events, calendar and the stored feature table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hourcast import __version__
from hourcast.config import ForecastConfig
from hourcast.operators.features import build_features
from hourcast.operators.holidays import date_flags
from hourcast.operators.panel import dense_demand
from hourcast.sources.store import Store, default_store, file_status
from hourcast.sources.trips import read_table, table_path, trip_events

DEFAULT = ForecastConfig()


def config_tag(cfg: ForecastConfig) -> str:
    return hashlib.sha1(repr(cfg).encode()).hexdigest()[:10]


def origin(spark: SparkSession, data_dir: str, cfg: ForecastConfig) -> dict:
    """What results over the feature table are made from: input files (size, time), settings and library version."""
    files = {name: list(file_status(spark, table_path(data_dir, name))) for name in ("trip_records", "holiday_calendar")}
    return {"files": files, "settings": repr(cfg), "library": __version__}


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_events(spark, data_dir)


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def flags_for(cal: DataFrame, cfg: ForecastConfig) -> DataFrame:
    return date_flags(cal, cfg.region, cfg.start.date(), cfg.last_hour.date())


def feature_frame_from_events(ev: DataFrame, cal: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """The 13-column feature table as one lazy plan over the given events."""
    return build_features(dense_demand(ev, cfg.start, cfg.end), flags_for(cal, cfg), cfg)


def feature_frame(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return feature_frame_from_events(events(spark, data_dir), calendar(spark, data_dir), cfg)


def feature_settings(cfg: ForecastConfig) -> ForecastConfig:
    """The settings that change the feature table; all others, like the cutoff, are set to their defaults."""
    names = ("range_start", "range_end", "region", "lags", "rolling_windows", "season_hours")
    return DEFAULT.with_(**{name: getattr(cfg, name) for name in names})


def feature_table_name(cfg: ForecastConfig) -> str:
    return f"feature_table/{config_tag(feature_settings(cfg))}"


def stored_feature_table(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, store: Store | None = None, rebuild: bool = False
) -> DataFrame:
    """The stored feature table; built and stored first when absent or made from other input.

    Models, evaluations and reports read the stored table, which cuts the
    lineage back to the raw trips and avoids recomputing the panel.
    """
    store = store or default_store(spark, data_dir)
    name, made_from = feature_table_name(cfg), origin(spark, data_dir, feature_settings(cfg))
    if rebuild or not store.exists(name, made_from):
        store.write(feature_frame(spark, data_dir, cfg), name, origin=made_from)
    return store.read(name)
