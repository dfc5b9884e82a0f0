"""Streaming jobs over a run's trip files: ``(spark, data_dir)`` entry points.

Trip files are read as a stream from ``<data_dir>/trip_records*.parquet``;
its results and checkpoints live in the shared store, so running a job again, also
in another application, resumes where it stopped and, with no new input, changes nothing.
A stream never reads a file name twice.  When a file has been replaced by another of
the same name, the job therefore starts anew, with results and checkpoint of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import ForecastConfig
from hourcast.plans.common import DEFAULT, calendar, config_tag, flags_for
from hourcast.sources.files import list_files
from hourcast.sources.store import Store, default_store
from hourcast.streaming import trips


def landing_glob(data_dir: str) -> str:
    """Trip files as they land in ``data_dir`` (``trip_records*.parquet``)."""
    return f"{data_dir.rstrip('/')}/trip_records*.parquet"


def progress_store(spark: SparkSession, data_dir: str, name: str) -> Store:
    """Where the named stream's results and checkpoint are; a new place once a file that it knows has been replaced.

    Files that were removed after they were read change nothing.
    """
    store = default_store(spark, data_dir).sub(name)
    # Times as numbers, which mean the same in sessions of any time zone.
    landed = list_files(spark, landing_glob(data_dir)).withColumn("modified_at", F.unix_micros(F.col("modified_at").cast("timestamp")))
    start = store.origin("landed")
    if start is not None:
        known = store.read("landed").withColumnsRenamed({"size_bytes": "known_size", "modified_at": "known_time"})
        replaced = landed.join(known, "path").where("size_bytes != known_size OR modified_at != known_time")
        if not replaced.isEmpty():
            start = None
        elif landed.join(known, "path", "left_anti").isEmpty():
            return store.sub(start["start"])
        else:
            landed = landed.unionByName(store.read("landed")).distinct()
    start = start or {"start": f"start={uuid.uuid4().hex}"}
    store.write(landed, "landed", origin=start)
    return store.sub(start["start"])


def stream_ingest_trips(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Ingest trip files as they land into the date-partitioned event table."""
    store = progress_store(spark, data_dir, "stream_events")
    return trips.stream_ingest(
        spark, landing_glob(data_dir), store.path("table"), store.path("_checkpoint")
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Zone-hour pickup counts kept current as trips stream in."""
    store = progress_store(spark, data_dir, f"stream_counts/{config_tag(cfg)}")
    return trips.stream_hourly_counts(spark, landing_glob(data_dir), store, cfg)


def stream_monthly_coverage(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Trips per calendar month kept current as trips stream in."""
    store = progress_store(spark, data_dir, f"stream_coverage/{config_tag(cfg)}")
    return trips.stream_monthly_coverage(spark, landing_glob(data_dir), store, cfg)


def stream_feature_table(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The hourly feature table kept current as trips stream in."""
    store = progress_store(spark, data_dir, f"stream_features/{config_tag(cfg)}")
    flags = flags_for(calendar(spark, data_dir), cfg)
    return trips.stream_feature_table(spark, landing_glob(data_dir), store, flags, cfg)


def stream_week_ahead_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Every zone's forecast for the week after the history, kept current as trips stream in."""
    store = progress_store(spark, data_dir, f"stream_forecast/{config_tag(cfg)}")
    return trips.stream_week_ahead_forecast(spark, landing_glob(data_dir), store, cfg)
