"""Ingestion jobs: raw trip files to the date-partitioned event table."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import ForecastConfig
from hourcast.operators import panel, profiling
from hourcast.plans.common import DEFAULT
from hourcast.sources.events import EventTable, yearly_batches
from hourcast.sources.store import Store, default_store
from hourcast.sources.trips import load_parquet_batches, normalize_events, read_table, scan_declared_schema, table_path


def event_table(spark: SparkSession, data_dir: str, name: str = "events") -> EventTable:
    return EventTable(spark, default_store(spark, data_dir).path(name))


def ingest_trip_files(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, table: EventTable | None = None
) -> DataFrame:
    """Load the trips in yearly batches (each with its own schema) into the event table.

    Nothing is filtered or deduplicated.  The table is replaced, batches
    already complete from a stopped run are kept, and the monthly coverage of
    the loaded table is stored as a report.
    """
    table = table or event_table(spark, data_dir)
    trips = read_table(spark, data_dir, "trip_records")
    table.load(yearly_batches(trips))
    loaded = table.read()
    store = default_store(spark, data_dir)
    store.write(profiling.monthly_coverage(loaded, cfg.start), "monthly_coverage")
    return loaded


def load_raw_tables(spark: SparkSession, batches: dict[str, list[str]], store: Store) -> DataFrame:
    """Store each batch of trip files as a raw table with its own column types, and build the event table from these.

    Returns what the stored tables hold: batch, column_name, data_type, rows and
    non_null, one row per batch and column.  Earlier tables are replaced.
    """
    raw = {name: store.write(rows, f"raw/{name}") for name, rows in load_parquet_batches(spark, batches).items()}
    EventTable(spark, store.path("events")).load({name: normalize_events(rows) for name, rows in raw.items()})
    return functools.reduce(DataFrame.unionByName, [profiling.column_counts(rows, name) for name, rows in raw.items()])


def ingest_declared_schema(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, table: EventTable | None = None
) -> DataFrame:
    """The same event table from one scan that declares only pickup time and zone."""
    table = table or event_table(spark, data_dir, "events_declared")
    scan = scan_declared_schema(spark, table_path(data_dir, "trip_records"))
    table.load({"all": normalize_events(scan)})
    return table.read()


def stored_events(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The event table; batches that are absent or whose files have changed are loaded first."""
    table = event_table(spark, data_dir)
    table.load(yearly_batches(read_table(spark, data_dir, "trip_records")))
    return table.read()


def scan_time_range(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Events of [start, end) with a known zone, reading only the date partitions in range."""
    ev = stored_events(spark, data_dir, cfg)
    return panel.scan_time_range(ev, cfg.start, cfg.end).select("pickup_datetime", "pickup_location_id")
