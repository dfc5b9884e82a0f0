"""Reading raw trip records and normalising them to pickup events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY

TRIP_TIME = "tpep_pickup_datetime"
TRIP_ZONE = "pu_location_id"
EVENT_TIME = "pickup_datetime"
EVENT_DATE = "event_date"

# The only two columns the event table needs, declared with the widest types,
# so that drift in any other column of the source files is never read.
DECLARED_TRIP_SCHEMA = f"{TRIP_TIME} timestamp_ntz, {TRIP_ZONE} bigint"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_parquet_batches(spark: SparkSession, batches: dict) -> dict[str, DataFrame]:
    """Read each batch (a path, glob or list of them) with its own inferred schema.

    Types may drift between batches (a zone id int32 in one year and int64 in
    the next); each batch is read on its own, so the drift never meets a single
    schema.
    """
    as_list = lambda paths: [paths] if isinstance(paths, str) else list(paths)
    return {name: spark.read.parquet(*as_list(paths)) for name, paths in batches.items()}


def scan_declared_schema(spark: SparkSession, *paths: str) -> DataFrame:
    """One scan of all trip files that declares only pickup time and zone."""
    return spark.read.schema(DECLARED_TRIP_SCHEMA).parquet(*paths)


def normalize_events(trips: DataFrame, time_col: str = TRIP_TIME, zone_col: str = TRIP_ZONE) -> DataFrame:
    """Keep pickup time and zone; the zone id becomes decimal text (142 -> '142').

    Nothing is filtered or deduplicated: repeated trips, NULL zones and stray
    dates all stay, because every raw row is one pickup event.
    """
    return trips.select(
        F.col(time_col).cast("timestamp_ntz").alias(EVENT_TIME),
        F.col(zone_col).cast("bigint").cast("string").alias(KEY),
    )


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn(EVENT_DATE, F.to_date(F.col(EVENT_TIME)))


def trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup events straight from the ``trip_records`` table."""
    return normalize_events(read_table(spark, data_dir, "trip_records"))
