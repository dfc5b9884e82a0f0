"""Profiling of the raw trips: coverage, volume, duplicates and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import KEY, parse_ts
from hourcast.functions import date_literal, ntz_literal
from hourcast.operators.panel import scan_time_range
from hourcast.sources.trips import EVENT_DATE, EVENT_TIME, TRIP_TIME, TRIP_ZONE


def monthly_coverage(events: DataFrame, start, time_col: str = EVENT_TIME) -> DataFrame:
    """Events per (year, month) from ``start`` on; no upper bound, NULL zones count.

    On the date-partitioned event table the matching ``event_date`` bound is
    added, so partitions before the start are not read.
    """
    t = F.col(time_col)
    cond = t >= ntz_literal(start)
    if EVENT_DATE in events.columns:
        cond = (F.col(EVENT_DATE) >= date_literal(parse_ts(start).date())) & cond
    return (
        events.where(cond)
        .groupBy(F.year(t).cast("bigint").alias("yr"), F.month(t).cast("bigint").alias("mo"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def coverage_by_source_file(trips: DataFrame, time_col: str = TRIP_TIME) -> DataFrame:
    """Trips per (source file, pickup year, month), flagging months that match the file name."""
    t = F.col(time_col)
    counts = trips.groupBy(
        "source_file", F.year(t).cast("bigint").alias("yr"), F.month(t).cast("bigint").alias("mo")
    ).agg(F.count(F.lit(1)).alias("trips"))
    file_month = F.regexp_extract(F.col("source_file"), r"trips_(\d{4}-\d{2})", 1)
    month_text = F.format_string("%04d-%02d", F.col("yr"), F.col("mo"))
    return counts.select(
        "source_file", "yr", "mo", "trips",
        F.coalesce(file_month == month_text, F.lit(False)).alias("in_file_month"),
    )


def zone_volumes(events: DataFrame, start, end) -> DataFrame:
    """Events per zone with pickup time in [start, end)."""
    return scan_time_range(events, start, end).groupBy(KEY).agg(F.count(F.lit(1)).alias("trips"))


def select_series_by_volume(events: DataFrame, start, end, floor: int) -> DataFrame:
    """Zones whose event count in the window reaches the floor, largest first."""
    return (
        zone_volumes(events, start, end)
        .where(F.col("trips") >= floor)
        .select(KEY, F.col("trips").alias("month_trips"))
        .orderBy(F.desc("month_trips"), KEY)
    )


def volume_floor_summary(events: DataFrame, start, end, floor: int) -> DataFrame:
    """One row: zones kept by the floor and zones with events that it drops."""
    return zone_volumes(events, start, end).agg(
        F.count_if(F.col("trips") >= floor).cast("bigint").alias("zones_kept"),
        F.count_if(F.col("trips") < floor).cast("bigint").alias("zones_dropped"),
    )


def list_series(events: DataFrame, start, end) -> DataFrame:
    """Distinct zones with events in range, numbered in text order ('10' before '2').

    The zone list is one row per series, so the global ordering window runs
    over a table bounded by the number of zones, not by the events.
    """
    return number_series(scan_time_range(events, start, end))


def number_series(rows: DataFrame) -> DataFrame:
    """The distinct zones of any table, numbered in text order."""
    zones = rows.select(KEY).distinct()
    return zones.select(F.row_number().over(Window.orderBy(KEY)).cast("bigint").alias("position"), KEY)


def zone_volume_labeled(events: DataFrame, zones: DataFrame, start, end) -> DataFrame:
    """Trips per zone over the range, with borough and name from the lookup (left join)."""
    lookup = zones.select(
        F.col("location_id").cast("string").alias(KEY), "borough", "zone_name"
    )
    return zone_volumes(events, start, end).join(lookup, KEY, "left").select(KEY, "trips", "borough", "zone_name")


def quarantine_reason(start, end, time_col: str = TRIP_TIME, zone_col: str = TRIP_ZONE):
    """'null_zone', else 'out_of_range', else 'kept', judged row by row."""
    t = F.col(time_col)
    in_range = F.coalesce((t >= ntz_literal(start)) & (t < ntz_literal(end)), F.lit(False))
    return (
        F.when(F.col(zone_col).isNull(), F.lit("null_zone"))
        .when(~in_range, F.lit("out_of_range"))
        .otherwise(F.lit("kept"))
    )


def duplicate_report(trips: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows (all columns, NULL equals NULL), and repeats.

    Rows are first counted by their hash, so most are shuffled as one number and
    a file name.  Only rows whose hash occurs again are compared in full;
    copies of a hot row are combined before either shuffle.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in trips.columns])
    by_hash = trips.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_copies"), F.min("source_file").alias("source_file"))
    again = by_hash.where("_copies > 1").select("_hash")
    compared = trips.withColumn("_hash", row_hash).join(again, "_hash", "left_semi").groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = (
        by_hash.where("_copies = 1").select("source_file", "_copies").unionByName(compared.select("source_file", "_copies"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_copies").alias("total_rows"))
    )
    return distinct_rows.select(
        "source_file",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def column_counts(table: DataFrame, batch: str) -> DataFrame:
    """Per column of a table: its type, the table's rows and the column's non-NULL values."""
    types = F.create_map(*[F.lit(x) for pair in table.dtypes for x in pair])
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
    return counts.unpivot("_rows", table.columns, "column_name", "non_null").select(
        F.lit(batch).alias("batch"), "column_name", types[F.col("column_name")].alias("data_type"), F.col("_rows").alias("rows"), "non_null"
    )
