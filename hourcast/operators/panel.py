"""From pickup events to a dense zone-by-hour panel.

Scale notes: the scan keeps two columns and pushes the time filter into the
Parquet reader.  Counting is a partial (map-side) aggregate, so a zone holding
a large share of all trips never ships raw rows through the shuffle; only one
row per (zone, hour) and map task does.  The panel that follows has
zones x hours rows, bounded by the configured range and not by event volume.
The grid is generated per zone with ``explode(sequence(...))``; no cross join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y, parse_ts
from hourcast.functions import date_literal, hour_floor, hour_sequence, ntz_literal
from hourcast.sources.store import shared_dir
from hourcast.sources.trips import EVENT_DATE, EVENT_TIME


def _bounds(start, end) -> tuple[datetime, datetime]:
    s, e = parse_ts(start), parse_ts(end)
    if s >= e:
        raise ValueError(f"empty range [{s}, {e})")
    return s, e


def scan_time_range(events: DataFrame, start, end, time_col: str = EVENT_TIME, key: str = KEY) -> DataFrame:
    """Events with ``start <= time < end`` and a known zone.

    When the events carry the ``event_date`` partition column, the matching
    date predicate is added as well: a timestamp filter alone does not prune
    date partitions.
    """
    s, e = _bounds(start, end)
    cond = (
        (F.col(time_col) >= ntz_literal(s))
        & (F.col(time_col) < ntz_literal(e))
        & F.col(key).isNotNull()
    )
    if EVENT_DATE in events.columns:
        last_day = (e - timedelta(microseconds=1)).date()
        cond = (
            (F.col(EVENT_DATE) >= date_literal(s.date()))
            & (F.col(EVENT_DATE) <= date_literal(last_day))
            & cond
        )
    return events.where(cond)


def hourly_counts(events: DataFrame, start, end, time_col: str = EVENT_TIME) -> DataFrame:
    """Events per (zone, clock hour) in the range; hours without events give no row."""
    return (
        scan_time_range(events, start, end, time_col)
        .groupBy(F.col(KEY), hour_floor(time_col).alias(TS))
        .agg(F.count(F.lit(1)).alias(Y))
    )


def _last_hour(start, end) -> tuple[datetime, datetime]:
    s, e = _bounds(start, end)
    if (s.minute, s.second, s.microsecond) != (0, 0, 0) or (e.minute, e.second, e.microsecond) != (0, 0, 0):
        raise ValueError("range bounds must be on the hour")
    return s, e - timedelta(hours=1)


def hour_spine(spark: SparkSession, start, end) -> DataFrame:
    """Every wall-clock hour h with start <= h < end, from the configuration alone."""
    s, last = _last_hour(start, end)
    return spark.range(1).select(F.explode(hour_sequence(s, last)).alias(TS))


def zone_hour_grid(counts: DataFrame, start, end) -> DataFrame:
    """Every zone that has counts, paired with every hour of the range."""
    s, last = _last_hour(start, end)
    return counts.select(KEY).distinct().select(KEY, F.explode(hour_sequence(s, last)).alias(TS))


def densify(counts: DataFrame, start, end) -> DataFrame:
    """Attach counts to the zone x hour grid; hours without events become 0, never NULL.

    ``counts`` must lie inside the range (as :func:`hourly_counts` output
    does).  Only the sparse counts are shuffled, by zone, into the session's
    shuffle parallelism; the zone list is taken from that shuffled table, so
    the grid (zones x hours rows) is generated after the shuffle, already
    clustered by zone.  Zero rows and counts are then unioned (Spark keeps the
    shared partitioning through the union) and summed per (zone, hour) with no
    further exchange, and the series windows that follow reuse the same
    clustering.  The grid itself never crosses the network.
    """
    s, last = _last_hour(start, end)
    n = max(1, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_zone = counts.select(KEY, TS, F.col(Y).cast("bigint").alias(Y)).repartition(n, KEY)
    zeros = by_zone.select(KEY).distinct().select(
        KEY, F.explode(hour_sequence(s, last)).alias(TS), F.lit(0).cast("bigint").alias(Y)
    )
    return zeros.unionByName(by_zone).groupBy(KEY, TS).agg(F.sum(Y).alias(Y))


def dense_demand(events: DataFrame, start, end, time_col: str = EVENT_TIME) -> DataFrame:
    """Unbroken hourly series per zone: zones x hours rows, zeros filled.

    The counts feed both the zone list and the fill, so they are checkpointed
    (written once to the checkpoint folder) and the raw events are scanned a
    single time; the counts are far smaller than the events.
    """
    shared_dir(events.sparkSession)
    counts = hourly_counts(events, start, end, time_col).checkpoint(eager=True)
    return densify(counts, start, end)
