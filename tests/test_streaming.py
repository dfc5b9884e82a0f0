"""Streaming jobs: trip files landing over time, with a restart in between."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourcast.operators.panel import hourly_counts
from hourcast.operators.profiling import monthly_coverage
from hourcast.plans.common import DEFAULT, calendar, config_tag, feature_frame_from_events, flags_for
from hourcast.sources.store import Store
from hourcast.sources.trips import normalize_events, read_table
from hourcast.streaming import jobs
from hourcast.streaming import trips as streams
from tests.conftest import data_dir


def _land(folder, part, table):
    pq.write_table(table, os.path.join(folder, f"trip_records_{part}.parquet"))


def _parts():
    """The small trip table split in three, rows out of time order across parts."""
    t = pq.read_table(os.path.join(data_dir("sf0.001"), "trip_records.parquet"))
    n = t.num_rows
    idx = list(range(n))
    return [t.take(idx[i::3]) for i in range(3)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_counts_and_coverage_survive_a_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _parts()
    for i in (0, 1):
        _land(landing, i, parts[i])
    store = Store(spark, os.path.join(scratch, "store"))
    glob = f"{landing}/trip_records*.parquet"
    streams.stream_hourly_counts(spark, glob, store, DEFAULT, max_files_per_trigger=1)
    streams.stream_monthly_coverage(spark, glob, store, DEFAULT, max_files_per_trigger=1)
    _land(landing, 2, parts[2])
    counts = streams.stream_hourly_counts(spark, glob, store, DEFAULT, max_files_per_trigger=1)
    coverage = streams.stream_monthly_coverage(spark, glob, store, DEFAULT, max_files_per_trigger=1)
    events = normalize_events(read_table(spark, data_dir("sf0.001"), "trip_records"))
    assert _same(counts, hourly_counts(events, DEFAULT.start, DEFAULT.end))
    assert _same(coverage, monthly_coverage(events, DEFAULT.start))
    # A run with no new files changes nothing.
    again = streams.stream_hourly_counts(spark, glob, store, DEFAULT, max_files_per_trigger=1)
    assert _same(again, counts)


def test_stream_ingest_keeps_every_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _parts()
    _land(landing, 0, parts[0])
    table, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    glob = f"{landing}/trip_records*.parquet"
    streams.stream_ingest(spark, glob, table, ckpt)
    _land(landing, 1, parts[1])
    _land(landing, 2, parts[2])
    out = streams.stream_ingest(spark, glob, table, ckpt, max_files_per_trigger=1)
    expected = normalize_events(read_table(spark, data_dir("sf0.001"), "trip_records")).withColumn(
        "event_date", F.to_date("pickup_datetime")
    )
    assert _same(out, expected)


def test_stream_feature_table_matches_a_rebuild(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _parts()
    _land(landing, 0, parts[0])
    store = Store(spark, os.path.join(scratch, "store"))
    cal = calendar(spark, data_dir("sf0.001"))
    flags = flags_for(cal, DEFAULT)
    glob = f"{landing}/trip_records*.parquet"
    streams.stream_feature_table(spark, glob, store, flags, DEFAULT)
    _land(landing, 1, parts[1])
    _land(landing, 2, parts[2])
    out = streams.stream_feature_table(spark, glob, store, flags, DEFAULT, max_files_per_trigger=1)
    events = normalize_events(read_table(spark, data_dir("sf0.001"), "trip_records"))
    assert _same(out, feature_frame_from_events(events, cal, DEFAULT))


def test_counts_stream_can_keep_running(spark, scratch):
    from hourcast.operators.incremental import MergedTable

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = _parts()
    _land(landing, 0, parts[0])
    store = Store(spark, os.path.join(scratch, "store"))
    query = streams.stream_hourly_counts(
        spark, f"{landing}/trip_records*.parquet", store, DEFAULT, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        _land(landing, 1, parts[1])
        _land(landing, 2, parts[2])
        query.processAllAvailable()
    finally:
        query.stop()
    events = normalize_events(read_table(spark, data_dir("sf0.001"), "trip_records"))
    assert _same(MergedTable(store.sub("counts")).read(), hourly_counts(events, DEFAULT.start, DEFAULT.end))


def test_a_replaced_file_is_read_again(spark, scratch):
    parts = _parts()
    counted = lambda: jobs.stream_monthly_coverage(spark, scratch).agg(F.sum("trips")).first()[0]
    expected = lambda *tables: sum(monthly_coverage(normalize_events(spark.createDataFrame(t.to_pandas())), DEFAULT.start).agg(F.sum("trips")).first()[0] for t in tables)
    _land(scratch, 0, parts[0])
    assert counted() == expected(parts[0])
    _land(scratch, 1, parts[1])
    place = jobs.progress_store(spark, scratch, f"stream_coverage/{config_tag(DEFAULT)}").root
    assert counted() == expected(parts[0], parts[1])
    assert jobs.progress_store(spark, scratch, f"stream_coverage/{config_tag(DEFAULT)}").root == place
    _land(scratch, 1, parts[2].slice(0, parts[2].num_rows // 2))
    assert counted() == expected(parts[0], parts[2].slice(0, parts[2].num_rows // 2))
