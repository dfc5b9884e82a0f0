"""File audit, schema drift and the resumable event table."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hourcast.sources import files
from hourcast.sources.events import EventTable
from hourcast.sources.trips import normalize_events, scan_declared_schema


def _write_trips(path, zone_type, fare_type, rows):
    table = pa.table(
        {
            "tpep_pickup_datetime": pa.array([r[0] for r in rows], pa.timestamp("us")),
            "pu_location_id": pa.array([r[1] for r in rows], zone_type),
            "fare_amount": pa.array([r[2] for r in rows], fare_type),
        }
    )
    pq.write_table(table, path)


def test_audit_reports_missing_partial_and_ok(spark, scratch):
    # A staging folder made up for the test: one good file, one truncated, one
    # empty, one retry fragment, and one expected month absent.
    folder = os.path.join(scratch, "staging")
    os.makedirs(folder)
    _write_trips(os.path.join(folder, "trips_2024-01.parquet"), pa.int64(), pa.float64(),
                 [(datetime(2024, 1, 1, h), h, 1.0) for h in range(24)] * 50)
    with open(os.path.join(folder, "trips_2024-02.parquet"), "wb") as f:
        f.write(b"PAR1 truncated")
    open(os.path.join(folder, "trips_2024-03.parquet"), "wb").close()
    with open(os.path.join(folder, "trips_2024-01.parquet.part-0001"), "wb") as f:
        f.write(b"x" * 5000)
    listing = files.list_files(spark, f"{folder}/*")
    prefix = "file:" + folder
    got = {r.month: r for r in files.audit_source_files(spark, listing, prefix, "2024-01", "2024-04", 1000).collect()}
    assert got["2024-01"].status == "ok"
    assert got["2024-02"].status == "too_small"
    # An empty file carries no data; the listing does not show it, so it is missing.
    assert got["2024-03"].status in ("missing", "too_small")
    assert got["2024-04"].status == "missing" and got["2024-04"].path is None


def test_expected_months_cross_the_year():
    assert files.expected_months("2023-11", "2024-02") == ["2023-11", "2023-12", "2024-01", "2024-02"]


def test_drift_between_batches(spark, scratch):
    # Two made-up batch files whose zone and fare columns differ in type.
    a, b = os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")
    _write_trips(a, pa.int32(), pa.float64(), [(datetime(2023, 12, 31, 23), 7, 1.5), (datetime(2024, 1, 1), None, 2.0)])
    _write_trips(b, pa.int64(), pa.int64(), [(datetime(2024, 1, 2, 5), 142, 3), (datetime(2024, 1, 2, 5), 142, 3)])
    # Each batch with its own inferred schema.
    per_batch = [normalize_events(spark.read.parquet(p)) for p in (a, b)]
    stacked = per_batch[0].unionByName(per_batch[1])
    # One scan that declares only the two needed columns.
    declared = normalize_events(scan_declared_schema(spark, a, b))
    expected = sorted([(datetime(2023, 12, 31, 23), "7"), (datetime(2024, 1, 1), None),
                       (datetime(2024, 1, 2, 5), "142"), (datetime(2024, 1, 2, 5), "142")], key=str)
    assert sorted(map(tuple, stacked.collect()), key=str) == expected
    assert sorted(map(tuple, declared.collect()), key=str) == expected


def _events(spark, rows):
    return spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_location_id string")


def test_event_table_resumes_without_doubling(spark, scratch):
    batches = {
        "2023": _events(spark, [(datetime(2023, 12, 31, 23, 59), "1"), (datetime(2024, 1, 2), "2")]),
        "2024": _events(spark, [(datetime(2024, 1, 5), "1"), (datetime(2024, 1, 5), "1"), (datetime(2008, 1, 1), None)]),
    }
    table = EventTable(spark, os.path.join(scratch, "events"))
    assert table.load(batches, stop_after=1) == ["2023"]
    assert table.manifest() == []
    # Half of the second batch reaches its folder before a stop.
    batches["2024"].limit(1).withColumn("event_date", F.to_date("pickup_datetime")).write.mode("append").partitionBy(
        "event_date"
    ).parquet(table.batch_path("2024"))
    assert table.load(batches) == ["2024"]
    rows = sorted(map(tuple, table.read().collect()), key=str)
    assert len(rows) == 5
    assert rows.count((datetime(2024, 1, 5), "1", datetime(2024, 1, 5).date())) == 2
    # The late row of batch 2023 sits under its own date.
    assert (datetime(2024, 1, 2), "2", datetime(2024, 1, 2).date()) in rows
    assert table.load(batches) == []
    assert sorted(map(tuple, table.read().collect()), key=str) == rows


def test_event_table_append_is_idempotent(spark, scratch):
    table = EventTable(spark, os.path.join(scratch, "events"))
    table.load({"2023": _events(spark, [(datetime(2023, 12, 1), "1")])})
    late = _events(spark, [(datetime(2024, 2, 28, 23), "1"), (datetime(2024, 3, 1), "2")])
    assert table.append("trips_2024-03", late)
    assert not table.append("trips_2024-03", late)
    dates = sorted(r.event_date for r in table.read().collect())
    assert [str(d) for d in dates] == ["2023-12-01", "2024-02-28", "2024-03-01"]
