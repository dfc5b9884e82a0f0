"""Late rows: only the months they reach are rewritten, and the table equals a full rebuild."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hourcast.operators.incremental import MergedTable, MonthlyFeatures, refresh_features
from hourcast.plans.common import DEFAULT, calendar, events, feature_frame_from_events, flags_for
from hourcast.sources.events import input_identity
from hourcast.sources.store import Store
from tests.conftest import data_dir

D = data_dir("sf0.001")


def _event(spark, time, zone="142"):
    return spark.createDataFrame([(datetime.fromisoformat(time), zone)], "pickup_datetime timestamp_ntz, pickup_location_id string")


def _files(store):
    rows = store.read("rows").select("month", F.col("_metadata.file_path")).distinct().collect()
    return {month: {r[1] for r in rows if r[0] == month} for month in {r[0] for r in rows}}


@pytest.mark.parametrize(
    "time, zone, rewritten",
    [
        ("2024-01-10 08:30:00", "142", {"2024-01"}),
        ("2024-01-28 08:30:00", "142", {"2024-01", "2024-02"}),
        ("2024-03-31 23:00:00", "142", {"2024-03"}),
        ("2024-04-01 00:00:00", "142", set()),
        ("2024-01-10 08:30:00", "new", {"2023-09", "2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03"}),
    ],
)
def test_only_reached_months_are_rewritten(spark, scratch, time, zone, rewritten):
    cal, ev, late = calendar(spark, D), events(spark, D), _event(spark, time, zone)
    flags = flags_for(cal, DEFAULT)
    counts, features = MergedTable(Store(spark, f"{scratch}/counts")), MonthlyFeatures(Store(spark, f"{scratch}/features"))
    refresh_features(counts, features, ev, "history", flags, DEFAULT)
    before = _files(features.store)
    for _ in range(2):
        out = refresh_features(counts, features, late, "late", flags, DEFAULT)
    after = _files(features.store)
    assert {month for month in after if after[month] != before[month]} == rewritten
    full = feature_frame_from_events(ev.unionByName(late), cal, DEFAULT)
    assert out.exceptAll(full).count() == full.exceptAll(out).count() == 0


def test_identity_of_files(spark, scratch):
    part = lambda n: spark.range(n).withColumn("b", F.col("id") % 2)
    part(10).repartition(4).write.parquet(f"{scratch}/a")
    read = lambda: spark.read.parquet(f"{scratch}/a").select(F.col("id").cast("string").alias("x"), "b")
    first = input_identity(read())
    assert first == input_identity(read()) and first["rows"] == 10
    assert first != input_identity(read().where("b = 0"))
    part(1).write.mode("append").parquet(f"{scratch}/a")
    assert first != input_identity(read())
    assert input_identity(part(3)) == input_identity(part(3)) != input_identity(part(4))
