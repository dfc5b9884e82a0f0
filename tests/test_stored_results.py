"""Stored results: found by later applications, rebuilt for other input, and reports that retrain models."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from hourcast.plans import evaluation, features, ingest, models, reports
from hourcast.plans.common import DEFAULT, stored_feature_table
from hourcast.sources.store import Store
from tests.conftest import data_dir

D = data_dir("sf0.001")
QUICK = DEFAULT.with_(gbt_params={"maxIter": 2, "maxDepth": 3})

LATER_APPLICATION = """
import json, sys
from pyspark.sql import SparkSession
from hourcast.plans import ingest, models
from hourcast.plans.common import DEFAULT, stored_feature_table
from hourcast.sources.events import yearly_batches
from hourcast.sources.trips import read_table

data, shared, zone = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared).getOrCreate()
cfg = DEFAULT.with_(gbt_params={"maxIter": 2, "maxDepth": 3})
files = stored_feature_table(spark, data, cfg).inputFiles()
written = ingest.event_table(spark, data).load(yearly_batches(read_table(spark, data, "trip_records")))
scored = models.score_holdout(spark, data, cfg).where(f"pickup_location_id = '{zone}'").orderBy("spine_hour")
predictions = [r[0] for r in scored.select("predicted_pickup_count").collect()]
print("RESULT" + json.dumps({"files": sorted(files), "written": written, "predictions": predictions}))
"""


def test_later_application_finds_tables_and_models(spark):
    trained = models.train_joint_gbt(spark, D, QUICK).where("pickup_location_id = '142'").orderBy("spine_hour")
    ingest.ingest_trip_files(spark, D, QUICK)
    shared = spark.conf.get("spark.checkpoint.dir")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root}
    out = subprocess.run([sys.executable, "-c", LATER_APPLICATION, D, shared, "142"], env=env, capture_output=True, text=True, timeout=300)
    assert "RESULT" in out.stdout, out.stderr[-3000:]
    found = json.loads(out.stdout.split("RESULT")[1])
    assert found["files"] == sorted(stored_feature_table(spark, D, QUICK).inputFiles())
    assert found["written"] == []
    assert found["predictions"] == [r.predicted_pickup_count for r in trained.collect()]


def test_unknown_name_is_an_error(spark, scratch):
    store = Store(spark, scratch)
    with pytest.raises(FileNotFoundError):
        store.read("never stored")
    store.write(spark.range(3), "numbers", origin={"from": 1})
    assert store.exists("numbers", {"from": 1}) and not store.exists("numbers", {"from": 2})
    first = store.read("numbers")
    store.write(spark.range(5), "numbers")
    assert (first.count(), store.read("numbers").count()) == (3, 5)


def test_other_input_rebuilds_the_feature_table(spark, scratch):
    trips = spark.read.parquet(f"{D}/trip_records.parquet")
    spark.read.parquet(f"{D}/holiday_calendar.parquet").write.parquet(f"{scratch}/holiday_calendar.parquet")
    pickups = lambda: stored_feature_table(spark, scratch).agg(F.sum("pickup_count")).first()[0]
    trips.write.parquet(f"{scratch}/trip_records.parquet")
    before = pickups()
    trips.limit(1).withColumn("tpep_pickup_datetime", F.lit("2024-01-01 10:00:00").cast("timestamp_ntz")).withColumn(
        "pu_location_id", F.lit(142).cast("bigint")
    ).write.mode("append").parquet(f"{scratch}/trip_records.parquet")
    assert pickups() == before + 1


def test_raw_tables_keep_the_types_of_their_files(spark, scratch):
    time = F.lit("2024-01-05 08:00:00").cast("timestamp_ntz").alias("tpep_pickup_datetime")
    spark.range(3).select(time, F.lit(7).cast("int").alias("pu_location_id")).write.parquet(f"{scratch}/a")
    spark.range(2).select(time, F.when(F.col("id") == 0, F.lit("8")).alias("pu_location_id")).write.parquet(f"{scratch}/b")
    store = Store(spark, f"{scratch}/store")
    for _ in range(2):
        out = ingest.load_raw_tables(spark, {"2023": [f"{scratch}/a"], "2024": [f"{scratch}/b"]}, store)
        rows = {tuple(r) for r in out.where("column_name = 'pu_location_id'").collect()}
        assert rows == {("2023", "pu_location_id", "int", 3, 3), ("2024", "pu_location_id", "string", 2, 1)}
        zones = ingest.EventTable(spark, store.path("events")).read().groupBy("pickup_location_id").count()
        assert {tuple(r) for r in zones.collect()} == {("7", 3), ("8", 1), (None, 1)}


def test_volume_floor_that_some_zones_reach(spark):
    cfg = DEFAULT.with_(volume_floor=15)
    start, end = cfg.volume_window
    trips = spark.read.parquet(f"{D}/trip_records.parquet").select("tpep_pickup_datetime", "pu_location_id").toPandas()
    inside = trips[(trips.tpep_pickup_datetime >= start) & (trips.tpep_pickup_datetime < end)]
    volumes = inside.pu_location_id.dropna().astype(int).astype(str).value_counts()
    expected = volumes[volumes >= 15].to_dict()
    assert 0 < len(expected) < len(volumes)
    assert {r[0]: r[1] for r in reports.select_zones_by_volume(spark, D, cfg).collect()} == expected
    kept = features.volume_floor_feature_table(spark, D, cfg).select("pickup_location_id").distinct().collect()
    assert {r[0] for r in kept} == set(expected)


def test_broken_feature_table_is_reported(spark):
    ft = stored_feature_table(spark, D)
    with pytest.raises(features.FeatureTableCheckError, match="repeated"):
        features.feature_table_invariants(spark, D, ft=ft.union(ft.limit(1)))
    with pytest.raises(features.FeatureTableCheckError, match="panel_pickups"):
        features.feature_table_invariants(spark, D, ft=ft.withColumn("pickup_count", F.col("pickup_count") + 1))


def test_backtest_month_equals_the_holdout_report(spark):
    cfg = QUICK.with_(range_start="2024-01-01 00:00:00")
    months = {r.month: r for r in models.monthly_backtest(spark, D, cfg).collect()}
    assert sorted(months) == ["2024-02", "2024-03"]
    report = models.holdout_evaluation_report(spark, D, cfg).first()
    last = months["2024-03"]
    assert last.wape_naive == pytest.approx(report.wape_naive_overall)
    assert last.wape_model == pytest.approx(report.wape_model_overall)
    assert (last.zones_beat, last.zones_total) == (report.zones_beat, report.zones_total)


def test_weather_comparison(spark):
    days = models.weather_model_comparison(spark, D, QUICK).collect()
    assert len(days) == 31 and any(r.temp_f is None for r in days)
    hold = models.train_joint_gbt(spark, D, QUICK)
    error = F.sum(F.abs(F.col("pickup_count") - F.col("predicted_pickup_count")))
    plain = {r[0]: r[1] / r[2] for r in hold.groupBy(F.to_date("spine_hour")).agg(error, F.sum("pickup_count")).collect() if r[2]}
    assert {r.obs_date: r.wape_joint for r in days if r.trips} == pytest.approx(plain)


def test_arima_error_equals_its_definition(spark):
    zone = "142"
    got = models.arima_forecast_error(spark, D).where(f"pickup_location_id = '{zone}'").first()
    forecast = models.forecast_arima_168h(spark, D).where(f"pickup_location_id = '{zone}'").collect()
    errors = [abs(r.arima_forecast - r.pickup_count) for r in forecast]
    assert len(errors) == 168 and got.mean_absolute_error == pytest.approx(sum(errors) / 168)
    week = evaluation.holdout_features(spark, D).where(f"pickup_location_id = '{zone}' and spine_hour < '2024-03-08'").collect()
    assert got.naive_mean_absolute_error == pytest.approx(sum(abs(r.lag_168h - r.pickup_count) for r in week) / 168)
