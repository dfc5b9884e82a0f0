"""Demand profiles kept current month by month."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators.profiles import merged_profile, profile_parts, refresh_profile
from hourcast.operators.reports import climatology
from hourcast.sources.store import Store

COLUMNS = "pickup_location_id string, spine_hour timestamp_ntz, pickup_count bigint"


def hours(spark, zones, start, days):
    draws = np.random.default_rng(3)
    return spark.createDataFrame(
        [(z, start + timedelta(hours=h), int(draws.poisson(5 + h % 24))) for z in zones for h in range(24 * days)], COLUMNS
    )


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_new_months_and_zones_give_the_profile_of_all_hours(spark, scratch):
    store, start, later = Store(spark, scratch), datetime(2022, 12, 1), datetime(2024, 1, 1)
    first = hours(spark, "ab", start, 60)
    assert same(refresh_profile(store, "parts", first, start), climatology(first))
    # January comes a second time, a year later: its parts are merged with the stored ones.
    second = first.unionByName(hours(spark, "ab", later, 40))
    for _ in range(2):
        assert same(refresh_profile(store, "parts", second, later), climatology(second))
    third = second.unionByName(hours(spark, "c", start, 60)).unionByName(hours(spark, "c", later, 40))
    assert same(refresh_profile(store, "parts", third, later), climatology(third))


def test_a_refresh_reads_no_older_month(spark, scratch):
    store, start, later = Store(spark, scratch), datetime(2023, 11, 1), datetime(2023, 12, 5)
    panel = hours(spark, "ab", start, 61)
    before = refresh_profile(store, "parts", panel, start).where("month_num = 11").collect()
    # Older hours that fail when read.
    trap = panel.withColumn("pickup_count", F.when(F.month("spine_hour") == 11, F.raise_error(F.lit("read")).cast("bigint")).otherwise(F.lit(1)))
    got = refresh_profile(store, "parts", trap, later)
    assert sorted(got.where("month_num = 11").collect()) == sorted(before)
    assert got.where("month_num = 12 and avg_pickups != 1").isEmpty()


def test_medians_of_many_hours_are_close(spark):
    draws = np.random.default_rng(8).integers(0, 10**6, 40_000)
    rows = [("a", datetime(2020 + i % 4, 1, 1 + 7 * (i % 3)), int(v)) for i, v in enumerate(draws)]
    panel = spark.createDataFrame(rows, COLUMNS)
    for r in merged_profile(profile_parts(panel)).collect():
        values = np.sort([v for _, t, v in rows if t.strftime("%A") == r["weekday"]])
        assert len(values) == r["n_obs"] and r["avg_pickups"] == pytest.approx(values.mean())
        rank = np.searchsorted(values, r["median_pickups"], "right")
        assert r["median_pickups"] in values and abs(rank - math.ceil(len(values) / 2)) <= 0.01 * len(values) + 1
