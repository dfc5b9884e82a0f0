"""Zones grouped by rhythm, and published results, on small made-up and real tables."""

from datetime import datetime, timedelta

import pytest

from hourcast.operators.groups import group_forecast_accuracy, zone_groups
from hourcast.plans import dashboard
from hourcast.plans.common import DEFAULT
from hourcast.sources.store import Store
from tests.conftest import data_dir

QUICK = DEFAULT.with_(gbt_params={"maxIter": 2, "maxDepth": 3})


def test_groups_follow_the_rhythm_and_not_the_volume(spark):
    start = datetime(2024, 1, 7)
    shapes = {"day": lambda h: 8 <= h % 24 < 20, "night": lambda h: h % 24 < 6, "none": lambda h: False}
    rows = [
        (f"{shape}{size}", start + timedelta(hours=h), size * inside(h), size * inside(h))
        for shape, inside in shapes.items() for size in (1, 3, 50) for h in range(336)
    ]
    panel = spark.createDataFrame(rows, "pickup_location_id string, spine_hour timestamp_ntz, pickup_count long, lag_168h long")
    groups = zone_groups(panel)
    found = {r[0]: r[1] for r in groups.collect()}
    assert found["day1"] == found["day3"] == found["day50"] != found["night1"] == found["night3"] == found["night50"]
    assert not [z for z in found if z.startswith("none")]
    scores = {r.pickup_location_id: r for r in group_forecast_accuracy(panel, panel, groups).collect()}
    assert scores["day3"].wape_group == pytest.approx(0) and scores["day3"].training_trips == 3 * 12 * 14
    assert (scores["none1"].zone_group, scores["none1"].holdout_trips, scores["none1"].wape_group) == (None, 0, None)


def test_published_results_open_by_name(spark, scratch):
    store = Store(spark, f"{scratch}/published")
    with pytest.raises(FileNotFoundError):
        dashboard.published_accuracy(store, "features", "joint")
    dashboard.publish_results(store, data_dir("sf0.001"), "features", "joint", QUICK)
    rows = dashboard.published_accuracy(store, "features", "joint").collect()
    assert len(rows) == store.read("features").select("pickup_location_id").distinct().count()
    assert all(r.wape == pytest.approx(r.wape_when_stored) for r in rows)
