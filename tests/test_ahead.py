"""Forecasts after the history against the fitted model itself."""

import math
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from hourcast.functions import ntz_literal
from hourcast.operators import trees
from hourcast.operators.ahead import forecast_ahead
from hourcast.plans import models
from hourcast.plans.common import DEFAULT, calendar, flags_for, stored_feature_table
from tests.conftest import data_dir

D = data_dir("sf0.001")
QUICK = DEFAULT.with_(gbt_params={"maxIter": 3, "maxDepth": 4, "minInstancesPerNode": 1})


def test_first_hours_equal_the_model_on_the_same_features(spark):
    """The hours lie inside the known history, so their feature rows exist; only the second needs a forecast."""
    ft = stored_feature_table(spark, D, QUICK)
    cfg = QUICK.with_(range_end="2024-03-25 09:00:00")
    model = models.fit_joint(ft.where("lag_168h is not null"), cfg)
    flags, folder = flags_for(calendar(spark, D), DEFAULT), tempfile.mkdtemp(prefix="hourcast-test-")
    at = lambda k: ft.where(F.col("spine_hour") == ntz_literal(cfg.end + timedelta(hours=k)))
    known = ft.where(F.col("spine_hour") < ntz_literal(cfg.end))
    ahead = forecast_ahead(model, known, flags, [cfg.end], 3, cfg, f"{folder}/a").orderBy("pickup_location_id", "step").toPandas()

    first = trees.predict(model, at(0)).orderBy("pickup_location_id").toPandas()
    step1 = ahead[ahead.step == 1]
    assert list(step1.lag_168h) == list(first.lag_168h)
    assert list(step1.predicted_pickup_count) == pytest.approx(list(first.predicted_pickup_count), abs=1e-9)
    assert step1.predicted_pickup_count.nunique() > 1

    stand_in = spark.createDataFrame(
        [(z, float(p), float(p - y)) for z, p, y in zip(first.pickup_location_id, first.predicted_pickup_count, first.pickup_count)],
        "pickup_location_id string, forecast double, off double",
    )
    second = at(1).join(stand_in, "pickup_location_id").withColumns({
        "lag_1h": F.col("forecast"),
        "roll_mean_24h": F.col("roll_mean_24h") + F.col("off") / 24,
        "roll_mean_7d": F.col("roll_mean_7d") + F.col("off") / 168,
    })
    expected = trees.predict(model, second).orderBy("pickup_location_id").toPandas().predicted_pickup_count
    assert list(ahead[ahead.step == 2].predicted_pickup_count) == pytest.approx(list(expected), abs=1e-9)

    shorter = forecast_ahead(model, ft, flags, [cfg.end], 2, cfg, f"{folder}/b").orderBy("pickup_location_id", "step").toPandas()
    assert shorter.equals(ahead[ahead.step <= 2].reset_index(drop=True))
    with pytest.raises(ValueError, match="at most 168 hours"):
        forecast_ahead(model, known, flags, [cfg.end], 169, cfg, f"{folder}/c")


def test_week_after_the_history(spark):
    rows = models.next_week_forecast(spark, D, QUICK).toPandas()
    assert rows.groupby("pickup_location_id").step.apply(lambda s: sorted(s) == list(range(1, 169))).all()
    assert rows.predicted_pickup_count.map(math.isfinite).all()
    assert str(rows.spine_hour.min()) == "2024-04-01 00:00:00" and str(rows.spine_hour.max()) == "2024-04-07 23:00:00"


def test_week_ahead_by_lead_day(spark):
    """The first hour's forecast is the one-hour-ahead one; the true counts give the same totals."""
    rows = models.week_ahead_backtest(spark, D, QUICK).toPandas().sort_values(["origin", "lead_day"])
    assert [str(o) for o in rows.origin.unique()] == ["2024-03-01", "2024-03-08", "2024-03-15", "2024-03-22"]
    assert list(rows.lead_day) == [1, 2, 3, 4, 5, 6, 7] * 4
    hold = models.score_holdout(spark, D, QUICK).where("spine_hour < '2024-03-02'").toPandas()
    first = rows.iloc[0]
    assert first.trips == hold.pickup_count.sum()
    assert first.wape_naive == pytest.approx((hold.pickup_count - hold.lag_168h).abs().sum() / first.trips)
    assert first.wape_hour_ahead == pytest.approx((hold.pickup_count - hold.predicted_pickup_count).abs().sum() / first.trips)


def test_ranges_hold_most_counts(spark):
    rows = models.forecast_ranges(spark, D, QUICK).toPandas()
    width = (rows.high - rows.low).groupby(rows.pickup_location_id)
    assert (width.max() - width.min()).max() < 1e-9 and width.min().min() >= 0
    assert ((rows.low <= rows.pickup_count) & (rows.pickup_count <= rows.high)).mean() > 0.85
