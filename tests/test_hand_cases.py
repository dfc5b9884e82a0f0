"""Hand-sized cases with values worked out by hand."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hourcast.config import ForecastConfig
from hourcast.operators import features as feat
from hourcast.operators import holidays as hol
from hourcast.operators import metrics, panel

EVENT_SCHEMA = "pickup_datetime timestamp_ntz, pickup_location_id string"


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_bounds_gaps_and_windows(spark):
    rows = [
        (datetime(2024, 1, 1, 0, 0), "A"),
        (datetime(2024, 1, 1, 0, 50), "A"),
        (datetime(2024, 1, 1, 2, 0), "A"),
        (datetime(2024, 1, 1, 3, 59, 59), "A"),
        (datetime(2024, 1, 1, 1, 30), "B"),
        # Outside the range or without a zone: dropped.
        (datetime(2024, 1, 1, 4, 0), "A"),
        (datetime(2023, 12, 31, 23, 59, 59), "C"),
        (datetime(2024, 1, 1, 1, 0), None),
    ]
    dense = panel.dense_demand(_events(spark, rows), "2024-01-01 00:00:00", "2024-01-01 04:00:00")
    out = feat.with_rolling_means(dense, ((2, "roll_2"),), extra=feat.lag_columns((1,)))
    got = {(r.pickup_location_id, r.spine_hour.hour): (r.pickup_count, r.lag_1h, r.roll_2) for r in out.collect()}
    assert sorted({k for k, _ in got}) == ["A", "B"]
    assert [got[("A", h)][0] for h in range(4)] == [2, 0, 1, 1]
    assert [got[("B", h)][0] for h in range(4)] == [0, 1, 0, 0]
    assert [got[("A", h)][1] for h in range(4)] == [None, 2, 0, 1]
    assert [got[("B", h)][1] for h in range(4)] == [None, 0, 1, 0]
    assert [got[("A", h)][2] for h in range(4)] == [None, 2.0, 1.0, 0.5]
    assert [got[("B", h)][2] for h in range(4)] == [None, 0.0, 0.5, 0.5]


@pytest.fixture()
def calendar(spark):
    rows = [
        ("US", "New Year", date(2024, 1, 1), 1, 1),
        ("US", "Civic", date(2024, 1, 15), 1, 2),
        ("US", "Civic again", date(2024, 1, 15), 0, 0),
        ("US", "Inside", date(2024, 1, 17), 1, 1),
        ("US", "Late", date(2024, 1, 26), 0, 1),
        ("GB", "Other", date(2024, 1, 10), 1, 1),
        ("us", "Lower case", date(2024, 1, 5), 0, 0),
    ]
    return spark.createDataFrame(
        rows, "region string, holiday_name string, primary_date date, preholiday_days bigint, postholiday_days bigint"
    )


def test_calendar_expansion(calendar):
    days = sorted(r[0] for r in hol.holiday_days(calendar, "US").collect())
    assert days == [date(2024, 1, d) for d in (1, 15, 17, 26)]
    windows = hol.holiday_window_dates(calendar, "US").collect()
    assert len(windows) == 10
    adjacent = sorted(r[0] for r in hol.holiday_adjacent_dates(calendar, "US").collect())
    assert adjacent == [date(2023, 12, 31)] + [date(2024, 1, d) for d in (2, 14, 16, 18, 27)]


def test_holiday_flags_exclude_each_other(spark, calendar):
    hours = panel.hour_spine(spark, "2023-12-30 00:00:00", "2024-01-30 00:00:00").withColumn(
        "pickup_location_id", F.lit("A")
    )
    flags = hol.date_flags(calendar, "US", date(2023, 12, 30), date(2024, 1, 29))
    out = hol.attach_date_flags(hours, flags, 31)
    assert out.count() == hours.count()
    per_day = {
        r.d: (r.h, r.a)
        for r in out.groupBy(F.to_date("spine_hour").alias("d"))
        .agg(F.max("is_holiday").alias("h"), F.max("is_holiday_adjacent").alias("a"))
        .collect()
    }
    assert per_day[date(2024, 1, 17)] == (1, 0)
    assert per_day[date(2024, 1, 16)] == (0, 1)
    assert per_day[date(2023, 12, 31)] == (0, 1)
    assert per_day[date(2024, 1, 5)] == (0, 0)
    assert out.where((F.col("is_holiday") == 1) & (F.col("is_holiday_adjacent") == 1)).count() == 0


@pytest.fixture()
def scored(spark):
    rows = [("A", 10, 8.0, 14), ("A", 0, 1.0, 0), ("B", 0, 1.0, 0), ("B", 0, 0.0, 2), ("C", 4, 6.0, 2)]
    return spark.createDataFrame(rows, "pickup_location_id string, pickup_count bigint, pred double, lag_168h bigint")


def test_zone_wape_and_zero_volume(scored):
    got = {r.pickup_location_id: r for r in metrics.wape_by_series(scored, "pred").collect()}
    assert got["A"].wape_model == pytest.approx(0.3) and got["A"].wape_naive == pytest.approx(0.4)
    assert got["B"].wape_model is None and got["B"].wape_naive is None
    assert got["C"].wape_model == pytest.approx(0.5) and got["C"].wape_naive == pytest.approx(0.5)
    card = {r.pickup_location_id: r.wape for r in metrics.series_scorecard(scored, "pred").collect()}
    assert card == pytest.approx({"A": 0.3, "B": 1.0, "C": 0.5})


def test_pooled_metrics_and_summary(scored):
    overall = metrics.relative_improvement(metrics.wape_overall(scored, "pred")).first()
    assert overall.wape_model_overall == pytest.approx(6 / 14)
    assert overall.wape_naive_overall == pytest.approx(8 / 14)
    assert overall.relative_improvement == pytest.approx(0.25)
    summary = metrics.baseline_win_summary(metrics.wape_by_series(scored, "pred")).first()
    assert (summary.zones_beat, summary.zones_total) == (1, 3)
    assert summary.median_wape == pytest.approx(0.3) and summary.p90_wape == pytest.approx(0.5)
    naive = metrics.naive_mae_rmse(scored).first()
    assert naive.mae_naive == pytest.approx(1.6) and naive.rmse_naive == pytest.approx(math.sqrt(4.8))
    report = metrics.evaluation_report(metrics.series_error_sums(scored, "pred")).first()
    assert report.wape_model_overall == pytest.approx(6 / 14) and report.zones_beat == 1


def test_zero_volume_everywhere_gives_null_wape(spark):
    rows = [("A", 0, 1.0, 0), ("B", 0, 0.0, 0)]
    df = spark.createDataFrame(rows, "pickup_location_id string, pickup_count bigint, pred double, lag_168h bigint")
    overall = metrics.relative_improvement(metrics.wape_overall(df, "pred")).first()
    assert overall.wape_model_overall is None and overall.relative_improvement is None
    summary = metrics.baseline_win_summary(metrics.wape_by_series(df, "pred")).first()
    assert summary.zones_beat == 0 and summary.median_wape is None


def test_bakeoff_ranks_ties_and_baseline(spark):
    rows = [("A", 3, 1, 3.0, 3.0), ("A", 5, 5, 4.0, 4.0)]
    df = spark.createDataFrame(
        rows, "pickup_location_id string, pickup_count bigint, lag_168h bigint, m1 double, m2 double"
    )
    out = {
        r.model: r
        for r in metrics.model_bakeoff(
            df, {"seasonal_naive": ("lag_168h", 168), "m1": ("m1", 1), "m2": ("m2", 1)}
        ).collect()
    }
    assert out["m1"].mae_rank == 1 and out["m2"].mae_rank == 1 and out["seasonal_naive"].mae_rank == 3
    assert out["m1"].beats_baseline and not out["seasonal_naive"].beats_baseline


def test_validation_cutoff_never_splits_an_hour(spark):
    # 10 hours with 3 rows each, then one hour with 7 rows.
    rows = [(f"z{i}", datetime(2024, 1, 1, h)) for h in range(10) for i in range(3)]
    rows += [(f"z{i}", datetime(2024, 1, 1, 10)) for i in range(7)]
    df = spark.createDataFrame(rows, "pickup_location_id string, spine_hour timestamp_ntz")
    from hourcast.operators.splits import sequential_validation_split

    out = sequential_validation_split(df, 0.1).groupBy("spine_hour").agg(
        F.countDistinct("is_validation").alias("sides"), F.max("is_validation").alias("val")
    )
    assert out.where("sides > 1").count() == 0
    # 37 rows, running share reaches 0.9 only at the last hour, so nothing is after it.
    assert out.where("val").count() == 0


def test_config_rejects_bad_ranges():
    with pytest.raises(ValueError):
        ForecastConfig(range_start="2024-01-02 00:00:00", range_end="2024-01-01 00:00:00")
    with pytest.raises(ValueError):
        ForecastConfig(range_start="2024-01-01 00:30:00")
