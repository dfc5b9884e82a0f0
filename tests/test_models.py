"""Boosted-tree and ARIMA behaviour on generated seasonal series."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast.config import FEATURE_COLUMNS, PREDICTION, ForecastConfig
from hourcast.operators import arima, groups, splits, trees
from hourcast.operators.features import build_features
from hourcast.operators.holidays import date_flags
from hourcast.operators.panel import densify

# Ten weeks of hourly data; the last week is the holdout.
CFG = ForecastConfig(
    range_start="2024-01-01 00:00:00", range_end="2024-03-11 00:00:00", cutoff="2024-03-04 00:00:00",
    gbt_params={"maxIter": 15},
)


def _seasonal_counts(n_keys=40, seed=7):
    """Poisson counts: zone level x daily shape x weekend factor; a few near-zero zones."""
    rng = np.random.default_rng(seed)
    hours = pd.date_range(CFG.start, CFG.end, freq="h", inclusive="left")
    daily = 1 + 0.8 * np.sin((hours.hour.to_numpy() - 6) / 24 * 2 * np.pi)
    weekend = np.where(hours.dayofweek.to_numpy() >= 5, 0.6, 1.0)
    frames = []
    for k in range(n_keys):
        level = 0.05 if k < 3 else rng.uniform(1, 30)
        y = rng.poisson(level * daily * weekend)
        frames.append(pd.DataFrame({"pickup_location_id": f"z{k:02d}", "spine_hour": hours, "pickup_count": y}))
    return pd.concat(frames, ignore_index=True)


@pytest.fixture(scope="module")
def seasonal(spark):
    pdf = _seasonal_counts()
    counts = spark.createDataFrame(pdf, "pickup_location_id string, spine_hour timestamp_ntz, pickup_count bigint")
    cal = spark.createDataFrame(
        [("US", "Day", datetime(2024, 2, 19).date(), 1, 1)],
        "region string, holiday_name string, primary_date date, preholiday_days bigint, postholiday_days bigint",
    )
    flags = date_flags(cal, "US", CFG.start.date(), CFG.last_hour.date())
    ft = build_features(densify(counts.where("pickup_count > 0"), CFG.start, CFG.end), flags, CFG).cache()
    split = splits.holdout_split(ft, CFG.cutoff)
    train = splits.sequential_validation_split(splits.train_rows(split), 0.1)
    hold = splits.holdout_rows(split)
    model = trees.fit_joint_gbt(train, CFG.gbt_params)
    return dict(ft=ft, train=train, hold=hold, model=model)


def test_joint_model_scores_every_holdout_row(seasonal):
    scored = trees.predict(seasonal["model"], seasonal["hold"])
    assert scored.columns == seasonal["hold"].columns + [PREDICTION]
    preds = [r[0] for r in scored.select(PREDICTION).collect()]
    assert len(preds) == seasonal["hold"].count() == 40 * 168
    assert all(math.isfinite(p) for p in preds)


def test_joint_model_beats_the_weekly_baseline(seasonal):
    scored = trees.predict(seasonal["model"], seasonal["hold"])
    r = scored.agg(
        (F.sum(F.abs(F.col("pickup_count") - F.col(PREDICTION))) / F.sum("pickup_count")).alias("model"),
        (F.sum(F.abs(F.col("pickup_count") - F.col("lag_168h"))) / F.sum("pickup_count")).alias("naive"),
    ).first()
    assert r.model < r.naive


def test_model_with_groups_for_zones_beats_the_weekly_baseline(seasonal):
    of_zone = groups.zone_groups(seasonal["train"], most=8)
    model = trees.fit_joint_gbt(groups.with_group(seasonal["train"], of_zone), CFG.gbt_params, category="zone_group")
    assert len(model.stages[0].labels) <= 8
    # A zone that had no trips before the holdout has no group and is scored all the same.
    late = seasonal["hold"].where("pickup_location_id = 'z10'").withColumn("pickup_location_id", F.lit("late"))
    rows = groups.with_group(seasonal["hold"].unionByName(late), of_zone)
    scored = trees.predict(model, rows)
    assert scored.where("zone_group IS NULL AND predicted_pickup_count IS NOT NULL").count() == 168
    wape = lambda c: F.sum(F.abs(F.col("pickup_count") - F.col(c))) / F.sum("pickup_count")
    r = scored.agg(wape(PREDICTION).alias("model"), wape("lag_168h").alias("naive")).first()
    assert r.model < r.naive


def test_unseen_zone_still_scores(seasonal):
    row = seasonal["hold"].limit(5).withColumn("pickup_location_id", F.lit("never-seen"))
    preds = [r[0] for r in trees.predict(seasonal["model"], row).select(PREDICTION).collect()]
    assert len(preds) == 5 and all(math.isfinite(p) for p in preds)


def test_holdout_labels_do_not_influence_the_model(seasonal):
    # Same training rows; the holdout rows differ entirely.
    again = trees.fit_joint_gbt(seasonal["train"], CFG.gbt_params)
    a = trees.predict(seasonal["model"], seasonal["hold"]).orderBy("pickup_location_id", "spine_hour")
    b = trees.predict(again, seasonal["hold"].withColumn("pickup_count", F.lit(0).cast("bigint")))
    b = b.orderBy("pickup_location_id", "spine_hour")
    assert [r[0] for r in a.select(PREDICTION).collect()] == [r[0] for r in b.select(PREDICTION).collect()]


def test_reloaded_model_predicts_the_same(seasonal, scratch):
    path = f"{scratch}/joint"
    trees.save_model(seasonal["model"], path)
    trees.save_model(seasonal["model"], path)
    loaded = trees.load_model(path)
    a = trees.predict(seasonal["model"], seasonal["hold"]).withColumnRenamed(PREDICTION, "a")
    both = trees.predict(loaded, a).withColumnRenamed(PREDICTION, "b")
    assert both.where(F.col("a") != F.col("b")).count() == 0


def test_specialist_uses_only_its_zone(seasonal):
    model = trees.fit_series_gbt(seasonal["train"], "z10", FEATURE_COLUMNS, CFG.gbt_params)
    assert trees.feature_names(model) == list(FEATURE_COLUMNS)
    imp = dict(trees.feature_importance(model))
    assert abs(sum(imp.values()) - 1) < 1e-9
    # The daily cycle is the planted signal; an hour-dependent feature must carry weight.
    assert imp["hour_of_day"] + imp["lag_24h"] + imp["lag_168h"] + imp["lag_1h"] > 0.3


def test_arima_recovers_a_planted_autoregression():
    rng = np.random.default_rng(11)
    n, x = 4000, np.zeros(4000)
    e = rng.normal(size=n)
    for t in range(1, n):
        x[t] = 0.7 * x[t - 1] + e[t]
    m = arima.fit_series(x + 20)
    assert m["status"] == "ok" and m["d"] == 0
    assert m["p"] >= 1 and abs(m["ar"][0] - 0.7) < 0.15
    assert 0.8 < m["sigma2"] < 1.2


def test_arima_continues_a_pure_weekly_pattern():
    week = np.r_[np.zeros(100), np.full(68, 12.0)]
    m = arima.fit_series(np.tile(week, 5))
    assert np.allclose(arima.forecast_series(m, 168), week, atol=1e-6)


@pytest.mark.parametrize(
    "values,status",
    [(np.full(400, 3.0), "constant"), (np.zeros(400), "constant"), (np.arange(5.0), "too_short")],
)
def test_arima_fallbacks(values, status):
    m = arima.fit_series(values)
    assert m["status"] == status
    f = arima.forecast_series(m, 24)
    assert len(f) == 24 and np.all(np.isfinite(f))


def test_arima_job_gives_horizon_rows_per_zone(spark):
    start = datetime(2024, 1, 1)
    rows = []
    rng = np.random.default_rng(2)
    for zone, kind in (("a", "noise"), ("b", "constant"), ("c", "short")):
        n = 5 if kind == "short" else 24 * 21
        for h in range(n):
            y = 4 if kind == "constant" else int(rng.poisson(5))
            rows.append((zone, start + timedelta(hours=h), y))
    panel = spark.createDataFrame(rows, "pickup_location_id string, spine_hour timestamp_ntz, pickup_count bigint")
    models = arima.fit_arima(panel)
    status = {r.pickup_location_id: r.status for r in models.collect()}
    assert status == {"a": "ok", "b": "constant", "c": "too_short"}
    fc = arima.forecast_arima(models, 168)
    counts = {r[0]: r[1] for r in fc.groupBy("pickup_location_id").count().collect()}
    assert counts == {"a": 168, "b": 168, "c": 168}
    first = fc.where("pickup_location_id = 'b' AND horizon_step = 1").first()
    assert first.spine_hour == start + timedelta(hours=24 * 21) and first.arima_forecast == pytest.approx(4.0)


def test_path_contributions_add_up_to_the_prediction(spark, seasonal, scratch):
    from hourcast.operators import explain

    model = seasonal["model"]
    nodes = explain.tree_nodes(spark, model, f"{scratch}/trees")
    rows = seasonal["hold"].limit(2000)
    contrib = explain.path_contributions(model, rows, nodes, keep=("pickup_location_id", "spine_hour"))
    scored = trees.predict(model, rows).select("pickup_location_id", "spine_hour", PREDICTION)
    both = contrib.join(scored, ["pickup_location_id", "spine_hour"])
    got = both.select(
        F.max(F.abs(F.col("prediction") - F.col(PREDICTION))).alias("gap"),
        F.max(F.abs(F.col("bias") + F.aggregate("contributions", F.lit(0.0), lambda a, b: a + b) - F.col(PREDICTION))).alias("sum_gap"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert got.n == rows.count()
    assert got.gap < 1e-9 and got.sum_gap < 1e-9
    summary = {r.feature: r.mean_abs_contribution for r in explain.mean_abs_contribution(contrib, trees.feature_names(model)).collect()}
    assert set(summary) == set(trees.feature_names(model)) and all(v >= 0 for v in summary.values())


def test_short_series_are_fitted_where_the_regression_allows():
    wave = 10 + np.sin(np.arange(30.0)) + np.arange(30) % 3
    assert arima.fit_series(wave)["status"] == "ok"
    assert arima.fit_series(wave[:8])["status"] == "too_short"
    limited = arima.fit_series(wave, max_order=(1, 0))
    assert limited["p"] <= 1 and limited["q"] == 0


def test_arima_fixed_order_and_no_season():
    rng = np.random.default_rng(5)
    n, x = 3000, np.zeros(3000)
    e = rng.normal(size=n)
    for t in range(2, n):
        x[t] = 0.5 * x[t - 1] + 0.3 * x[t - 2] + e[t]
    m = arima.fit_series(x + 50, order=(2, 0, 0), seasons=())
    assert (m["p"], m["d"], m["q"]) == (2, 0, 0) and m["seasonal_periods"] == []
    assert abs(m["ar"][0] - 0.5) < 0.08 and abs(m["ar"][1] - 0.3) < 0.08
    # Far ahead, a stationary forecast returns to the series mean.
    assert abs(arima.forecast_series(m, 500)[-1] - (x + 50).mean()) < 1.0
    walk = np.cumsum(rng.normal(size=800))
    m = arima.fit_series(walk, order=(2, 1, 0))
    assert (m["p"], m["d"], m["q"]) == (2, 1, 0)
    with pytest.raises(ValueError):
        arima.fit_series(walk, order=(0, 2, 0))


def test_error_metrics_agree_with_mllib_evaluator(seasonal):
    from pyspark.ml.evaluation import RegressionEvaluator

    from hourcast.operators.metrics import error_metrics

    scored = trees.predict(seasonal["model"], seasonal["hold"]).withColumn("label", F.col("pickup_count").cast("double"))
    ours = error_metrics(scored, PREDICTION).first()
    ev = RegressionEvaluator(labelCol="label", predictionCol=PREDICTION)
    assert ours.mean_absolute_error == pytest.approx(ev.setMetricName("mae").evaluate(scored), rel=1e-9)
    assert ours.mean_squared_error == pytest.approx(ev.setMetricName("mse").evaluate(scored), rel=1e-9)
    assert ours.root_mean_squared_error == pytest.approx(ev.setMetricName("rmse").evaluate(scored), rel=1e-9)
