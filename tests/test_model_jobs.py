"""Laws of the model, forecast and approximate-report jobs on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from hourcast.operators import splits, trees
from hourcast.plans import evaluation, features, models, reports
from hourcast.plans.common import DEFAULT
from tests.conftest import data_dir

D = data_dir("sf0.001")


def test_joint_model_predictions(spark):
    out = models.train_joint_gbt(spark, D)
    assert out.columns == ["pickup_location_id", "spine_hour", "pickup_count", "predicted_pickup_count"]
    hold = evaluation.holdout_features(spark, D)
    assert out.count() == hold.count()
    preds = [r[0] for r in out.select("predicted_pickup_count").collect()]
    assert all(p is not None and math.isfinite(p) for p in preds)
    scored = models.score_holdout(spark, D)
    assert scored.columns == hold.columns + ["predicted_pickup_count"]
    report = models.holdout_evaluation_report(spark, D).first()
    assert report.wape_model_overall < report.wape_naive_overall
    assert report.zones_total == hold.select("pickup_location_id").distinct().count()


def test_tuning_chooses_on_the_latest_training_hours(spark):
    depths, sizes = (2, 3), (2, 5)
    rows = {(r.max_depth, r.trees): r for r in models.tune_joint_model(spark, D, depths=depths, sizes=sizes).collect()}
    assert set(rows) == {(d, s) for d in depths for s in sizes}
    chosen = [r for r in rows.values() if r.is_chosen]
    assert len(chosen) == 1 and chosen[0].validation_wape == min(r.validation_wape for r in rows.values())
    assert all((r.holdout_wape is not None) == r.is_chosen for r in rows.values())

    # A model fitted with few trees has the error that the larger model's first trees gave.
    marked = splits.sequential_validation_split(evaluation.train_features(spark, D, DEFAULT), DEFAULT.validation_fraction)
    model = trees.fit_joint_gbt(marked.where("NOT is_validation"), {"maxDepth": 3, "maxIter": 2}, validation_col=None)
    scored = trees.predict(model, marked.where("is_validation"))
    wape, naive = scored.selectExpr(
        "sum(abs(pickup_count - predicted_pickup_count)) / sum(pickup_count)", "sum(abs(pickup_count - lag_168h)) / sum(pickup_count)"
    ).first()
    assert rows[3, 2].validation_wape == pytest.approx(wape, rel=1e-9)
    assert rows[3, 2].validation_wape_naive == pytest.approx(naive, rel=1e-12)


def test_reload_gives_identical_predictions(spark):
    out = models.persist_and_reload_model(spark, D)
    assert out.where(F.col("predicted_before") != F.col("predicted_after")).count() == 0
    assert out.where(F.col("predicted_after").isNull()).count() == 0


def test_forecast_table_and_report_order(spark):
    table = models.write_forecast_table(spark, D)
    ft = features.hourly_feature_table(spark, D)
    matches = table.join(ft, ["pickup_location_id", "spine_hour"]).groupBy("pickup_location_id", "spine_hour").count()
    assert matches.where("count != 1").count() == 0 and matches.count() == table.count()
    rows = models.forecast_vs_actual(spark, D, zones=["142", "999999"]).collect()
    assert rows and {r.pickup_location_id for r in rows} == {"142"}
    assert [r.spine_hour for r in rows] == sorted(r.spine_hour for r in rows)


def test_zone_specialist(spark):
    out = models.train_zone_gbt(spark, D)
    assert out.count() == 744
    assert out.select("pickup_location_id").distinct().collect()[0][0] == DEFAULT.specialist_zone
    imp = models.gbt_feature_importance(spark, D).collect()
    assert len(imp) == 10 and [r.rank for r in imp] == list(range(1, 11))
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9


def test_single_zone_bakeoff(spark):
    rows = {r.model: r for r in models.single_zone_bakeoff(spark, D).collect()}
    assert set(rows) == {"seasonal_naive", "arima", "zone_gbt", "joint_gbt"}
    assert rows["arima"].horizon_hours == 168 and rows["joint_gbt"].horizon_hours == 1
    assert all(math.isfinite(r.mae) and r.rmse >= r.mae for r in rows.values())


def test_arima_jobs(spark):
    fitted = models.fit_arima_per_zone(spark, D)
    zones = fitted.count()
    assert zones == evaluation.holdout_features(spark, D).select("pickup_location_id").distinct().count()
    described = models.describe_arima_models(spark, D)
    assert described.where("status NOT IN ('ok', 'constant', 'too_short')").count() == 0
    fc = models.forecast_arima_168h(spark, D)
    per_zone = fc.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("n"), F.min("spine_hour").alias("first"))
    assert per_zone.count() == zones and per_zone.where("n != 168").count() == 0
    assert per_zone.where(F.col("first") != F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")).count() == 0
    assert fc.where(F.col("arima_forecast").isNull() | F.isnan("arima_forecast")).count() == 0


def _rank_ok(values, got, p):
    values = sorted(values)
    n = len(values)
    target, tol = math.ceil(p * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_approximate_profile_and_summary(spark):
    approx = reports.climatology_profile_approx(spark, D)
    exact = reports.climatology_profile(spark, D)
    keys = ["zone", "month_num", "weekday", "hour_of_day"]
    joined = approx.alias("a").join(exact.alias("e"), keys)
    assert joined.count() == exact.count() == approx.count()
    assert joined.where("a.n_obs != e.n_obs OR abs(a.avg_pickups - e.avg_pickups) > 1e-9").count() == 0
    ft = features.hourly_feature_table(spark, D)
    sample = (
        ft.where("pickup_location_id = '142'")
        .groupBy(F.month("spine_hour").alias("m"), F.date_format("spine_hour", "EEEE").alias("w"), F.hour("spine_hour").alias("h"))
        .agg(F.collect_list("pickup_count").alias("vals"))
        .collect()
    )
    got = {
        (r.month_num, r.weekday, r.hour_of_day): r.median_pickups
        for r in approx.where("zone = '142'").collect()
    }
    assert sample and all(_rank_ok(r.vals, got[(r.m, r.w, r.h)], 0.5) for r in sample)
    summary = evaluation.baseline_win_summary_approx(spark, D).first()
    per_zone = evaluation.wape_by_zone(spark, D).collect()
    model_vals = [r.wape_model for r in per_zone if r.wape_model is not None]
    naive_vals = [r.wape_naive for r in per_zone if r.wape_naive is not None]
    assert _rank_ok(model_vals, summary.median_wape, 0.5) and _rank_ok(model_vals, summary.p90_wape, 0.9)
    assert _rank_ok(naive_vals, summary.median_wape_naive, 0.5)
    exact_summary = evaluation.baseline_win_summary(spark, D).first()
    assert (summary.zones_beat, summary.zones_total) == (exact_summary.zones_beat, exact_summary.zones_total)


def test_weather_covariate_rejects_conflicts(spark):
    from datetime import date

    from hourcast.operators.weather import ConflictingReadingsError, daily_covariate

    rows = [
        ("S", date(2024, 1, 1), 30.0, 31.0, 29.0, 0.1),
        ("S", date(2024, 1, 1), 30.0, 31.0, 29.0, 0.1),
        ("S", date(2024, 1, 2), 9999.9, 40.0, 20.0, 99.99),
    ]
    schema = "station_id string, obs_date date, temp_f double, max_temp_f double, min_temp_f double, prcp_in double"
    clean = {r.obs_date: (r.temp_f, r.prcp_in) for r in daily_covariate(spark.createDataFrame(rows, schema), "S").collect()}
    assert clean == {date(2024, 1, 1): (30.0, 0.1), date(2024, 1, 2): (None, None)}
    bad = rows + [("S", date(2024, 1, 1), 35.0, 31.0, 29.0, 0.1)]
    with pytest.raises(ConflictingReadingsError):
        daily_covariate(spark.createDataFrame(bad, schema), "S")
