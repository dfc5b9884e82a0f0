"""Holdout splits and accuracy reports over the stored feature table.

The report jobs take the name of the prediction column to score.  Without a
fitted model they score ``roll_mean_7d`` (the trailing weekly mean), a
prediction every feature row already carries; the model jobs in
:mod:`hourcast.plans.models` pass their own predictions through the same
operators.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y, ForecastConfig
from hourcast.functions import ntz_literal
from hourcast.operators import groups, metrics, splits
from hourcast.plans.common import DEFAULT, stored_feature_table

STAND_IN = "roll_mean_7d"


def split_rows(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """All warm feature rows with their 'train' / 'holdout' label."""
    return splits.holdout_split(stored_feature_table(spark, data_dir, cfg), cfg.cutoff)


def holdout_features(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Warm feature rows at or after the cutoff (the time filter reaches the Parquet scan)."""
    return splits.warm_holdout(stored_feature_table(spark, data_dir, cfg), cfg.cutoff)


def train_features(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Warm feature rows before the cutoff."""
    return splits.warm_train(stored_feature_table(spark, data_dir, cfg), cfg.cutoff)


def holdout_split(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Warm rows split into training and holdout at the cutoff."""
    return split_rows(spark, data_dir, cfg).select(KEY, TS, "split")


def sequential_validation_split(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The latest tenth of the training hours marked as validation."""
    train = train_features(spark, data_dir, cfg).select(KEY, TS)
    return splits.sequential_validation_split(train, cfg.validation_fraction)


def naive_mae_rmse(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """MAE and RMSE of same-hour-last-week over the pooled holdout."""
    return metrics.naive_mae_rmse(holdout_features(spark, data_dir, cfg))


def regressor_error_metrics(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN
) -> DataFrame:
    """MAE, MSE and RMSE of a prediction column over the pooled holdout."""
    return metrics.error_metrics(holdout_features(spark, data_dir, cfg), pred)


def multi_step_forecast_error(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per-zone error of a week-ahead forecast that repeats the last training week.

    The forecast for hour cutoff + i is the count at cutoff - 168 + i, so it
    never sees a holdout value; it is joined to the actuals on (zone, hour).
    """
    h = cfg.forecast_horizon
    ft = stored_feature_table(spark, data_dir, cfg)
    cut = cfg.cutoff_ts
    last_week = ft.where(
        (F.col(TS) >= ntz_literal(cut - timedelta(hours=h))) & (F.col(TS) < ntz_literal(cut))
    ).select(KEY, (F.col(TS) + F.expr(f"INTERVAL {h} HOURS")).alias(TS), F.col(Y).alias("forecast"))
    actual = ft.where(
        (F.col(TS) >= ntz_literal(cut)) & (F.col(TS) < ntz_literal(cut + timedelta(hours=h)))
    ).select(KEY, TS, Y)
    return metrics.evaluate_forecast(last_week, actual, "forecast")


def wape_by_zone(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Per zone, prediction WAPE against the weekly naive WAPE on the same holdout rows."""
    return metrics.wape_by_series(holdout_features(spark, data_dir, cfg), pred).orderBy(
        F.desc("holdout_trips"), KEY
    )


def wape_overall(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Citywide volume-weighted WAPE of the prediction and of the baseline."""
    return metrics.wape_overall(holdout_features(spark, data_dir, cfg), pred)


def baseline_win_summary(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Zones that strictly beat the baseline, with exact median and p90 zone WAPE."""
    return metrics.baseline_win_summary(metrics.wape_by_series(holdout_features(spark, data_dir, cfg), pred))


def baseline_win_summary_approx(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN
) -> DataFrame:
    """The win summary with approximate percentiles (rank error well under 1%)."""
    per_zone = metrics.wape_by_series(holdout_features(spark, data_dir, cfg), pred)
    return metrics.baseline_win_summary(per_zone, approx=True)


def relative_improvement(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Pooled WAPE gain of the prediction over the baseline, as a share of the baseline."""
    return metrics.relative_improvement(wape_overall(spark, data_dir, cfg, pred))


# Stand-in forecasters that every feature row carries: (column, horizon in hours).
BAKEOFF_COLUMNS = {
    "seasonal_naive": ("lag_168h", 168),
    "daily_naive": ("lag_24h", 24),
    "rolling_24h": ("roll_mean_24h", 1),
    "rolling_7d": ("roll_mean_7d", 1),
}


def model_bakeoff(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Several forecasters on identical holdout rows: MAE, RMSE, WAPE, rank and baseline win."""
    return metrics.model_bakeoff(holdout_features(spark, data_dir, cfg), BAKEOFF_COLUMNS)


def model_bakeoff_by_zone(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The stand-in forecasters compared within each zone: MAE, RMSE, WAPE, rank and baseline win.

    Pooled errors favour busy zones; this view shows, zone by zone, which
    forecaster is best on that zone's own holdout hours.
    """
    return metrics.bakeoff_by_series(holdout_features(spark, data_dir, cfg), BAKEOFF_COLUMNS)


def mase_by_zone(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Holdout MAE scaled by the zone's in-sample weekly naive MAE."""
    return metrics.mase_by_series(split_rows(spark, data_dir, cfg), pred)


def zone_scorecard(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, pred: str = STAND_IN) -> DataFrame:
    """Per zone: total holdout demand and WAPE with the denominator floored at one."""
    return metrics.series_scorecard(holdout_features(spark, data_dir, cfg), pred)


def forecast_by_zone_group(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per zone, a forecast from the rhythm of similar zones beside the weekly naive baseline."""
    train = train_features(spark, data_dir, cfg)
    return groups.group_forecast_accuracy(train, holdout_features(spark, data_dir, cfg), groups.zone_groups(train)).select(
        KEY, "zone_group", "training_trips", "holdout_trips", "wape_naive", "wape_group"
    )
