"""Forecast accuracy: MAE, RMSE, WAPE, MASE and summaries.

Every metric takes the name of a prediction column, so the same code scores a
fitted model, a seasonal-naive forecast or any stand-in column.  Errors are
``actual - prediction``; predictions are used as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y
from hourcast.functions import lower_quantile, safe_ratio


def _err(pred: str, y: str = Y) -> Column:
    return F.col(y).cast("double") - F.col(pred).cast("double")


def error_metrics(scored: DataFrame, pred: str, by=(), y: str = Y, prefix: str = "") -> DataFrame:
    """mean_absolute_error, mean_squared_error, root_mean_squared_error, pooled or per group."""
    e = _err(pred, y)
    aggs = [
        F.avg(F.abs(e)).alias(f"{prefix}mean_absolute_error"),
        F.avg(e * e).alias(f"{prefix}mean_squared_error"),
    ]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn(
        f"{prefix}root_mean_squared_error", F.sqrt(F.col(f"{prefix}mean_squared_error"))
    )


def evaluate_forecast(
    forecast: DataFrame, actuals: DataFrame, pred: str, aggregate: bool = True, y: str = Y
) -> DataFrame:
    """Error of a multi-step forecast against actuals matched on (zone, hour).

    With ``aggregate`` the result is one row per zone (MAE, MSE, RMSE over its
    matched hours); otherwise one row per matched hour with its error.
    """
    joined = actuals.select(KEY, TS, y).join(forecast.select(KEY, TS, pred), [KEY, TS], "inner")
    if aggregate:
        return error_metrics(joined, pred, by=[KEY], y=y)
    e = _err(pred, y)
    return joined.select(KEY, TS, y, pred, e.alias("error"), F.abs(e).alias("absolute_error"))


def bakeoff_by_series(holdout: DataFrame, models: dict[str, tuple[str, int]], baseline: str = "seasonal_naive") -> DataFrame:
    """Per zone: each model's MAE, RMSE and WAPE on the zone's shared rows, ranked within the zone.

    The per-model columns are aggregated in one pass grouped by zone, then
    turned into one row per (zone, model); the rank window is partitioned by
    zone, so no step sees more than one zone's handful of rows.
    """
    if baseline not in models:
        raise ValueError(f"baseline {baseline!r} is not among the models")
    cols = [c for c, _ in models.values()]
    rows = holdout.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    aggs = [F.sum(F.col(Y)).alias("_y")]
    for i, (col, _) in enumerate(models.values()):
        e = _err(col)
        aggs += [F.avg(F.abs(e)).alias(f"_mae{i}"), F.avg(e * e).alias(f"_mse{i}"), F.sum(F.abs(e)).alias(f"_sae{i}")]
    wide = rows.groupBy(KEY).agg(*aggs)
    stack = F.array(*[
        F.struct(
            F.lit(name).alias("model"),
            F.lit(h).cast("bigint").alias("horizon_hours"),
            F.col(f"_mae{i}").alias("mae"),
            F.sqrt(F.col(f"_mse{i}")).alias("rmse"),
            safe_ratio(F.col(f"_sae{i}"), F.col("_y")).alias("wape"),
        )
        for i, (name, (_, h)) in enumerate(models.items())
    ])
    long = wide.select(KEY, F.explode(stack).alias("m")).select(KEY, "m.*")
    w = Window.partitionBy(KEY).orderBy(F.col("mae").asc_nulls_last())
    base = F.max(F.when(F.col("model") == baseline, F.col("mae"))).over(Window.partitionBy(KEY))
    return long.select(
        KEY, "model", "horizon_hours", "mae", "rmse", "wape",
        F.rank().over(w).cast("bigint").alias("mae_rank"),
        F.coalesce(F.col("mae") < base, F.lit(False)).alias("beats_baseline"),
    )


def naive_mae_rmse(holdout: DataFrame, naive_col: str = "lag_168h", by=()) -> DataFrame:
    """MAE and RMSE of the seasonal-naive forecast (last week's value)."""
    e = _err(naive_col)
    aggs = [F.avg(F.abs(e)).alias("mae_naive"), F.sqrt(F.avg(e * e)).alias("rmse_naive")]
    return holdout.groupBy(*by).agg(*aggs) if by else holdout.agg(*aggs)


def series_error_sums(scored: DataFrame, pred: str, naive_col: str = "lag_168h") -> DataFrame:
    """Per zone: absolute error sums of model and baseline, and holdout volume."""
    return scored.groupBy(KEY).agg(
        F.sum(F.abs(_err(pred))).alias("abs_error_model"),
        F.sum(F.abs(_err(naive_col))).alias("abs_error_naive"),
        F.sum(F.col(Y)).cast("bigint").alias("holdout_trips"),
    )


def wape_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        KEY,
        safe_ratio(F.col("abs_error_model"), F.col("holdout_trips")).alias("wape_model"),
        safe_ratio(F.col("abs_error_naive"), F.col("holdout_trips")).alias("wape_naive"),
        "holdout_trips",
    )


def wape_by_series(scored: DataFrame, pred: str, naive_col: str = "lag_168h") -> DataFrame:
    """Per zone: model and naive WAPE on the same rows, and holdout volume. NULL at zero volume."""
    return wape_from_sums(series_error_sums(scored, pred, naive_col))


def evaluation_report(sums: DataFrame) -> DataFrame:
    """Pooled WAPE, relative improvement and the zone win summary in one aggregate.

    Pooled WAPE is a ratio of sums, so it is rebuilt from the per-zone sums;
    the whole report is a single pass over one row per zone.
    """
    per_zone = sums.select(
        "*",
        safe_ratio(F.col("abs_error_model"), F.col("holdout_trips")).alias("wape_model"),
        safe_ratio(F.col("abs_error_naive"), F.col("holdout_trips")).alias("wape_naive"),
    )
    out = per_zone.agg(
        safe_ratio(F.sum("abs_error_model"), F.sum("holdout_trips")).alias("wape_model_overall"),
        safe_ratio(F.sum("abs_error_naive"), F.sum("holdout_trips")).alias("wape_naive_overall"),
        F.count_if(F.col("wape_model") < F.col("wape_naive")).cast("bigint").alias("zones_beat"),
        F.count(F.lit(1)).cast("bigint").alias("zones_total"),
        lower_quantile("wape_model", 0.5).cast("double").alias("median_wape"),
        lower_quantile("wape_model", 0.9).cast("double").alias("p90_wape"),
        lower_quantile("wape_naive", 0.5).cast("double").alias("median_wape_naive"),
    )
    return out.select(
        "wape_model_overall",
        "wape_naive_overall",
        F.try_divide(
            F.col("wape_naive_overall") - F.col("wape_model_overall"), F.col("wape_naive_overall")
        ).alias("relative_improvement"),
        "zones_beat",
        "zones_total",
        "median_wape",
        "p90_wape",
        "median_wape_naive",
    )


def wape_overall(scored: DataFrame, pred: str, naive_col: str = "lag_168h") -> DataFrame:
    """Pooled WAPE: a ratio of sums over all rows, not a mean of per-zone values."""
    return scored.agg(
        F.sum(F.abs(_err(pred))).alias("_m"),
        F.sum(F.abs(_err(naive_col))).alias("_n"),
        F.sum(F.col(Y)).alias("_y"),
    ).select(
        safe_ratio(F.col("_m"), F.col("_y")).alias("wape_model_overall"),
        safe_ratio(F.col("_n"), F.col("_y")).alias("wape_naive_overall"),
    )


def relative_improvement(overall: DataFrame) -> DataFrame:
    """(naive - model) / naive; NULL when the naive WAPE is NULL or 0."""
    return overall.select(
        "wape_model_overall",
        "wape_naive_overall",
        F.try_divide(
            F.col("wape_naive_overall") - F.col("wape_model_overall"), F.col("wape_naive_overall")
        ).alias("relative_improvement"),
    )


def _quantile(col: str, p: float, approx: bool, accuracy: int) -> Column:
    if approx:
        return F.percentile_approx(F.col(col), p, accuracy)
    return lower_quantile(col, p)


def baseline_win_summary(per_series: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Strict wins over the baseline, all zones, and median / p90 zone WAPE.

    Ties and NULL WAPEs are no wins but count in the total; percentiles skip
    NULLs.  ``approx`` uses ``percentile_approx`` with relative rank error
    about 1 / ``accuracy``.
    """
    return per_series.agg(
        F.count_if(F.col("wape_model") < F.col("wape_naive")).cast("bigint").alias("zones_beat"),
        F.count(F.lit(1)).cast("bigint").alias("zones_total"),
        _quantile("wape_model", 0.5, approx, accuracy).cast("double").alias("median_wape"),
        _quantile("wape_model", 0.9, approx, accuracy).cast("double").alias("p90_wape"),
        _quantile("wape_naive", 0.5, approx, accuracy).cast("double").alias("median_wape_naive"),
    ).select(
        "zones_beat",
        "zones_total",
        safe_ratio(F.col("zones_beat"), F.col("zones_total")).alias("win_share"),
        "median_wape",
        "p90_wape",
        "median_wape_naive",
    )


def series_scorecard(scored: DataFrame, pred: str) -> DataFrame:
    """Per zone: total actual and WAPE with the denominator floored at one."""
    return scored.groupBy(KEY).agg(
        F.sum(F.col(Y)).cast("bigint").alias("total_actual"),
        F.sum(F.abs(_err(pred))).alias("_abs"),
    ).select(
        KEY,
        "total_actual",
        (F.col("_abs") / F.greatest(F.col("total_actual"), F.lit(1)).cast("double")).alias("wape"),
    )


def mase_by_series(split_rows: DataFrame, pred: str, naive_col: str = "lag_168h") -> DataFrame:
    """Holdout MAE over the training-period seasonal-naive MAE, per zone; one aggregation pass."""
    is_hold = F.col("split") == "holdout"
    is_train = F.col("split") == "train"
    out = split_rows.groupBy(KEY).agg(
        F.avg(F.when(is_hold, F.abs(_err(pred)))).alias("mae_model"),
        F.avg(F.when(is_train, F.abs(_err(naive_col)))).alias("mae_naive_train"),
    )
    return out.select(KEY, "mae_model", "mae_naive_train",
                      F.try_divide(F.col("mae_model"), F.col("mae_naive_train")).alias("mase"))


def model_bakeoff(holdout: DataFrame, models: dict[str, tuple[str, int]], baseline: str = "seasonal_naive") -> DataFrame:
    """Score several prediction columns on the same rows: MAE, RMSE, WAPE, rank, baseline win.

    ``models`` maps a model name to (prediction column, horizon in hours).
    Only rows where every model has a value are scored.  The wide rows are
    aggregated once; the per-model rows are then built from that single row.
    """
    if baseline not in models:
        raise ValueError(f"baseline {baseline!r} is not among the models")
    cols = [c for c, _ in models.values()]
    rows = holdout.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    aggs = [F.sum(F.col(Y)).alias("_y")]
    for i, (name, (col, _)) in enumerate(models.items()):
        e = _err(col)
        aggs += [F.avg(F.abs(e)).alias(f"_mae{i}"), F.avg(e * e).alias(f"_mse{i}"), F.sum(F.abs(e)).alias(f"_sae{i}")]
    wide = rows.agg(*aggs)
    stack = F.array(*[
        F.struct(
            F.lit(name).alias("model"),
            F.lit(h).cast("bigint").alias("horizon_hours"),
            F.col(f"_mae{i}").alias("mae"),
            F.sqrt(F.col(f"_mse{i}")).alias("rmse"),
            safe_ratio(F.col(f"_sae{i}"), F.col("_y")).alias("wape"),
        )
        for i, (name, (_, h)) in enumerate(models.items())
    ])
    long = wide.select(F.explode(stack).alias("m")).select("m.*")
    # A handful of rows (one per model): a global window is fine here.
    w = Window.orderBy(F.col("mae").asc_nulls_last())
    base = F.max(F.when(F.col("model") == baseline, F.col("mae"))).over(Window.partitionBy())
    return long.select(
        "model", "horizon_hours", "mae", "rmse", "wape",
        F.rank().over(w).cast("bigint").alias("mae_rank"),
        F.coalesce(F.col("mae") < base, F.lit(False)).alias("beats_baseline"),
    )
