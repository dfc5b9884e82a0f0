"""Model jobs: boosted trees and per-zone ARIMA, stored, scored and evaluated."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from multiprocessing.pool import ThreadPool
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from hourcast.config import FEATURE_COLUMNS, KEY, PREDICTION, TS, Y, ForecastConfig
from hourcast.functions import ntz_literal
from hourcast.functions.stats import lower_quantile
from hourcast.operators import arima, explain, groups, metrics, splits, trees
from hourcast.operators.ahead import forecast_ahead
from hourcast.operators.holidays import date_flags
from hourcast.plans.common import DEFAULT, calendar, config_tag, origin, stored_feature_table
from hourcast.plans.evaluation import holdout_features, train_features
from hourcast.plans.features import daily_weather_covariate, weather_joined_features
from hourcast.sources.store import Store, default_store


def _store(spark: SparkSession, data_dir: str) -> Store:
    return default_store(spark, data_dir)


def _stored_model(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig, name: str, refit: bool, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    store, made_from = _store(spark, data_dir), origin(spark, data_dir, cfg)
    if not refit and store.exists(name, made_from):
        return trees.load_model(store.current_path(name))
    model = fit()
    store.replace(name, partial(trees.save_model, model), made_from)
    return model


def fit_joint(train: DataFrame, cfg: ForecastConfig, features: Sequence[str] = FEATURE_COLUMNS) -> PipelineModel:
    """The joint model of the given training rows; the latest of them validate."""
    return trees.fit_joint_gbt(splits.sequential_validation_split(train, cfg.validation_fraction), cfg.gbt_params, feature_cols=features)


def joint_model(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, refit: bool = False) -> PipelineModel:
    """The stored joint model; fitted and stored (replacing any earlier one) when absent or made from other input."""
    fit = lambda: fit_joint(train_features(spark, data_dir, cfg), cfg)
    return _stored_model(spark, data_dir, cfg, f"models/joint_gbt/{config_tag(cfg)}", refit, fit)


def train_joint_gbt(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Fit and store the joint model; return its holdout predictions."""
    model = joint_model(spark, data_dir, cfg, refit=True)
    return trees.predict(model, holdout_features(spark, data_dir, cfg)).select(KEY, TS, Y, PREDICTION)


def train_grouped_gbt(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, most_groups: int = 255) -> DataFrame:
    """Fit and store a joint model that knows a zone by its group of similar weeks; return its holdout predictions.

    The model of :func:`train_joint_gbt` has a category for each zone, so its split
    statistics grow with the zones.  Here they have the same size for any number of
    them, and a zone's level comes from its lags and trailing means.
    The groups come from training hours only and are stored beside the model.
    """
    store, made_from, tag = _store(spark, data_dir), origin(spark, data_dir, cfg), config_tag(cfg)
    train = train_features(spark, data_dir, cfg)
    of_zone = store.write(groups.zone_groups(train, most_groups), f"zone_groups/{tag}", origin=made_from)
    marked = splits.sequential_validation_split(groups.with_group(train, of_zone), cfg.validation_fraction)
    model = trees.fit_joint_gbt(marked, cfg.gbt_params, category="zone_group")
    store.replace(f"models/grouped_gbt/{tag}", partial(trees.save_model, model), made_from)
    rows = groups.with_group(holdout_features(spark, data_dir, cfg), of_zone)
    return trees.predict(model, rows).select(KEY, TS, "zone_group", Y, PREDICTION)


def tune_joint_model(
    spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, depths: Sequence[int] = (4, 6, 8), sizes: Sequence[int] = (20, 60)
) -> DataFrame:
    """Choose the joint model's tree depth and number of trees on the latest training hours; score the choice on the holdout.

    One model a depth is fitted, with the most trees, and its first trees are
    scored as the smaller models.  Equal errors go to fewer trees, then to the
    lower depth.  The chosen setting is fitted anew on all training rows and
    stored; no holdout row has a part in the choice.
    """
    train, hold = train_features(spark, data_dir, cfg), holdout_features(spark, data_dir, cfg)
    marked = splits.sequential_validation_split(train, cfg.validation_fraction)
    earlier, latest = marked.where(~F.col("is_validation")), marked.where("is_validation")
    fit = lambda rows, depth, size: trees.fit_joint_gbt(rows, {**cfg.gbt_params, "maxDepth": depth, "maxIter": size}, validation_col=None)
    n, trips, naive = latest.agg(F.count(F.lit(1)), F.sum(Y), F.sum(F.abs(F.col(Y) - F.col("lag_168h")))).first()
    errors_of = inheritable_thread_target(spark)(lambda depth: trees.errors_by_tree_count(fit(earlier, depth, max(sizes)), latest) if trips else None)
    # Boosting is many small jobs one after the other, so the depths are fitted side by side.
    with ThreadPool(len(depths)) as pool:
        fitted = pool.map(errors_of, depths)
    wapes = {}
    for depth, errors in zip(depths, fitted, strict=True):
        wapes |= {(size, depth): errors[size - 1] * n / trips if errors else None for size in sizes}
    size, depth = min(wapes, key=lambda setting: (wapes[setting] or 0.0, setting))

    model = fit(train, depth, size)
    _store(spark, data_dir).replace(f"models/tuned_joint_gbt/{config_tag(cfg)}", partial(trees.save_model, model), origin(spark, data_dir, cfg))
    error = F.sum(F.abs(F.col(Y) - F.col(PREDICTION)))
    holdout_wape = trees.predict(model, hold).agg(metrics.safe_ratio(error, F.sum(Y))).first()[0]
    rows = [
        (d, s, wape, float(naive) / trips if trips else None, (s, d) == (size, depth), holdout_wape if (s, d) == (size, depth) else None)
        for (s, d), wape in wapes.items()
    ]
    columns = "max_depth bigint, trees bigint, validation_wape double, validation_wape_naive double, is_chosen boolean, holdout_wape double"
    return spark.createDataFrame(rows, columns)


def zone_model(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, refit: bool = False) -> PipelineModel:
    zone = cfg.specialist_zone
    fit = lambda: trees.fit_series_gbt(train_features(spark, data_dir, cfg), zone, FEATURE_COLUMNS, cfg.gbt_params)
    return _stored_model(spark, data_dir, cfg, f"models/zone_gbt/{zone}/{config_tag(cfg)}", refit, fit)


def train_zone_gbt(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Fit and store the specialist for one zone; return its holdout predictions."""
    model = zone_model(spark, data_dir, cfg, refit=True)
    rows = holdout_features(spark, data_dir, cfg).where(F.col(KEY) == F.lit(cfg.specialist_zone))
    return trees.predict(model, rows).select(KEY, TS, Y, PREDICTION)


def score_holdout(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Holdout feature rows scored by the stored joint model, every input column kept."""
    return trees.predict(joint_model(spark, data_dir, cfg), holdout_features(spark, data_dir, cfg))


def persist_and_reload_model(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Fit the joint model, store it under a name, load it back, and score the holdout with both."""
    model = joint_model(spark, data_dir, cfg, refit=True)
    store = _store(spark, data_dir)
    store.replace("models/named/joint_gbt", partial(trees.save_model, model))
    reloaded = trees.load_model(store.current_path("models/named/joint_gbt"))
    rows = holdout_features(spark, data_dir, cfg)
    before = trees.predict(model, rows).withColumnRenamed(PREDICTION, "predicted_before")
    both = trees.predict(reloaded, before).withColumnRenamed(PREDICTION, "predicted_after")
    return both.select(KEY, TS, Y, "predicted_before", "predicted_after")


def write_forecast_table(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Store holdout predictions with actuals so reports need no model; read back."""
    scored = score_holdout(spark, data_dir, cfg).select(KEY, TS, Y, PREDICTION)
    return _store(spark, data_dir).write(scored, "forecast_table")


def next_week_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecast every zone for the hours after the history ends, with a joint model of all its warm rows; stored.

    The latest rows validate the model and none are held out.
    """
    store, ft = _store(spark, data_dir), stored_feature_table(spark, data_dir, cfg)
    model = fit_joint(ft.where(F.col("lag_168h").isNotNull()), cfg)
    ahead = _ahead(spark, data_dir, cfg, model, ft, [cfg.end])
    return store.write(ahead.select(KEY, TS, "step", "lag_168h", PREDICTION), "next_week_forecast")


def _ahead(spark: SparkSession, data_dir: str, cfg: ForecastConfig, model: PipelineModel, ft: DataFrame, origins: list[datetime]) -> DataFrame:
    last_day = (origins[-1] + timedelta(hours=cfg.forecast_horizon - 1)).date()
    flags = date_flags(calendar(spark, data_dir), cfg.region, origins[0].date(), last_day)
    path = _store(spark, data_dir).path(f"forecast_steps/{uuid4().hex}")
    return forecast_ahead(model, ft, flags, origins, cfg.forecast_horizon, cfg, path)


def week_ahead_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Error of forecasts for a whole week by lead day, for every full week of the holdout.

    The joint model is fitted once, before the cutoff.  From each week's start on
    it reads its own forecasts; its one-hour-ahead predictions, which read the
    true counts, and the weekly naive baseline are scored on the same hours.
    """
    week = timedelta(hours=cfg.season_hours)
    origins = [cfg.cutoff_ts + k * week for k in range((cfg.end - cfg.cutoff_ts) // week)]
    if not origins:
        raise ValueError("the holdout is shorter than a week")
    model, ft = joint_model(spark, data_dir, cfg), stored_feature_table(spark, data_dir, cfg)
    ahead = _ahead(spark, data_dir, cfg, model, ft, origins).select("origin", "step", KEY, TS, F.col(PREDICTION).alias("week_ahead"))
    scored = trees.predict(model, holdout_features(spark, data_dir, cfg)).select(KEY, TS, Y, "lag_168h", PREDICTION)
    rows = ahead.join(scored, [KEY, TS])
    trips = F.sum(Y).cast("bigint")
    wape = lambda c: metrics.safe_ratio(F.sum(F.abs(F.col(Y) - F.col(c))), trips)
    return rows.groupBy(F.to_date("origin").alias("origin"), (F.floor((F.col("step") - 1) / 24) + 1).alias("lead_day")).agg(
        trips.alias("trips"),
        wape("lag_168h").alias("wape_naive"),
        wape(PREDICTION).alias("wape_hour_ahead"),
        wape("week_ahead").alias("wape_week_ahead"),
    )


def forecast_ranges(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, share: float = 0.9) -> DataFrame:
    """Every holdout forecast with a range that should hold ``share`` of the counts.

    A zone's range reaches as far as that share of its errors on the validation
    hours did, the latest hours before the cutoff, which also ended the training.
    """
    model = joint_model(spark, data_dir, cfg)
    marked = splits.sequential_validation_split(train_features(spark, data_dir, cfg), cfg.validation_fraction)
    errors = trees.predict(model, marked.where("is_validation")).select(KEY, F.abs(F.col(Y) - F.col(PREDICTION)).alias("error"))
    margins = errors.groupBy(KEY).agg(lower_quantile("error", share).alias("margin"))
    scored = trees.predict(model, holdout_features(spark, data_dir, cfg)).join(margins, KEY, "left")
    low, high = F.col(PREDICTION) - F.col("margin"), F.col(PREDICTION) + F.col("margin")
    return scored.select(KEY, TS, Y, PREDICTION, low.alias("low"), high.alias("high"))


def forecast_vs_actual(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, zones=None) -> DataFrame:
    """Predicted against actual over the holdout for the chosen zones (default all), in time order."""
    from hourcast.operators.reports import forecast_vs_actual as fva

    return fva(score_holdout(spark, data_dir, cfg).select(KEY, TS, Y, PREDICTION), zones)


def gbt_feature_importance(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """How much each feature of the stored single-zone tree contributes to its predictions, ranked.

    - ``importance``: MLlib's split-gain importance, read off the fitted trees.
    - ``mean_abs_contribution``: the mean absolute path attribution of the
      feature over the zone's holdout rows (bias plus attributions equals
      each prediction).
    - ``holdout_mae_increase``: how much holdout MAE grows when the feature
      is replaced by its training mean; one copy of the holdout rows per
      feature is scored in a single job.
    """
    zone = cfg.specialist_zone
    model = zone_model(spark, data_dir, cfg)
    names = trees.feature_names(model)
    rows = holdout_features(spark, data_dir, cfg).where(F.col(KEY) == F.lit(zone))
    rows = rows.withColumns({c: F.col(c).cast("double") for c in names})
    train = train_features(spark, data_dir, cfg).where(F.col(KEY) == F.lit(zone))
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in names]).first()
    copies = rows.withColumn("_feature", F.lit(None).cast("string"))
    for name in names:
        fill = means[name] if means[name] is not None else 0.0
        copies = copies.unionByName(
            rows.withColumn(name, F.lit(float(fill))).withColumn("_feature", F.lit(name))
        )
    err = F.abs(F.col(Y).cast("double") - F.col(PREDICTION))
    mae = trees.predict(model, copies).groupBy("_feature").agg(F.avg(err).alias("mae"))
    # One row per copy (features + 1), so a global window is cheap here.
    base = F.max(F.when(F.col("_feature").isNull(), F.col("mae"))).over(Window.partitionBy())
    per_feature = mae.select("_feature", "mae", base.alias("base_mae")).where(F.col("_feature").isNotNull())
    nodes = explain.tree_nodes(spark, model, _store(spark, data_dir).path(f"models/zone_gbt_trees/{zone}"))
    contrib = explain.mean_abs_contribution(explain.path_contributions(model, rows, nodes), names)
    imp = spark.createDataFrame(trees.feature_importance(model), "feature string, importance double")
    out = imp.join(contrib, "feature", "left").join(per_feature, imp["feature"] == per_feature["_feature"], "left")
    return out.select(
        "feature",
        "importance",
        "mean_abs_contribution",
        (F.col("mae") - F.col("base_mae")).alias("holdout_mae_increase"),
        F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("bigint").alias("rank"),
    )


def _arima_models(spark: SparkSession, data_dir: str, cfg: ForecastConfig, refit: bool = False) -> DataFrame:
    store = _store(spark, data_dir)
    name, made_from = f"models/arima/{config_tag(cfg)}", origin(spark, data_dir, cfg)
    if refit or not store.exists(name, made_from):
        ft = stored_feature_table(spark, data_dir, cfg)
        series = ft.where(F.col(TS) < ntz_literal(cfg.cutoff)).select(KEY, TS, Y)
        store.write(arima.fit_arima(series, max_order=cfg.arima_max_order), name, origin=made_from)
    return store.read(name)


def fit_arima_per_zone(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Fit and store a seasonal ARIMA per zone on its hours before the cutoff."""
    return _arima_models(spark, data_dir, cfg, refit=True)


def forecast_arima_168h(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Each zone's next 168 hours from its ARIMA model, with the actual count where known."""
    fc = arima.forecast_arima(_arima_models(spark, data_dir, cfg), cfg.forecast_horizon)
    week_end = cfg.cutoff_ts + timedelta(hours=cfg.forecast_horizon)
    actual = stored_feature_table(spark, data_dir, cfg).where(
        (F.col(TS) >= ntz_literal(cfg.cutoff_ts)) & (F.col(TS) < ntz_literal(week_end))
    ).select(KEY, TS, Y)
    return fc.join(actual, [KEY, TS], "left").select(KEY, TS, "horizon_step", "arima_forecast", Y)


def arima_forecast_error(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per zone: error of the 168-hour ARIMA forecast over the first holdout week, beside the weekly naive.

    Both are scored on the same hours; the ARIMA forecast sees no holdout value,
    whereas the naive value of a holdout hour is the count one week earlier.
    """
    h = cfg.forecast_horizon
    fc = arima.forecast_arima(_arima_models(spark, data_dir, cfg), h)
    ft = stored_feature_table(spark, data_dir, cfg)
    week = ft.where(
        (F.col(TS) >= ntz_literal(cfg.cutoff_ts)) & (F.col(TS) < ntz_literal(cfg.cutoff_ts + timedelta(hours=h)))
    )
    model = metrics.evaluate_forecast(fc, week, "arima_forecast")
    naive = metrics.evaluate_forecast(week.select(KEY, TS, "lag_168h"), week, "lag_168h").select(
        KEY,
        F.col("mean_absolute_error").alias("naive_mean_absolute_error"),
        F.col("root_mean_squared_error").alias("naive_root_mean_squared_error"),
    )
    return model.join(naive, KEY, "inner")


def describe_arima_models(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Chosen orders, seasonal periods, noise variance and AICc of each zone's model."""
    return _arima_models(spark, data_dir, cfg).select(
        KEY, "status", "p", "d", "q", "seasonal_periods", "sigma2", "aicc", "n_obs", "train_end"
    )


def holdout_evaluation_report(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Train the joint model, score the holdout, and report WAPE against the weekly naive baseline.

    Stores the model, the scored holdout rows and the per-zone WAPE table.
    """
    store = _store(spark, data_dir)
    model = joint_model(spark, data_dir, cfg, refit=True)
    scored = store.write(trees.predict(model, holdout_features(spark, data_dir, cfg)), "scored_holdout")
    sums = store.write(metrics.series_error_sums(scored, PREDICTION), "zone_error_sums")
    store.write(metrics.wape_from_sums(sums), "wape_by_zone")
    return metrics.evaluation_report(sums)


def single_zone_bakeoff(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Naive, ARIMA, zone specialist and joint tree on one zone's final week.

    The holdout is the last 168 hours of the range; models train on the
    hours before it (the trees on warm rows only).
    """
    zone = cfg.specialist_zone
    cut = cfg.end - timedelta(hours=cfg.forecast_horizon)
    wk = cfg.with_(cutoff=cut.strftime("%Y-%m-%d %H:%M:%S"))
    hold = holdout_features(spark, data_dir, wk).where(F.col(KEY) == F.lit(zone))

    joint = trees.predict(joint_model(spark, data_dir, wk), hold)
    special = trees.predict(zone_model(spark, data_dir, wk), hold)
    ft = stored_feature_table(spark, data_dir, wk).where(F.col(KEY) == F.lit(zone))
    series = ft.where(F.col(TS) < ntz_literal(cut)).select(KEY, TS, Y)
    fc = arima.forecast_arima(arima.fit_arima(series, max_order=cfg.arima_max_order), cfg.forecast_horizon)
    arima_scored = hold.join(fc.select(KEY, TS, F.col("arima_forecast").alias(PREDICTION)), [KEY, TS], "inner")

    def score(df: DataFrame, name: str, col: str, horizon: int) -> DataFrame:
        e = F.col(Y).cast("double") - F.col(col).cast("double")
        return df.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")).select(
            F.lit(name).alias("model"), F.lit(horizon).cast("bigint").alias("horizon_hours"), "mae", "rmse"
        )

    return (
        score(hold, "seasonal_naive", "lag_168h", 168)
        .unionByName(score(arima_scored, "arima", PREDICTION, cfg.forecast_horizon))
        .unionByName(score(special, "zone_gbt", PREDICTION, 1))
        .unionByName(score(joint, "joint_gbt", PREDICTION, 1))
    )


def weather_model_comparison(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per holdout date: WAPE of the joint model with and without the day's temperature and rain as features.

    Both models are fitted on the same rows.  A missing reading is filled with
    the mean of the training rows, so holdout weather has no part in it.
    """
    daily = daily_weather_covariate(spark, data_dir, cfg)
    readings = [c for c in daily.columns if c != "obs_date"]
    rows = weather_joined_features(spark, data_dir, cfg)
    train, hold = splits.warm_train(rows, cfg.cutoff), splits.warm_holdout(rows, cfg.cutoff)
    means = train.agg(*[F.avg(c).alias(c) for c in readings]).first().asDict()
    fill = {c: 0.0 if mean is None else mean for c, mean in means.items()}

    joint = fit_joint(train_features(spark, data_dir, cfg), cfg)
    with_weather = fit_joint(train.fillna(fill), cfg, [*FEATURE_COLUMNS, *readings])
    scored = trees.predict(joint, hold.fillna(fill)).withColumnRenamed(PREDICTION, "joint")
    scored = trees.predict(with_weather, scored).withColumnRenamed(PREDICTION, "joint_weather").withColumn("naive", F.col("lag_168h"))
    error = lambda c: F.sum(F.abs(F.col(Y).cast("double") - F.col(c)))
    models = ("naive", "joint", "joint_weather")
    days = scored.groupBy(F.to_date(TS).alias("obs_date")).agg(F.sum(Y).cast("bigint").alias("trips"), *[error(m).alias(m) for m in models])
    wapes = [metrics.safe_ratio(F.col(m), F.col("trips")).alias(f"wape_{m}") for m in models]
    return days.join(daily, "obs_date", "left").select("obs_date", *readings, "trips", *wapes)


def monthly_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per month: WAPE of a joint model fitted on all hours before the month, beside the weekly naive.

    Months without earlier warm rows are left out.  A zone beats the baseline
    if its own WAPE is strictly lower; zones without trips in the month don't.
    """
    ft = stored_feature_table(spark, data_dir, cfg)
    next_month = lambda t: (t.replace(day=1, hour=0) + timedelta(days=32)).replace(day=1)
    month, parts = next_month(cfg.start), []
    while month < cfg.end:
        if month > cfg.start + timedelta(hours=cfg.season_hours):
            model = fit_joint(splits.warm_train(ft, month), cfg)
            rows = splits.warm_holdout(ft, month).where(F.col(TS) < ntz_literal(next_month(month)))
            sums = metrics.series_error_sums(trees.predict(model, rows), PREDICTION)
            parts.append(sums.withColumn("month", F.lit(f"{month:%Y-%m}")))
        month = next_month(month)
    if not parts:
        raise ValueError("no month of the range has earlier hours to train on")
    trips = F.col("holdout_trips")
    beat = metrics.safe_ratio(F.col("abs_error_model"), trips) < metrics.safe_ratio(F.col("abs_error_naive"), trips)
    pooled = lambda c: metrics.safe_ratio(F.sum(c), F.sum(trips))
    return reduce(DataFrame.unionByName, parts).groupBy("month").agg(
        F.sum(trips).cast("bigint").alias("holdout_trips"),
        pooled("abs_error_naive").alias("wape_naive"),
        pooled("abs_error_model").alias("wape_model"),
        F.count_if(beat).alias("zones_beat"),
        F.count(F.lit(1)).alias("zones_total"),
    )
