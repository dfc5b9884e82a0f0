"""Rebuild the stored tables a dashboard reads, so requests need no model or raw data."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY, PREDICTION, TS, Y, ForecastConfig
from hourcast.operators import profiling, reports, splits, trees
from hourcast.plans.common import DEFAULT, stored_feature_table
from hourcast.plans.evaluation import holdout_features
from hourcast.plans.models import joint_model
from hourcast.sources.store import Store, default_store


def refresh_dashboard_tables(store: Store, features: DataFrame, scored: DataFrame) -> DataFrame:
    """Replace the zone list, the demand profile and the holdout forecast table; return the profile."""
    store.write(profiling.number_series(features), "dashboard/zones")
    store.write(scored.select(KEY, TS, Y, PREDICTION), "dashboard/forecasts")
    return store.write(reports.climatology(features), "dashboard/profile")


def dashboard_refresh(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Rebuild the dashboard's zone list, demand profile and forecasts; return the stored profile."""
    store = default_store(spark, data_dir)
    scored = trees.predict(joint_model(spark, data_dir, cfg), holdout_features(spark, data_dir, cfg))
    return refresh_dashboard_tables(store, stored_feature_table(spark, data_dir, cfg), scored)


def zone_accuracy(model: PipelineModel, features: DataFrame, cutoff: str) -> DataFrame:
    """Per zone, the trips from the cutoff on and the model's error as a share of them (of 1 if there are none)."""
    scored = trees.predict(model, splits.warm_holdout(features, cutoff))
    trips = F.sum(Y).cast("bigint")
    error = F.sum(F.abs(F.col(Y) - F.col(PREDICTION)))
    return scored.groupBy(KEY).agg(trips.alias("holdout_trips"), (error / F.greatest(trips, F.lit(1))).alias("wape"))


def publish_results(store: Store, data_dir: str, features_name: str, model_name: str, cfg: ForecastConfig = DEFAULT) -> None:
    """Store the feature table and the joint model under names, for applications that know only the store.

    The model's accuracy is stored with it.  Publishing again under a name
    replaces what later applications open.
    """
    spark, settings = store.spark, {"cutoff": cfg.cutoff}
    features = store.write(stored_feature_table(spark, data_dir, cfg), features_name, origin=settings)
    model = joint_model(spark, data_dir, cfg)
    store.write(zone_accuracy(model, features, cfg.cutoff), f"{model_name}/accuracy")
    store.replace(model_name, partial(trees.save_model, model), settings)


def published_accuracy(store: Store, features_name: str, model_name: str) -> DataFrame:
    """Every zone's accuracy from the named feature table and model alone, beside that found when they were stored.

    Reads no trips and fits nothing.  A name that was never stored is an error.
    """
    features, model = store.read(features_name), trees.load_model(store.current_path(model_name))
    now = zone_accuracy(model, features, store.origin(model_name)["cutoff"])
    before = store.read(f"{model_name}/accuracy").select(KEY, F.col("wape").alias("wape_when_stored"))
    return now.join(before, KEY, "left").select(KEY, "holdout_trips", "wape", "wape_when_stored")
