"""Zones grouped by the rhythm of their week, and forecasts from a group's rhythm and a zone's own level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y
from hourcast.functions.stats import safe_ratio

HOURS = 168


def hour_of_week():
    return (F.dayofweek(TS) - 1) * 24 + F.hour(TS)


def zone_groups(train: DataFrame, most: int = 8, seed: int = 7) -> DataFrame:
    """(zone, zone_group): zones with similar shares of their trips in each hour of the week.

    How many trips a zone has plays no part.  Equal rhythms share a group; zones
    without trips have none.
    """
    slots = train.groupBy(KEY, hour_of_week().alias("slot")).agg(F.sum(Y).alias("n"))
    zones = slots.groupBy(KEY).agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("by_slot"))
    share = lambda i: F.coalesce(F.try_element_at("by_slot", i), F.lit(0)) / F.col("total")
    rhythm = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), share)
    # Every task and pass reads the same few numbers for each zone.
    zones = zones.where("total > 0").select(KEY, rhythm.alias("rhythm")).checkpoint()
    groups = min(most, zones.select("rhythm").distinct().count())
    if groups < 2:
        return zones.select(KEY, F.lit(0).cast("bigint").alias("zone_group"))
    points = zones.select(KEY, array_to_vector("rhythm").alias("features"))
    model = KMeans(k=groups, seed=seed, maxIter=50).fit(points)
    return model.transform(points).select(KEY, F.col("prediction").cast("bigint").alias("zone_group"))


def with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows with their zone's group as text, a model's category; null for zones without a group."""
    return rows.join(groups.select(KEY, F.col("zone_group").cast("string").alias("zone_group")), KEY, "left")


def group_forecast_accuracy(train: DataFrame, holdout: DataFrame, groups: DataFrame) -> DataFrame:
    """Per zone: its group, its trips, and the errors of the weekly naive and the group's forecast as shares of its trips.

    A zone's forecast is its own mean count times its group's mean at that hour of
    the week over the group's mean of all hours; 0 for zones without a group.
    """
    level = train.groupBy(KEY).agg(F.sum(Y).cast("bigint").alias("training_trips"), F.avg(Y).alias("level")).join(groups, KEY, "left")
    slots = train.groupBy(KEY, hour_of_week().alias("slot")).agg(F.sum(Y).alias("n"), F.count(Y).alias("rows")).join(groups, KEY)
    by_slot = slots.groupBy("zone_group", "slot").agg((F.sum("n") / F.sum("rows")).alias("slot_mean"))
    overall = slots.groupBy("zone_group").agg((F.sum("n") / F.sum("rows")).alias("group_mean"))
    # At most HOURS rows a group.
    rhythm = F.broadcast(by_slot.join(overall, "zone_group"))
    rows = holdout.select(KEY, Y, "lag_168h", hour_of_week().alias("slot")).join(level, KEY, "left").join(rhythm, ["zone_group", "slot"], "left")
    forecast = F.coalesce(F.col("level") * F.col("slot_mean") / F.col("group_mean"), F.lit(0.0))
    trips = F.sum(Y).cast("bigint")
    wape = lambda c: safe_ratio(F.sum(F.abs(F.col(Y) - c)), trips)
    return rows.groupBy(KEY, "zone_group", F.coalesce("training_trips", F.lit(0)).alias("training_trips")).agg(
        trips.alias("holdout_trips"), wape(F.col("lag_168h")).alias("wape_naive"), wape(forecast).alias("wape_group")
    )
