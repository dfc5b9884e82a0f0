"""Days on which the feed failed, and features that such holes don't distort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y, ForecastConfig
from hourcast.operators.features import series_window

KNOWN = "known_count"


def daily_volume(panel: DataFrame, least_share: float = 0.25) -> DataFrame:
    """One row a date: day, pickups, usual, is_outage and stand_in.

    usual is the median of the pickups on dates with the same weekday.  A date
    with less than ``least_share`` of it is an outage; its stand-in is the latest
    earlier date with that weekday that is none.
    """
    days = panel.groupBy(F.to_date(TS).alias("day")).agg(F.sum(Y).alias("pickups"))
    weekday = Window.partitionBy(F.dayofweek("day"))
    days = days.withColumn("usual", F.median("pickups").over(weekday))
    days = days.withColumn("is_outage", F.col("pickups") < F.col("usual") * least_share)
    earlier = weekday.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("stand_in", F.last(F.when(~F.col("is_outage"), F.col("day")), ignorenulls=True).over(earlier))


def repaired_features(panel: DataFrame, days: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """The panel with is_outage and with lags and rolling means that take stand-in counts for outages.

    Where an outage has no stand-in its counts are unknown: a lag of it is null,
    and means skip it.
    """
    # One row a day of the range.
    days = F.broadcast(days.select("day", "is_outage", "stand_in"))
    outages = days.where("is_outage and stand_in is not null").select(F.col("stand_in").alias("day"), F.datediff("day", "stand_in").alias("later"))
    lent = panel.withColumn("day", F.to_date(TS)).join(F.broadcast(outages), "day")
    lent = lent.select(KEY, (F.col(TS) + F.make_dt_interval(days=F.col("later"))).alias(TS), F.col(Y).alias("lent"))
    rows = panel.withColumn("day", F.to_date(TS)).join(days, "day").join(lent, [KEY, TS], "left")
    rows = rows.select(KEY, TS, Y, "is_outage", F.when(F.col("is_outage"), F.col("lent")).otherwise(F.col(Y)).alias(KNOWN))

    # Means are differences of running sums and of running numbers of known counts.
    w = series_window()
    before = lambda n: w.rowsBetween(Window.unboundedPreceding, -n - 1)
    sums = {n: (F.coalesce(F.sum(KNOWN).over(before(n)), F.lit(0)), F.count(KNOWN).over(before(n))) for n in (0, *[n for n, _ in cfg.rolling_windows])}
    helpers = [c.alias(f"_{kind}_{n}") for n, pair in sums.items() for kind, c in zip(("sum", "known"), pair, strict=True)]
    lags = [F.lag(KNOWN, n).over(w).alias(f"lag_{n}h") for n in cfg.lags]
    less = lambda kind, n: F.col(f"_{kind}_0") - F.col(f"_{kind}_{n}")
    means = [F.try_divide(less("sum", n).cast("double"), less("known", n).cast("double")).alias(name) for n, name in cfg.rolling_windows]
    return rows.select("*", *lags, *helpers).select(KEY, TS, Y, "is_outage", *[f"lag_{n}h" for n in cfg.lags], *means)
