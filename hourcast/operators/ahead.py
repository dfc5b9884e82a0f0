"""Forecasts further ahead than one hour: a model that reads its own forecasts as counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import KEY, PREDICTION, TS, ForecastConfig, Y
from hourcast.functions import ntz_literal
from hourcast.operators.features import calendar_columns
from hourcast.operators.trees import predict

#: Hours forecast between two stored steps, which cut the lineage.
STORED_EVERY = 12


def forecast_ahead(
    model: PipelineModel, features: DataFrame, flags: DataFrame, origins: Sequence[datetime], hours: int, cfg: ForecastConfig, path: str
) -> DataFrame:
    """Forecast every zone for the ``hours`` from each origin on, all zones and origins one hour at a time.

    Lags and rolling means take the counts of ``features`` before the origin and
    the forecasts after it, so later counts have no influence and a shorter
    horizon gives the same values.  ``flags`` are the holiday flags of the
    forecast dates.  Each zone and origin is one row with its latest counts,
    scored hour by hour with the model's own pipeline; every STORED_EVERY hours
    the rows are written to ``path``.

    Returns origin, zone, hour, step (from 1), the count one season earlier and
    the forecast.
    """
    season = cfg.season_hours
    if hours > season:
        raise ValueError(f"at most {season} hours can be forecast, not {hours}")
    depth = max(season, *cfg.lags, *[n for n, _ in cfg.rolling_windows])
    spark = features.sparkSession
    origin = F.explode(F.array(*[ntz_literal(o) for o in origins]))
    latest = features.select(KEY, TS, Y, origin.alias("origin"))
    latest = latest.where((F.col(TS) < F.col("origin")) & (F.col(TS) >= F.col("origin") - F.make_dt_interval(hours=F.lit(depth))))
    series = F.transform(F.array_sort(F.collect_list(F.struct(TS, Y))), lambda r: r[Y].cast("double"))
    state = latest.groupBy("origin", KEY).agg(series.alias("counts")).select("*", F.col("counts").alias("history"), F.col("origin").alias(TS))
    # At most one row a day of the horizon and origin.
    days = {kind: [r[0] for r in flags.where(f"{kind} = 1").select("flag_date").collect()] for kind in ("is_holiday", "is_holiday_adjacent")}

    def at_hour(rows: DataFrame) -> DataFrame:
        mean = lambda n: F.aggregate(F.slice("counts", -n, n), F.lit(0.0), lambda a, b: a + b) / n
        marked = lambda dates: F.to_date(TS).isin([d if isinstance(d, date) else date.fromisoformat(d) for d in dates]).cast("bigint")
        return rows.select(
            "*",
            *[F.element_at("counts", -n).alias(f"lag_{n}h") for n in cfg.lags],
            *[mean(n).alias(name) for n, name in cfg.rolling_windows],
            *calendar_columns(),
            *[marked(dates).alias(kind) if dates else F.lit(0).cast("bigint").alias(kind) for kind, dates in days.items()],
        )

    for step in range(hours):
        # The hour is a column, so the code that Spark compiles for one group of steps serves all.
        scored = predict(model, at_hour(state))
        counts = F.concat(F.slice("counts", 2, depth - 1), F.array(PREDICTION))
        state = scored.select("origin", KEY, counts.alias("counts"), "history", (F.col(TS) + F.make_dt_interval(hours=F.lit(1))).alias(TS))
        if (step + 1) % STORED_EVERY == 0 or step + 1 == hours:
            state.write.parquet(f"{path}/hours={step + 1}")
            state = spark.read.parquet(f"{path}/hours={step + 1}")
    steps = state.select("origin", KEY, "history", F.posexplode(F.slice("counts", -hours, hours)).alias("place", PREDICTION))
    return steps.select(
        "origin",
        KEY,
        (F.col("origin") + F.make_dt_interval(hours=F.col("place"))).alias(TS),
        (F.col("place") + 1).cast("bigint").alias("step"),
        F.get("history", F.col("place") + depth - season).cast("bigint").alias(f"lag_{season}h"),
        PREDICTION,
    )
