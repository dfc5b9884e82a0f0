"""Leakage-safe features on the dense panel.

All series windows share one ``WindowSpec`` (partition by zone, order by
hour), so Spark sorts the panel once and evaluates every lag and rolling mean
in a single Window operator.  Windows never cross zones and never include the
current hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import FEATURE_TABLE_COLUMNS, KEY, TS, Y, ForecastConfig


def series_window(key: str = KEY, ts: str = TS):
    return Window.partitionBy(key).orderBy(ts)


def lag_columns(lags=(1, 24, 168), y: str = Y) -> list[Column]:
    """``lag_<n>h``: the value n rows (hours, on a dense panel) earlier, else NULL."""
    w = series_window()
    return [F.lag(F.col(y), n).over(w).alias(f"lag_{n}h") for n in lags]


def _prefix_columns(windows, y: str = Y) -> list[Column]:
    """Running sums and row index that the rolling means are derived from."""
    w = series_window()
    cols = [
        (F.row_number().over(w) - 1).alias("_rows_before"),
        F.sum(F.col(y)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_sum_before"),
    ]
    for n, _ in windows:
        cols.append(F.sum(F.col(y)).over(w.rowsBetween(Window.unboundedPreceding, -(n + 1))).alias(f"_sum_before_{n}"))
    return cols


def _mean_from_prefix(windows) -> list[Column]:
    out = []
    for n, name in windows:
        total = F.col("_sum_before") - F.coalesce(F.col(f"_sum_before_{n}"), F.lit(0))
        frame_rows = F.least(F.col("_rows_before"), F.lit(n))
        out.append(F.when(frame_rows > 0, total.cast("double") / frame_rows.cast("double")).alias(name))
    return out


def with_rolling_means(panel: DataFrame, windows=((24, "roll_mean_24h"), (168, "roll_mean_7d")), extra=()) -> DataFrame:
    """Add the mean of up to n previous rows, never the current one; NULL on the first row.

    Computed as a difference of two running sums over the rows before the
    current one, divided by the number of rows in the frame.  Running frames
    are evaluated incrementally in one pass over each sorted partition,
    whereas a sliding ``AVG`` frame re-aggregates its n rows for every output
    row.  The values are integer counts, so the sums are exact and the
    quotient equals the sliding average.  ``extra`` window columns (lags)
    share the same sort and Window operator.
    """
    staged = panel.select("*", *extra, *_prefix_columns(windows))
    helpers = [c for c in staged.columns if c.startswith("_sum_before") or c == "_rows_before"]
    return staged.select("*", *_mean_from_prefix(windows)).drop(*helpers)


def calendar_columns(ts: str = TS) -> list[Column]:
    """Hour 0-23, day of week 1 = Sunday to 7 = Saturday, month 1-12 (wall clock)."""
    c = F.col(ts)
    return [
        F.hour(c).cast("bigint").alias("hour_of_day"),
        F.dayofweek(c).cast("bigint").alias("day_of_week"),
        F.month(c).cast("bigint").alias("month_of_year"),
    ]


def add_lags(panel: DataFrame, lags=(1, 24, 168)) -> DataFrame:
    return panel.select("*", *lag_columns(lags))


def add_rolling_means(panel: DataFrame, windows=((24, "roll_mean_24h"), (168, "roll_mean_7d"))) -> DataFrame:
    return with_rolling_means(panel, windows)


def add_calendar(panel: DataFrame) -> DataFrame:
    return panel.select("*", *calendar_columns())


def seasonal_naive(panel: DataFrame, season: int = 168) -> DataFrame:
    """Forecast each hour as the same zone's value ``season`` hours earlier."""
    return panel.select(KEY, TS, Y, F.lag(F.col(Y), season).over(series_window()).alias("naive_prediction"))


def build_features(panel: DataFrame, date_flags: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Panel plus the ten features, 13 columns, warm-up hours kept.

    ``date_flags`` is the per-date holiday table of
    :func:`hourcast.operators.holidays.date_flags`.
    """
    from hourcast.operators.holidays import attach_date_flags

    feats = with_rolling_means(panel, cfg.rolling_windows, extra=lag_columns(cfg.lags)).select("*", *calendar_columns())
    return attach_date_flags(feats, date_flags, cfg.n_days).select(*FEATURE_TABLE_COLUMNS)
