"""Incremental upkeep of the stored zone-hour counts and feature table.

Both are tables of a :class:`~hourcast.sources.store.Store` whose origin lists the
inputs merged so far.  A merge that stops half-way leaves that list as it was, and
the retry does the same work again; an input that is listed is skipped, so merging
the same file twice changes nothing.

The feature table is partitioned by month.  A changed count alters the features of
its own hour and of the week after it, so a refresh rewrites only the months these
fall in and reads only the counts that they look back at.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import FEATURE_TABLE_COLUMNS, KEY, TS, Y, ForecastConfig
from hourcast.functions import ntz_literal
from hourcast.operators.features import build_features
from hourcast.operators.panel import densify, hourly_counts
from hourcast.sources.store import Store

MONTH = "month"


class MergedTable:
    """A stored table that knows which named inputs it has absorbed."""

    def __init__(self, store: Store, name: str = "rows"):
        self.store, self.name = store, name

    def applied(self) -> list[str]:
        return (self.store.origin(self.name) or {"applied": []})["applied"]

    def has(self, input_name: str) -> bool:
        return input_name in self.applied()

    def read(self) -> DataFrame | None:
        return self.store.read(self.name) if self.store.exists(self.name) else None

    def _with(self, names: Iterable[str]) -> dict:
        return {"applied": list(dict.fromkeys([*self.applied(), *names]))}

    def commit(self, df: DataFrame, *names: str) -> DataFrame:
        """Replace the table and list the inputs it now holds as well."""
        return self.store.write(df, self.name, origin=self._with(names))


def add_counts(old: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Stored counts plus newly counted events: hours are added, new ones inserted."""
    if old is None:
        return delta
    both = old.select(KEY, TS, Y).unionByName(delta.select(KEY, TS, Y))
    return both.groupBy(KEY, TS).agg(F.sum(Y).cast("bigint").alias(Y))


def merge_counts(table: MergedTable, events: DataFrame, name: str, cfg: ForecastConfig) -> DataFrame:
    """Merge one file's events into the stored counts (at most once per name)."""
    if table.has(name):
        return table.read()
    delta = hourly_counts(events, cfg.start, cfg.end)
    return table.commit(add_counts(table.read(), delta), name)


def month_start(t: datetime, months_on: int = 0) -> datetime:
    month = t.year * 12 + t.month - 1 + months_on
    return datetime(month // 12, month % 12 + 1, 1)


class MonthlyFeatures(MergedTable):
    """The feature table, one partition a month."""

    def read(self) -> DataFrame | None:
        rows = super().read()
        return None if rows is None else rows.select(*FEATURE_TABLE_COLUMNS)

    def months_to_rewrite(self, changed: DataFrame, cfg: ForecastConfig) -> list[datetime]:
        """First days of the months whose features depend on the given zone-hours; all months if a zone is new."""
        reach = max(*cfg.lags, *[n for n, _ in cfg.rolling_windows], cfg.season_hours)
        old = super().read()
        if old is None or changed.select(KEY).join(old, KEY, "left_anti").limit(1).count():
            first, last = cfg.start, cfg.last_hour
            count = (last.year - first.year) * 12 + last.month - first.month + 1
            return [month_start(first, i) for i in range(count)]
        later = F.col(TS) + F.make_dt_interval(hours=F.lit(reach))
        months = changed.select(F.explode(F.array(TS, later)).alias(TS)).where(F.col(TS) < ntz_literal(cfg.end))
        # At most one row a month of the range.
        return sorted(month_start(r[0]) for r in months.select(F.trunc(F.to_date(TS), "month")).distinct().collect())

    def refresh(self, counts: DataFrame, changed: DataFrame, flags: DataFrame, cfg: ForecastConfig, *names: str) -> DataFrame:
        """Bring the features up to date with ``counts`` after the hours of ``changed`` (zone and hour) have new counts."""
        months, known = self.months_to_rewrite(changed, cfg), super().read() is not None
        if not months:
            self.store.put_json(f"{self.name}/_current.json", self.store.get_json(f"{self.name}/_current.json") | {"origin": self._with(names)})
            return self.read()
        reach = timedelta(hours=max(*cfg.lags, *[n for n, _ in cfg.rolling_windows], cfg.season_hours))
        start, end = max(cfg.start, months[0] - reach), min(cfg.end, month_start(months[-1], 1))
        inside = counts.where((F.col(TS) >= ntz_literal(start)) & (F.col(TS) < ntz_literal(end))).select(KEY, TS, Y)
        # Zones without trips in these months have rows too.
        zones = counts.select(KEY).distinct().select(KEY, ntz_literal(start).alias(TS), F.lit(0).cast("bigint").alias(Y))
        rows = build_features(densify(inside.unionByName(zones), start, end), flags, cfg)
        rows = rows.withColumn(MONTH, F.date_format(TS, "yyyy-MM")).where(F.col(MONTH).isin([f"{m:%Y-%m}" for m in months]))
        if known:
            self.store.overwrite_partitions(rows, self.name, MONTH, self._with(names))
        else:
            self.store.write(rows, self.name, [MONTH], self._with(names))
        return self.read()


def refresh_features(
    counts_table: MergedTable,
    feature_table: MonthlyFeatures,
    events: DataFrame,
    name: str,
    flags: DataFrame,
    cfg: ForecastConfig,
) -> DataFrame:
    """Bring counts and features up to date after ``events`` (one file) arrive."""
    if feature_table.has(name):
        return feature_table.read()
    delta = hourly_counts(events, cfg.start, cfg.end)
    if not counts_table.has(name):
        counts_table.commit(add_counts(counts_table.read(), delta), name)
    return feature_table.refresh(counts_table.read(), delta.select(KEY, TS), flags, cfg, name)


def replace_rows(old: DataFrame | None, updated: DataFrame, keys) -> DataFrame:
    """Old rows whose keys were not updated, plus the updated rows."""
    if old is None:
        return updated
    return old.join(updated.select(*keys), list(keys), "left_anti").unionByName(updated.select(*old.columns))
