"""Laws of the panel and features on generated events."""

import random
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.config import FEATURE_TABLE_COLUMNS, ForecastConfig
from hourcast.operators.features import build_features
from hourcast.operators.holidays import date_flags
from hourcast.operators.panel import dense_demand, scan_time_range

# A range over the spring clock change, 29 February and a week of warm-up.
CFG = ForecastConfig(
    range_start="2024-02-26 00:00:00", range_end="2024-03-12 00:00:00", cutoff="2024-03-09 00:00:00"
)


def _random_events(seed: int, n: int = 2500):
    rng = random.Random(seed)
    start = CFG.start - timedelta(days=1)
    span = (CFG.end - start).total_seconds() + 86400
    rows = []
    for _ in range(n):
        zone = rng.choice(["1", "2", "10", "142", "142", "142", None])
        rows.append((start + timedelta(seconds=rng.randrange(int(span))), zone))
    return rows


def _features(spark, rows):
    events = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_location_id string")
    cal = spark.createDataFrame(
        [("US", "Leap", datetime(2024, 2, 29).date(), 1, 1)],
        "region string, holiday_name string, primary_date date, preholiday_days bigint, postholiday_days bigint",
    )
    flags = date_flags(cal, "US", CFG.start.date(), CFG.last_hour.date())
    return events, build_features(dense_demand(events, CFG.start, CFG.end), flags, CFG)


def _table(df):
    return {(r.pickup_location_id, r.spine_hour): tuple(r) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_panel_laws(spark, seed):
    events, ft = _features(spark, _random_events(seed))
    stats = ft.agg(F.countDistinct("pickup_location_id"), F.count(F.lit(1)), F.sum("pickup_count")).first()
    zones, rows, total = stats
    assert rows == zones * CFG.n_hours
    assert total == scan_time_range(events, CFG.start, CFG.end).count()
    assert ft.columns == list(FEATURE_TABLE_COLUMNS)


def test_no_leakage_and_no_cross_zone_effect(spark):
    rows = _random_events(3)
    _, base = _features(spark, rows)
    t = datetime(2024, 3, 5, 7, 0)
    _, changed = _features(spark, rows + [(t + timedelta(minutes=5), "2")] * 3)
    a, b = _table(base), _table(changed)
    assert a.keys() == b.keys()
    diff = {k for k in a if a[k] != b[k]}
    assert diff, "the extra events must change something"
    assert all(k[0] == "2" and k[1] >= t for k in diff)


def test_session_time_zone_and_partitioning_change_nothing(spark):
    rows = _random_events(4)
    tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        _, utc = _features(spark, rows)
        a = _table(utc)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        random.Random(9).shuffle(rows)
        _, ny = _features(spark, rows)
        b = _table(ny)
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
    assert a == b
    # The clock change leaves no gap: every wall-clock hour of 10 March is present.
    hours = {k[1] for k in a if k[1].date() == datetime(2024, 3, 10).date()}
    assert len(hours) == 24


def _brute_force(events, start, hours, windows, lags):
    """Counts, lags and trailing means computed directly from the event list."""
    zones = sorted({z for _, z in events if z is not None})
    out = {}
    for z in zones:
        y = [0] * hours
        for t, zz in events:
            if zz == z:
                y[int((t - start).total_seconds() // 3600)] += 1
        for i in range(hours):
            row = [y[i]]
            row += [y[i - n] if i - n >= 0 else None for n in lags]
            for n, _ in windows:
                prev = y[max(0, i - n):i]
                row.append(sum(prev) / len(prev) if prev else None)
            out[(z, start + timedelta(hours=i))] = tuple(row)
    return out


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 71), st.integers(0, 3599), st.sampled_from(["a", "b", "10", None])),
        min_size=1,
        max_size=60,
    )
)
def test_lags_and_rolling_means_match_brute_force(spark, draws):
    from hourcast.operators.features import lag_columns, with_rolling_means

    start = datetime(2024, 3, 9)
    events = [(start + timedelta(hours=h, seconds=s), z) for h, s, z in draws]
    df = spark.createDataFrame(events, "pickup_datetime timestamp_ntz, pickup_location_id string")
    windows, lags = ((3, "m3"), (24, "m24")), (1, 5)
    dense = dense_demand(df, start, start + timedelta(hours=72))
    got = with_rolling_means(dense, windows, extra=lag_columns(lags))
    table = {(r.pickup_location_id, r.spine_hour): (r.pickup_count, r.lag_1h, r.lag_5h, r.m3, r.m24) for r in got.collect()}
    expected = _brute_force(events, start, 72, windows, lags)
    assert table.keys() == expected.keys()
    for k, row in expected.items():
        g = table[k]
        assert g[:3] == row[:3]
        for a, b in zip(g[3:], row[3:]):
            assert (a is None and b is None) or abs(a - b) < 1e-12
