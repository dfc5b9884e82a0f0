"""Metric operators against a brute-force computation on random scored rows."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.operators import metrics

ROW = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.integers(0, 6),
    st.floats(-2, 8, allow_nan=False, width=32),
    st.integers(0, 6),
)


def _position(values, p):
    values = sorted(values)
    return values[math.ceil(p * len(values)) - 1] if values else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_wape_summary_matches_brute_force(spark, rows):
    rows = [(k, y, float(p), n) for k, y, p, n in rows]
    df = spark.createDataFrame(rows, "pickup_location_id string, pickup_count bigint, pred double, lag_168h bigint")
    per = {}
    for k, y, p, n in rows:
        s = per.setdefault(k, [0.0, 0.0, 0])
        s[0] += abs(y - p)
        s[1] += abs(y - n)
        s[2] += y
    expect = {k: (s[0] / s[2] if s[2] else None, s[1] / s[2] if s[2] else None, s[2]) for k, s in per.items()}
    got = {r.pickup_location_id: (r.wape_model, r.wape_naive, r.holdout_trips) for r in metrics.wape_by_series(df, "pred").collect()}
    assert got.keys() == expect.keys()
    for k in expect:
        assert all(_close(a, b) for a, b in zip(got[k][:2], expect[k][:2])) and got[k][2] == expect[k][2]

    total = sum(y for _, y, _, _ in rows)
    overall = metrics.wape_overall(df, "pred").first()
    assert _close(overall.wape_model_overall, sum(abs(y - p) for _, y, p, _ in rows) / total if total else None)

    summary = metrics.baseline_win_summary(metrics.wape_by_series(df, "pred")).first()
    wins = sum(1 for m, n, _ in expect.values() if m is not None and n is not None and m < n)
    assert (summary.zones_beat, summary.zones_total) == (wins, len(expect))
    models = [m for m, _, _ in expect.values() if m is not None]
    naives = [n for _, n, _ in expect.values() if n is not None]
    assert _close(summary.median_wape, _position(models, 0.5))
    assert _close(summary.p90_wape, _position(models, 0.9))
    assert _close(summary.median_wape_naive, _position(naives, 0.5))

    report = metrics.evaluation_report(metrics.series_error_sums(df, "pred")).first()
    assert _close(report.wape_model_overall, overall.wape_model_overall)
    assert report.zones_beat == wins and _close(report.median_wape, summary.median_wape)
