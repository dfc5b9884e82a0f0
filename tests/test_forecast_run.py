"""The whole run: stopped after a stage and started again, it ends as an uninterrupted run."""

import os

from hourcast.plans.common import DEFAULT
from hourcast.plans.forecast_run import STAGES, StageLog, run_forecast
from hourcast.sources.store import Store
from tests.conftest import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resumed_run_matches_an_uninterrupted_one(spark, scratch):
    d = data_dir("sf0.001")
    whole = Store(spark, os.path.join(scratch, "whole"))
    report = run_forecast(spark, d, whole, DEFAULT)
    assert report.count() == 1

    resumed = Store(spark, os.path.join(scratch, "resumed"))
    assert run_forecast(spark, d, resumed, DEFAULT, stop_after="features") is None
    log = StageLog(resumed)
    assert [s for s in STAGES if log.done(s)] == list(STAGES[: STAGES.index("features") + 1])
    again = run_forecast(spark, d, resumed, DEFAULT)
    assert all(log.done(s) for s in STAGES)

    assert _same(report, again)
    for table in ("feature_table", "forecast_table", "wape_by_zone", "dashboard/profile", "dashboard/zones", "audit"):
        assert _same(whole.read(table), resumed.read(table)), table
    # A finished run started again changes nothing.
    assert _same(run_forecast(spark, d, resumed, DEFAULT), again)
    checks = resumed.read("feature_checks").first()
    assert checks.hours == DEFAULT.n_hours and checks.repeated_keys == 0 and checks.both_flags == 0
