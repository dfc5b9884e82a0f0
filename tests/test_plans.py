"""Physical-plan checks: pruning, pushdown, one window sort, no Python in the feature path."""

import re

from hourcast.operators import panel
from hourcast.plans import common, ingest
from hourcast.sources.trips import trip_events
from tests.conftest import data_dir


def _plan(df) -> str:
    """The formatted explain text (what ``df.explain("formatted")`` prints)."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_trip_scan_prunes_columns_and_pushes_the_time_filter(spark):
    cfg = common.DEFAULT
    counts = panel.hourly_counts(trip_events(spark, data_dir("sf0.001")), cfg.start, cfg.end)
    plan = _plan(counts)
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,pu_location_id:bigint>" in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(tpep_pickup_datetime", plan)
    assert re.search(r"LessThan\(tpep_pickup_datetime", plan)
    # Counting is partial before the shuffle.
    assert "partial_count" in plan


def test_event_table_scan_reads_only_partitions_in_range(spark):
    cfg = common.DEFAULT
    df = ingest.scan_time_range(spark, data_dir("sf0.001"), cfg)
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[.*event_date", plan), plan


def test_feature_plan_has_one_window_and_no_python(spark):
    ft = common.feature_frame(spark, data_dir("sf0.001"))
    plan = _plan(ft)
    assert len(re.findall(r"^\(\d+\) Window$", plan, flags=re.M)) == 1, plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas)", plan)
    # The counts were checkpointed once, so the raw trips are not scanned again.
    assert "trip_records" not in plan


def test_coverage_on_the_event_table_prunes_early_dates(spark):
    from hourcast.operators.profiling import monthly_coverage

    ev = ingest.stored_events(spark, data_dir("sf0.001"))
    plan = _plan(monthly_coverage(ev, common.DEFAULT.start))
    assert re.search(r"PartitionFilters: \[.*event_date", plan), plan


def test_holdout_reads_push_the_cutoff_into_the_scan(spark):
    from hourcast.plans import evaluation

    plan = _plan(evaluation.wape_by_zone(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(spine_hour", plan), plan
    assert "ReadSchema: struct<pickup_location_id:string,spine_hour:timestamp_ntz,pickup_count:bigint,lag_168h:bigint,roll_mean_7d:double>" in plan
