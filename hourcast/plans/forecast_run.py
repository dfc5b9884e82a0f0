"""The whole forecast run, from raw trip files to the evaluation report.

Stages run in order and each replaces its stored results.  A stage writes a
marker after its results are stored; started again after a stop, the run
skips finished stages and redoes only the unfinished one onwards, so it ends
with the same stored tables as an uninterrupted run.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourcast.config import PREDICTION, ForecastConfig
from hourcast.operators import metrics, profiling, splits, trees
from hourcast.plans.common import DEFAULT, calendar, feature_frame_from_events, origin
from hourcast.plans.dashboard import refresh_dashboard_tables
from hourcast.plans.features import feature_table_invariants
from hourcast.sources import files
from hourcast.sources.events import EventTable, yearly_batches
from hourcast.sources.store import Store, default_store
from hourcast.sources.trips import read_table

STAGES = (
    "audit",
    "ingest",
    "coverage",
    "features",
    "train",
    "score",
    "evaluate",
    "dashboard",
)


class StageLog:
    """Markers of finished stages of one run."""

    def __init__(self, store: Store):
        self.store = store

    def done(self, stage: str) -> bool:
        return self.store.get_json(f"_stages/{stage}.json") is not None

    def finish(self, stage: str) -> None:
        self.store.put_json(f"_stages/{stage}.json", {"stage": stage})


def run_forecast(spark: SparkSession, data_dir: str, store: Store, cfg: ForecastConfig = DEFAULT, stop_after: str | None = None) -> DataFrame | None:
    """Run (or resume) every stage; returns the stored one-row report.

    ``stop_after`` ends the run after the named stage (a scheduled stop).
    """
    log = StageLog(store)
    events_table = EventTable(spark, store.path("events"))

    def stage(name, work):
        if not log.done(name):
            work()
            log.finish(name)
        return name == stop_after

    def audit():
        first, last = cfg.expected_months
        listing = read_table(spark, data_dir, "staged_files")
        store.write(files.audit_source_files(spark, listing, cfg.staging_folder, first, last, cfg.min_file_bytes), "audit")

    def ingest():
        events_table.load(yearly_batches(read_table(spark, data_dir, "trip_records")))

    def coverage():
        store.write(profiling.monthly_coverage(events_table.read(), cfg.start), "monthly_coverage")

    def features():
        ev = events_table.read()
        ft = store.write(feature_frame_from_events(ev, calendar(spark, data_dir), cfg), "feature_table")
        store.write(feature_table_invariants(spark, data_dir, cfg, ft=ft, events_df=ev), "feature_checks")

    def train():
        rows = splits.sequential_validation_split(splits.warm_train(store.read("feature_table"), cfg.cutoff), cfg.validation_fraction)
        store.replace("models/joint_gbt", partial(trees.save_model, trees.fit_joint_gbt(rows, cfg.gbt_params)))

    def score():
        hold = splits.warm_holdout(store.read("feature_table"), cfg.cutoff)
        scored = store.write(trees.predict(trees.load_model(store.current_path("models/joint_gbt")), hold), "scored_holdout")
        store.write(scored.select("pickup_location_id", "spine_hour", "pickup_count", PREDICTION), "forecast_table")

    def evaluate():
        sums = store.write(metrics.series_error_sums(store.read("scored_holdout"), PREDICTION), "zone_error_sums")
        store.write(metrics.wape_from_sums(sums), "wape_by_zone")
        store.write(metrics.evaluation_report(sums), "report")

    def dashboard():
        refresh_dashboard_tables(store, store.read("feature_table"), store.read("scored_holdout"))

    for name, work in zip(STAGES, (audit, ingest, coverage, features, train, score, evaluate, dashboard)):
        if stage(name, work):
            return None
    return store.read("report")


def end_to_end_forecast_run(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT, run: str = "latest") -> DataFrame:
    """Every stage from raw trip files to the evaluation report.

    A stopped run of this name goes on after its last finished stage, also in
    another application.  If the last run is finished, or began with other input
    files or settings, a new one starts and replaces it.
    """
    runs, made_from = default_store(spark, data_dir).sub(f"runs/{run}"), origin(spark, data_dir, cfg)
    current = runs.get_json("_current.json")
    if current is None or current["origin"] != made_from or StageLog(runs.sub(current["folder"])).done(STAGES[-1]):
        current = {"folder": f"attempt={uuid.uuid4().hex}", "origin": made_from}
        runs.put_json("_current.json", current)
    return run_forecast(spark, data_dir, runs.sub(current["folder"]), cfg)
