"""Streaming ingestion and upkeep of counts, coverage and features.

Every query reads trip files as a stream with a declared schema and keeps
its progress in a checkpoint folder, so a restart neither loses nor repeats
rows.  Nothing is dropped for lateness: there is no watermark, and the only
state is one running count per (zone, hour) or (year, month), bounded by the
configured range and the calendar rather than by the event volume.

By default a job processes the files that have landed and stops (a
scheduled run), returning the stored table.  With ``processing_time`` (for
example ``"1 minute"``) it keeps running with that trigger and returns the
``StreamingQuery``; the stored table is read with the same functions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY, TS, Y, ForecastConfig
from hourcast.functions import hour_floor, hour_sequence, ntz_literal
from hourcast.operators import incremental
from hourcast.operators.panel import scan_time_range
from hourcast.operators.profiling import monthly_coverage
from hourcast.sources.store import Store
from hourcast.sources.trips import TRIP_TIME, TRIP_ZONE, normalize_events, with_event_date

STREAM_SCHEMA = f"{TRIP_TIME} timestamp_ntz, {TRIP_ZONE} bigint"


def read_trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip files under ``source`` as a stream of normalised pickup events."""
    reader = spark.readStream.schema(STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_events(reader.parquet(source))


def _run(writer, processing_time: str | None = None):
    """Process what has landed and stop; or, with ``processing_time``, keep running and return the query."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def stream_ingest(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger=None, processing_time=None
):
    """Append landing trips to the date-partitioned event table; exactly once.

    The Parquet file sink records each committed micro-batch in its own log,
    and readers of the sink folder see committed files only.
    """
    events = with_event_date(read_trip_stream(spark, source, max_files_per_trigger))
    writer = (
        events.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
    )
    query = _run(writer, processing_time)
    if query is not None:
        return query
    return spark.read.parquet(table_path).select("pickup_datetime", KEY, "event_date")


def _zone_hour_counts(events: DataFrame, cfg: ForecastConfig) -> DataFrame:
    return (
        scan_time_range(events, cfg.start, cfg.end)
        .groupBy(F.col(KEY), hour_floor("pickup_datetime").alias(TS))
        .agg(F.count(F.lit(1)).alias(Y))
    )


class _CountsSink:
    """foreachBatch sink: replace updated (zone, hour) totals in the stored counts."""

    def __init__(self, store: Store, on_commit=None):
        self.table = incremental.MergedTable(store)
        self.on_commit = on_commit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        # The batch feeds the merge and the follow-up step; keep it rather
        # than recompute the micro-batch for each.
        updated = batch.select(KEY, TS, F.col(Y).cast("bigint").alias(Y)).persist()
        try:
            if not self.table.has(name):
                merged = incremental.replace_rows(self.table.read(), updated, [KEY, TS])
                self.table.commit(merged, name)
            # A replayed batch (stopped after its counts were stored) still
            # runs the follow-up step, which is itself idempotent per batch.
            if self.on_commit is not None:
                self.on_commit(updated, batch_id)
        finally:
            updated.unpersist()


def stream_hourly_counts(
    spark: SparkSession, source: str, store: Store, cfg: ForecastConfig, max_files_per_trigger=None, processing_time=None
):
    """Keep zone-hour counts current; each micro-batch merges the totals it changed.

    Update mode emits the new running total of every (zone, hour) a batch
    touched, so replaying a batch after a failure writes the same values.
    """
    counts = _zone_hour_counts(read_trip_stream(spark, source, max_files_per_trigger), cfg)
    sink = _CountsSink(store.sub("counts"))
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", store.path("_checkpoints/counts")
    )
    query = _run(writer, processing_time)
    return query if query is not None else sink.table.read()


def stream_monthly_coverage(
    spark: SparkSession, source: str, store: Store, cfg: ForecastConfig, max_files_per_trigger=None, processing_time=None
):
    """Keep trips per (year, month) current; the whole small result is replaced per batch."""
    cov = monthly_coverage(read_trip_stream(spark, source, max_files_per_trigger), cfg.start)
    table = incremental.MergedTable(store.sub("coverage"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if not table.has(name):
            table.commit(batch.select("yr", "mo", F.col("trips").cast("bigint").alias("trips")), name)

    writer = cov.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", store.path("_checkpoints/coverage")
    )
    query = _run(writer, processing_time)
    return query if query is not None else table.read()


def stream_feature_table(
    spark: SparkSession,
    source: str,
    store: Store,
    flags: DataFrame,
    cfg: ForecastConfig,
    max_files_per_trigger=None,
    processing_time=None,
):
    """Keep the stored feature table current while trips stream in.

    After each batch's counts are merged, the months whose features depend on
    them are rebuilt from the stored counts.
    """
    features = incremental.MonthlyFeatures(store.sub("features"))
    counts_store = store.sub("counts")

    def rebuild(updated: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if not features.has(name):
            features.refresh(incremental.MergedTable(counts_store).read(), updated.select(KEY, TS), flags, cfg, name)

    sink = _CountsSink(counts_store, on_commit=rebuild)
    counts = _zone_hour_counts(read_trip_stream(spark, source, max_files_per_trigger), cfg)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", store.path("_checkpoints/features")
    )
    query = _run(writer, processing_time)
    if query is not None:
        return query
    # A restart can find the counts already committed for a batch whose
    # feature rebuild did not finish; catch the features up to the counts.
    missing = [n for n in sink.table.applied() if not features.has(n)]
    if missing:
        counts = sink.table.read()
        features.refresh(counts, counts.select(KEY, TS), flags, cfg, *missing)
    return features.read()


def discounted_week(counts: DataFrame, cfg: ForecastConfig, discount: float = 0.8) -> DataFrame:
    """(zone, hour, forecast) for the season after the history: the mean of the counts whole seasons earlier.

    A count k seasons back weighs ``discount ** k``; hours without trips count as 0.
    """
    season = cfg.season_hours
    # Hours on the wall clock, whatever the session's time zone.
    between = lambda a, b: F.datediff(b, a) * 24 + F.hour(b) - F.hour(a)
    back = F.floor((between(F.col(TS), ntz_literal(cfg.end)) - 1) / season) + 1
    weighted = counts.select(KEY, (F.col(TS) + F.make_dt_interval(hours=(back * season).cast("int"))).alias(TS), (F.col(Y) * F.pow(F.lit(discount), back)).alias("part"))
    last = cfg.end + timedelta(hours=season - 1)
    zeros = counts.select(KEY).distinct().select(KEY, F.explode(hour_sequence(cfg.end, last)).alias(TS), F.lit(0.0).alias("part"))
    # The sum of discount ** k over the whole seasons between the start and the hour.
    seasons = F.floor(between(ntz_literal(cfg.start), F.col(TS)) / season)
    weights = discount * (1 - F.pow(F.lit(discount), seasons)) / (1 - discount)
    return zeros.unionByName(weighted).groupBy(KEY, TS).agg(F.sum("part").alias("sum")).select(KEY, TS, (F.col("sum") / weights).alias("forecast"))


def stream_week_ahead_forecast(
    spark: SparkSession, source: str, store: Store, cfg: ForecastConfig, max_files_per_trigger=None, processing_time=None
):
    """Keep each zone's forecast for the coming week current; a batch updates the zones it has trips of.

    The state is the count of each zone and hour, so late rows count in full and
    the order of the batches changes nothing.
    """
    table, counts_store = incremental.MergedTable(store.sub("forecast")), store.sub("counts")
    read_counts = lambda: incremental.MergedTable(counts_store).read()

    def update(changed: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if not table.has(name):
            fresh = discounted_week(read_counts().join(changed.select(KEY).distinct(), KEY, "left_semi"), cfg)
            old = table.read()
            kept = fresh if old is None else old.join(changed.select(KEY).distinct(), KEY, "left_anti").unionByName(fresh)
            table.commit(kept, name)

    counts = _zone_hour_counts(read_trip_stream(spark, source, max_files_per_trigger), cfg)
    sink = _CountsSink(counts_store, on_commit=update)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", store.path("_checkpoints/forecast"))
    query = _run(writer, processing_time)
    if query is not None:
        return query
    missing = [n for n in sink.table.applied() if not table.has(n)]
    return table.commit(discounted_week(read_counts(), cfg), *missing) if missing else table.read()
