"""The date-partitioned event table, written batch by batch and safe to resume.

Every batch is a table of its own in a :class:`~hourcast.sources.store.Store`
under the table folder, partitioned by date, and ``_manifest.json`` lists the
versions that form the event table.  The table changes only when that list is
replaced, after every batch of a load is complete: a load that stops leaves the
table as it was, and the next one keeps the batches whose input is unchanged.
Rows keep their own ``event_date``, so late rows of a later file land under the
dates they belong to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import KEY
from hourcast.sources.store import Store, path_exists
from hourcast.sources.trips import EVENT_DATE, EVENT_TIME, normalize_events, with_event_date

EVENT_COLUMNS = (EVENT_TIME, KEY, EVENT_DATE)


def input_identity(rows: DataFrame) -> dict:
    """What ``rows`` are read from: the number of files and rows, and one hash of all files' paths, sizes, times and rows.

    Spark finds the files while it scans, so the driver's work does not grow with
    their number.  Rows that come from no file are identified by their values.
    """
    try:
        files = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    except AnalysisException:
        files = rows
    counted = files.groupBy(*files.columns).agg(F.count(F.lit(1)).alias("_rows"))
    found = counted.agg(F.count(F.lit(1)), F.sum("_rows"), F.bit_xor(F.xxhash64(*counted.columns))).first()
    return {"parts": found[0], "rows": found[1] or 0, "hash": found[2] or 0}


class EventTable:
    """A date-partitioned table of pickup events, loaded in named batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path)

    def batch_path(self, name: str) -> str:
        return self.store.path(f"batch={name}")

    def _folders(self) -> dict[str, str]:
        return (self.store.get_json("_manifest.json") or {"batches": {}})["batches"]

    def manifest(self) -> list[str]:
        """The names of the batches that form the table."""
        return sorted(self._folders())

    def write_batch(self, name: str, events: DataFrame) -> bool:
        """Write one batch of normalised events unless its last version has the same input.

        Returns True when the batch was written.
        """
        made_from = input_identity(events)
        if self.store.exists(f"batch={name}", made_from):
            return False
        rows = with_event_date(events.select(EVENT_TIME, KEY))
        # No shuffle before the write: each scan task writes its own rows under
        # their dates.  Source files are ordered by time, so a task touches few
        # dates, and a date holding a large share of all rows is spread over
        # every task that reads it rather than gathered into one.
        self.store.replace(f"batch={name}", rows.write.partitionBy(EVENT_DATE).parquet, made_from)
        return True

    def _set_manifest(self, names: list[str]) -> None:
        self.store.put_json("_manifest.json", {"batches": {name: self.store.current_path(f"batch={name}") for name in names}})

    def load(self, batches: dict[str, DataFrame], stop_after: int | None = None) -> list[str]:
        """Replace the table with the given batches, resuming any that are complete.

        ``batches`` maps a batch name to its normalised events.  The manifest
        is switched to exactly these batches once all are written.
        ``stop_after`` ends the run after that many batches have been written
        (a scheduled stop); the table keeps its previous manifest.
        """
        written = []
        for name in sorted(batches):
            if stop_after is not None and len(written) >= stop_after:
                return written
            if self.write_batch(name, batches[name]):
                written.append(name)
        self._set_manifest(list(batches))
        return written

    def append(self, name: str, events: DataFrame) -> bool:
        """Add one batch (a newly arrived file) to the table; adding it again changes nothing."""
        wrote = self.write_batch(name, events)
        self._set_manifest([*self.manifest(), name])
        return wrote

    def read(self) -> DataFrame:
        """The table as (pickup_datetime, pickup_location_id, event_date), manifest batches only."""
        paths = list(self._folders().values())
        if not paths:
            raise FileNotFoundError(f"no complete event table at {self.store.root}")
        if missing := [p for p in paths if not path_exists(self.spark, p)]:
            raise FileNotFoundError(f"batches of the event table are missing: {missing}")
        return self.spark.read.option("basePath", self.store.root).parquet(*paths).select(*EVENT_COLUMNS)


def batch_name_of_file(source_file_col, pattern: str = r"^trips_(\d{4})-\d{2}"):
    """The yearly batch of a monthly file name (``trips_2024-03.parquet`` -> ``2024``); '' if none."""
    return F.regexp_extract(source_file_col, pattern, 1)


UNMATCHED_BATCH = "unmatched"


def yearly_batches(trips: DataFrame) -> dict[str, DataFrame]:
    """Split trip rows into yearly batches by the year in their source file name.

    Only the list of batch names (one per year of files) reaches the driver.
    Each batch is selected with a prefix test on the file name, which the
    Parquet reader can push down and use to skip row groups of other files;
    rows whose file name carries no year form a batch of their own, so no
    row is lost.
    """
    year = batch_name_of_file(F.col("source_file"))
    names = [r[0] for r in trips.select(year.alias("y")).distinct().collect()]
    out = {}
    for n in sorted(names):
        if n:
            cond = F.col("source_file").startswith(f"trips_{n}-") & (year == F.lit(n))
            out[n] = normalize_events(trips.where(cond))
        else:
            out[UNMATCHED_BATCH] = normalize_events(trips.where((year == F.lit("")) | F.col("source_file").isNull()))
    return out
