"""Tables whose rows are stored by the hash of their key and sorted by it.

A join on the key reads such a table in place: only the other side is shuffled.
The files lie in a folder of the caller's, so a later application finds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourcast.sources.store import read_text, write_text


@contextmanager
def joined_in_place(spark: SparkSession, buckets: int) -> Iterator[None]:
    """Plan the joins run inside so that they use the buckets and their order as stored."""
    wanted = {
        "spark.sql.shuffle.partitions": str(buckets),
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        # Merging runs reads them by bucket, though no join asks for it.
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
        # A broadcast would gather all keys of a stored table.
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class BucketedTable:
    """A folder of Parquet files, one or more for each bucket of the key.

    ``columns`` is the schema as in SQL.  The number of buckets is fixed when
    the folder is first used: ``buckets``, or the session's number of shuffle
    partitions.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: list[str], buckets: int | None = None):
        self.spark = spark
        known = read_text(spark, f"{path}/_buckets")
        self.buckets = int(known or buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        if known is None:
            write_text(spark, f"{path}/_buckets", str(self.buckets))
        self.name = f"buckets_{hashlib.sha1(path.encode()).hexdigest()}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet CLUSTERED BY ({', '.join(key)}) "
            f"SORTED BY ({', '.join(key)}) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )

    def append(self, rows: DataFrame) -> None:
        """Add rows, with the table's columns in their order."""
        rows.write.insertInto(self.name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
