"""Audit of the staging folder that holds the monthly source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def expected_months(first: str, last: str) -> list[str]:
    """Months 'YYYY-MM' from first to last inclusive."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def list_files(spark: SparkSession, glob: str) -> DataFrame:
    """(path, size_bytes, modified_at) of the files matching a glob, read from metadata only.

    ``binaryFile`` with only path, length and modification time selected never
    reads file contents.
    """
    return spark.read.format("binaryFile").load(glob).select(
        F.col("path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def audit_source_files(
    spark: SparkSession, listing: DataFrame, folder: str, first_month: str, last_month: str, min_bytes: int
) -> DataFrame:
    """One row per expected monthly file: 'ok', 'too_small' or 'missing'.

    The expected names are built from the month range; a listed object
    matches only on its exact path, so retry fragments and other files are
    ignored.
    """
    months = expected_months(first_month, last_month)
    prefix = folder if folder.endswith("/") else folder + "/"
    expected = spark.createDataFrame(
        [(m, f"{prefix}trips_{m}.parquet") for m in months], "month string, expected_path string"
    )
    # The listing can be large; a left join on the path keeps it distributed.
    joined = expected.join(listing, F.col("expected_path") == F.col("path"), "left")
    return joined.select(
        "month",
        "path",
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.when(F.col("path").isNull(), "missing")
        .when(F.col("size_bytes") < min_bytes, "too_small")
        .otherwise("ok")
        .alias("status"),
    )
