"""Column expressions and storage helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.store import shared_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of this call's own inside the cluster's shared folder."""
    return f"{shared_dir(spark)}/hourcast-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    What follows starts from the files, so a lost executor costs a rerun of its
    own tasks and not of everything before them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    """Number of white-space separated words as a long; 0 for null."""
    inner = F.btrim(text_or_empty(text), F.lit(SPACE))
    n = F.size(F.split(inner, r"[\x20\x09-\x0D]+"))
    return F.when(inner == "", F.lit(0)).otherwise(n).cast("long")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A 64-bit hash of a whole row, for shuffling; equal rows have equal hashes.

    Hashing skips nulls, so each column's null mark is hashed with it.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns])


def row_id(df: DataFrame) -> Column:
    """A 128-bit hash of a whole row as text; it identifies the row among many billions."""
    return F.concat_ws("-", F.hex(row_hash(df, 0)), F.hex(row_hash(df, 1)))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row of ``groups`` for their ``key``; ``size`` counts a group's rows.

    Groups with over a thousandth of all ``total`` rows, at most a thousand, are
    broadcast.  The others are small enough to be shuffled by key.
    """
    large = F.col(size) > total // 1000
    hot = F.broadcast(groups.where(large))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(hot, key).unionByName(rest)
