"""Removal of lines that earlier documents already hold, with levelled runs of line hashes.

The lines seen so far are kept as runs of 128-bit line hashes, bucketed and sorted
by hash.  A new batch of documents is merged with the runs where they lie, its
unseen lines become a run of level 0, and when a level has ``fanout`` runs they are
merged, bucket by bucket, into one run of the next level.  A batch therefore reads
O(log batches) runs, none of which is shuffled or sorted again, and each hash is
rewritten once per level.
"""

from __future__ import annotations

import functools
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.buckets import BucketedTable, joined_in_place
from hourcast.sources.store import read_text, write_text
from hourcast.llm.text import SPACE, ascii_lower, stored, text_or_empty

KEY = ["line_hash", "line_hash2"]


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(text_or_empty(text), "\n")


def hash_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per line that may be removed: doc_id, the text's hash, line number and the hash of its key.

    The key is the line without white space at its ends and with A-Z in lower
    case.  Lines whose key is shorter than ``min_chars`` are never removed.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"))
    keyed = lines.select("doc_id", "text_hash", "line_no", ascii_lower(F.btrim("line", F.lit(SPACE))).alias("key"))
    return keyed.where(F.length("key") >= min_chars).select(
        "doc_id", "text_hash", "line_no", F.xxhash64("key").alias(KEY[0]), F.xxhash64(F.lit(1), "key").alias(KEY[1])
    )


class LineRuns:
    """The hashes of all lines seen so far, as runs in levels under ``path``.

    A run's rows are (line_hash, line_hash2, first_doc): the hash and the
    smallest doc_id of the batch that brought it.  ``runs.json`` names the runs
    of each level, so a later application goes on where this one ended.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3, buckets: int | None = None):
        self.spark, self.path, self.fanout = spark, path, fanout
        known = json.loads(read_text(spark, f"{path}/runs.json") or "{}")
        self.buckets: int = known.get("buckets") or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = known.get("levels", [[]])

    def _run(self, name: str) -> BucketedTable:
        columns = "line_hash bigint, line_hash2 bigint, first_doc bigint"
        return BucketedTable(self.spark, f"{self.path}/{name}", columns, KEY, self.buckets)

    def _write(self, level: int, rows: DataFrame) -> str:
        name = f"level={level}/run={uuid.uuid4().hex}"
        self._run(name).append(rows)
        return name

    def read(self, run: str) -> DataFrame:
        return self._run(run).read()

    def unseen(self, lines: DataFrame) -> DataFrame:
        """(line_hash, line_hash2, first_doc) of the lines that no run holds."""
        new = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first_doc"))
        for name in (name for level in self.levels for name in level):
            new = new.join(self.read(name).select(*KEY), KEY, "left_anti")
        return new

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of hashed lines and return those to remove.

        A line stays in the smallest doc_id of the first batch that holds it
        (every occurrence there stays); all its other lines are returned.
        Null ids count as one document that comes last.
        """
        with joined_in_place(self.spark, self.buckets):
            run = self._write(0, self.unseen(lines))
            self.levels[0].append(run)
            first = self.read(run).select(*[F.col(k).alias(f"run_{k}") for k in KEY], "first_doc")
            self._compact()
        write_text(self.spark, f"{self.path}/runs.json", json.dumps({"buckets": self.buckets, "levels": self.levels}))
        same_line = functools.reduce(lambda a, b: a & b, [F.col(k) == F.col(f"run_{k}") for k in KEY])
        return lines.join(first, same_line & F.col("doc_id").eqNullSafe(F.col("first_doc")), "left_anti")

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            # Runs share no hash and have the same buckets, so each bucket is merged on its own.
            merged = functools.reduce(DataFrame.unionByName, map(self.read, self.levels[level]))
            run = self._write(level + 1, merged)
            self.levels[level] = []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(run)
            level += 1


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` without the given (doc_id, text_hash, line_no) lines, plus n_lines and n_dropped.

    Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    gone = lines.groupBy(F.col("doc_id").alias("gone_doc"), F.col("text_hash").alias("gone_text")).agg(F.collect_set("line_no").alias("gone_lines"))
    packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("gone_doc")) & (F.xxhash64("text") == F.col("gone_text"))
    joined = packed.join(gone, same, "left")
    joined = joined.withColumn("lines", split_lines(F.col("text")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone_lines")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[
            F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(kept).alias(c)
            if c == "text"
            else F.col(f"doc.`{c}`").alias(c)
            for c in names
        ],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone_lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, path: str, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """Remove from every document the lines that a document with a smaller id holds.

    The documents go through the runs in ``batches`` ranges of doc_id, as
    batches that arrive one after the other would.  The result does not depend
    on their number.  Repeated ids count as one document; a null text stays
    null and an empty table gives an empty result.
    """
    lines = stored(hash_lines(docs.select("doc_id", "text"), min_chars), f"{path}/lines")
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0]
    runs = LineRuns(docs.sparkSession, path)
    removed, low = [], None
    for high in [*sorted(set(cuts or [])), None]:
        batch = F.lit(True) if low is None else F.col("doc_id") > low
        batch = batch & (F.col("doc_id") <= high) if high is not None else batch | F.col("doc_id").isNull()
        removed.append(runs.add(lines.where(batch)))
        low = high
    return remove_lines(docs, functools.reduce(DataFrame.unionByName, removed))
