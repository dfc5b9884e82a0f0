"""Exact duplicates by a persistent index of text digests.

The index holds the digest of every text kept so far, bucketed and sorted by
digest.  New documents are anti-joined with it in place; the digests that it
lacks are appended.  Later calls with the same folder go on from there, so only
new documents are ever hashed or shuffled.
"""

from __future__ import annotations

import functools
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.buckets import BucketedTable, joined_in_place
from hourcast.llm.text import SPACE, join_groups, stored, text_or_empty
from hourcast.sources.store import read_text, write_text


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without any white space; null counts as empty."""
    bare = functools.reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), SPACE, text_or_empty(text))
    return F.unhex(F.sha2(bare.cast("binary"), 256))


class DigestIndex:
    """(digest, keep_id, keep_row, run): each text's digest, with the document kept and the run that brought it.

    Entries of runs that stopped half-way are ignored, so such a run can be
    repeated.  One application at a time may write.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.table = BucketedTable(spark, f"{path}/index", "digest binary, keep_id bigint, keep_row bigint, run string", ["digest"], buckets)
        self.stopped: list[str] = json.loads(read_text(spark, f"{path}/unfinished.json") or "[]")

    def start(self, run: str) -> None:
        write_text(self.spark, f"{self.path}/unfinished.json", json.dumps([*self.stopped, run]))

    def finish(self) -> None:
        write_text(self.spark, f"{self.path}/unfinished.json", json.dumps(self.stopped))

    def read(self) -> DataFrame:
        return self.table.read().where(~F.col("run").isin(self.stopped)) if self.stopped else self.table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """The rows of ``digests`` whose digest is not in the index."""
        return digests.join(self.read().select("digest"), "digest", "left_anti")


def dedup_exact(docs: DataFrame, path: str, batches: int = 3, buckets: int | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``docs``.

    Texts are equal if they differ in white space only; a null text is an empty
    one.  Of equal texts the one with the most characters stays, then the
    smallest doc_id (null last).  The documents therefore enter the index under
    ``path`` in ``batches`` from the longest to the shortest: what is in it
    already is always the better copy.  Texts that an earlier call indexed are
    dropped in favour of that call's document.  group_size counts the rows of
    ``docs``.  Of rows that repeat id and text one is kept.  An empty table gives
    an empty result.
    """
    spark, run = docs.sparkSession, uuid.uuid4().hex
    text = F.col("text")
    rows = docs.select("doc_id", F.char_length(text_or_empty(text)).alias("chars"), text_digest(text).alias("digest"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), f"{path}/rows-{run}")
    cuts = rows.agg(F.percentile_approx("chars", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else []
    index = DigestIndex(spark, path, buckets)
    index.start(run)
    above = None
    with joined_in_place(spark, index.table.buckets):
        for least in [*sorted(set(cuts or []), reverse=True), -1]:
            batch = rows.where((F.col("chars") >= least) & (F.lit(True) if above is None else F.col("chars") < above))
            # Equal texts are reduced to their best copy before anything is shuffled.
            best = batch.groupBy("digest").agg(F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
            new = index.unseen(best).select("digest", "best.doc_id", "best.row", F.lit(run))
            index.table.append(new)
            above = least
        sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
        groups = stored(index.read().join(sizes, "digest"), f"{path}/groups-{run}")
    kept = (F.col("run") == run) & (F.col("row") == F.col("keep_row"))
    judged = join_groups(rows, groups, "digest", "group_size", rows.count())
    judged = stored(judged.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest"), f"{path}/verdicts-{run}")
    index.finish()
    return judged
