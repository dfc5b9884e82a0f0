"""Proportional stratified interleaving: shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked.  Row r of n
has the fractional rank (r - 1/2) / n, so ordering all rows by it spreads every
source evenly.  Equal cuts of that order are the shards.  Ranks come from counts
of hash buckets plus the place within a bucket, so no source is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.text import row_hash


def interleave(docs: DataFrame, shards: int = 8, source: str = "source", seed: int = 11, bucket_rows: int = 20_000) -> DataFrame:
    """``docs`` with the columns shard (int, from 0) and slot (long, from 0 in each shard).

    Shard sizes differ by at most one row, and each source's share of a shard by
    at most about one row a source.  Null is a source of its own; equal rows are
    interchangeable; an empty table gives an empty result.  Input columns named
    shard or slot are replaced.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.shiftrightunsigned(row_hash(docs, seed), 1).alias("h"))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n"))
    total = docs.count()
    blocks = max(1, -(-total // bucket_rows))

    # Rank within the source.
    by_source = sizes.select(F.col("source").alias("of"), "n", F.ceil(F.col("n") / bucket_rows).alias("buckets"))
    rows = rows.join(by_source, F.col("source").eqNullSafe(F.col("of")))
    rows = rows.withColumn("bucket", F.floor(F.col("h") / float(1 << 63) * F.col("buckets")))
    counts = rows.groupBy("source", "bucket").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("source").alias("of2"), F.col("bucket").alias("bucket2"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")
    )
    rank = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("h"))
    ranked = rows.withColumn("place", rank).join(
        offsets, F.col("source").eqNullSafe(F.col("of2")) & (F.col("bucket") == F.col("bucket2"))
    )
    odd = 2 * (F.col("before") + F.col("place")) - 1  # twice the rank less one half
    ranked = ranked.select("doc", "source", "n", odd.alias("odd"), F.expr(f"((2 * (before + place) - 1) * {blocks}L) div (2 * n)").alias("block"))

    # Place in the order of fractional ranks.  Rows of a source before block b: those with odd < 2 n b / blocks.
    starts = (
        sizes.select("n", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block2"))
        .select("block2", F.expr(f"((2 * n * block2 + {blocks - 1}L) div {blocks}L) div 2").alias("before"))
        .groupBy("block2")
        .agg(F.sum("before").alias("start"))
    )
    order = Window.partitionBy("block").orderBy(F.col("odd") / F.col("n"), "source")
    place = ranked.withColumn("place", F.row_number().over(order)).join(starts, F.col("block") == F.col("block2"))
    place = place.withColumn("at", F.col("start") + F.col("place") - 1)
    shard = F.expr(f"(at * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    out = place.withColumn("shard", shard).withColumn("slot", F.col("at") - first)
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    return out.select(*[F.col(f"doc.`{c}`").alias(c) for c in names], F.col("shard").cast("int").alias("shard"), "slot")
