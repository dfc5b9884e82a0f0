"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

Every stage takes the documents that the one before has kept.  All but the last
return the columns they were given; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontaminate import drop_contaminated
from hourcast.llm.mixing import mix_sources, take_copies
from hourcast.llm.quality import judge_quality
from hourcast.llm.sharding import interleave
from hourcast.llm.simhash import drop_near_duplicates
from hourcast.llm.text import count_words, row_id, scratch_dir, table


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with the labelled good documents as trusted text."""
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    packed = docs.select("doc_id", "text", "lang", F.struct("*").alias("doc"))
    return judge_quality(packed, trusted).where("quality.kept").select("doc.*")


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return drop_near_duplicates(docs, scratch_dir(spark, "simhash"), shingle=3, bits=3)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"), scratch_dir(spark, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    units = docs.select(row_id(docs).alias("unit"), "source", count_words(F.col("text")).alias("size"))
    return take_copies(docs, mix_sources(units, scratch_dir(spark, "mixture")))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it; every shard has the same mixture."""
    return interleave(docs, shards=8)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``; each result is stored before the next stage reads it."""
    path = scratch_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
