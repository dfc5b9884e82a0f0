"""The text operators applied to the tables of a data folder, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontaminate import find_matches
from hourcast.llm.exactdedup import dedup_exact
from hourcast.llm.hosts import Rule, judge_urls
from hourcast.llm.linededup import dedup_lines
from hourcast.llm.mixing import mix_sources
from hourcast.llm.quality import judge_quality
from hourcast.llm.search import rank_documents
from hourcast.llm.secrets import find_secrets
from hourcast.llm.sharding import interleave
from hourcast.llm.simhash import near_duplicates as simhash_groups
from hourcast.llm.text import count_words, row_id, scratch_dir, stored, table, text_or_empty
from hourcast.llm.tokens import add_starts, checksums, read_tokens, write_tokens
from hourcast.llm.warc import find_captures, index_captures, read_records, write_archives
from hourcast.llm.whitening import fit_whitening, on_grid, whiten

#: What is known of hosts before their links are followed.
URL_RULES = [
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and length counts of every document, its likelihood ratio and the verdict."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge_quality(docs, trusted).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")],
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document when the sources are interleaved into 8 shards."""
    text = text_or_empty(F.col("text"))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that documents with smaller ids hold."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = dedup_lines(docs, scratch_dir(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty(F.col("text")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in which items'."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_matches(docs, table(spark, data_dir, "benchmark"), scratch_dir(spark, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def mixture_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeated copies counted."""
    docs = table(spark, data_dir, "documents")
    path = scratch_dir(spark, "mixture")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), row_id(docs).alias("unit"))
    sized = stored(sized, f"{path}/sizes")
    copies = mix_sources(sized, path)
    copies = copies.select(F.col("source").alias("mixed_source"), F.col("unit").alias("mixed_unit"), "source_size", "target", "copies")
    same = (F.col("unit") == F.col("mixed_unit")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    return sized.join(copies, same).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near duplicates."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = simhash_groups(docs, scratch_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and return what their files hold of each.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = scratch_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(table(spark, data_dir, "documents"), path, tokenizer)
    sums = read_tokens(spark, path).mapInArrow(checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    return add_starts(sums, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, by known form or by looking random."""
    found = find_secrets(table(spark, data_dir, "documents"), scratch_dir(spark, "secrets"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's url is allowed, by a rule or by what its host is linked with."""
    judged = judge_urls(table(spark, data_dir, "pages"), URL_RULES, scratch_dir(spark, "urls"))
    verdict = F.when(F.col("allowed"), F.lit("allow")).otherwise(F.lit("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and return what their capture index leads to."""
    pages, path = table(spark, data_dir, "pages"), scratch_dir(spark, "archive")
    write_archives(pages, path)
    index_captures(spark, path)
    found = read_records(find_captures(pages.select("url"), path), path)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document kept for every text, equal texts being those that differ in white space only."""
    judged = dedup_exact(table(spark, data_dir, "documents"), scratch_dir(spark, "digests"))
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components, one row each."""
    path = scratch_dir(spark, "whitening")
    vectors = stored(on_grid(table(spark, data_dir, "embeddings")), f"{path}/grid")
    model = fit_whitening(vectors, path)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    explained = F.lit([float(v) / model.trace if model.trace else 0.0 for v in model.values]) if len(model.values) else F.array(F.lit(0.0))
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), scratch_dir(spark, "search"))
