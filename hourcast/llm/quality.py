"""Quality rules: how much a text reads like trusted text rather than like the raw corpus.

Byte n-grams of trusted documents and of the whole corpus are hashed into a
fixed number of buckets and counted.  A text's score is the mean log ratio of
the two distributions over its n-grams, so texts of any length compare.  Every
document is held against the same fixed threshold; simple counts of repetition
and length reject a document before that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.session import ship_package

NGRAM = 4
BUCKET_BITS = 16
#: N-grams of this many bytes of text are hashed at a time, whatever the text's length.
PIECE = 1 << 20
SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
SYMBOLS = list(b"#*$%&|<>")

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_ngrams long, score double"
)


def ngram_buckets(text: bytes) -> Iterable[np.ndarray]:
    """The buckets of a text's n-grams, in pieces of bounded size."""
    raw = np.frombuffer(text, np.uint8)
    n = len(raw) - NGRAM + 1
    for start in range(0, n, PIECE):
        piece = raw[start : min(start + PIECE, n) + NGRAM - 1].astype(np.uint32)
        count = len(piece) - NGRAM + 1
        packed = piece[:count].copy()
        for k in range(1, NGRAM):
            packed = packed << np.uint32(8) | piece[k : k + count]
        yield packed * np.uint32(2654435769) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the list."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(words), bool)
    for k in range(3):
        inside[k : k + len(twice)] |= twice
    return int(inside.sum())


def text_features(text: bytes, log_ratio: np.ndarray | None) -> tuple:
    """The values named in ``FEATURES``; the score is null without n-grams or without a model."""
    words = text.split()
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    total, count = 0.0, max(0, len(text) - NGRAM + 1)
    if log_ratio is not None:
        total = sum(float(log_ratio[b].sum()) for b in ngram_buckets(text))
    return (
        len(words),
        int(len(text) - by_byte[0x80:0xC0].sum() - by_byte[SPACES].sum()),
        int(by_byte[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        count,
        total / count if count and log_ratio is not None else None,
    )


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    # One row of counts for texts in other languages and one for those in languages with a model of their own.
    raw, trusted = np.zeros((2, 1 << BUCKET_BITS), np.int64), np.zeros((2, 1 << BUCKET_BITS))
    for batch in batches:
        for text, own, weight in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            for buckets in ngram_buckets(text.as_py() or b""):
                np.add.at(raw[int(own)], buckets, 1)
                if weight:
                    np.add.at(trusted[int(own)], buckets, weight)
    own, used = np.nonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(own == 1), pa.array(used), pa.array(raw[own, used]), pa.array(trusted[own, used])], ["own", "bucket", "raw", "trusted"]
    )


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, max_trusted: int = 20_000, min_trusted: int = 20, prior: float = 2.0
) -> tuple[np.ndarray | None, np.ndarray | None, list[str]]:
    """Log ratios of trusted to raw frequency for each bucket: (balanced, pooled, languages of the balanced one).

    The balanced ratio is for languages with at least ``min_trusted`` trusted
    documents.  The pooled ratio is for all other texts, also those without a
    language, and compares all trusted texts with all texts of ``docs``.  Trusted
    texts are weighted so that each language has the share it has in the corpus:
    a language is not judged by how often trusted texts use it.  Both are None without any trusted text.  At most ``max_trusted`` trusted ids are
    used, chosen by hash, so their table can be sent to every task.  ``prior``
    occurrences are added to both sides of a ratio, which keeps rare n-grams
    near 0.
    """
    ship_package(docs.sparkSession)
    chosen = trusted_ids.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)
    marked = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left")
    trusted = F.col("trusted_id").isNotNull()
    size = F.octet_length("text")
    # One row a language.
    shares = marked.groupBy("lang").agg(
        F.sum(size).alias("raw"), F.sum(F.when(trusted, size)).alias("trusted"), F.count("trusted_id").alias("n")
    ).collect()
    if not any(r["trusted"] for r in shares):
        return None, None, []
    weights = {r["lang"] or "": r["raw"] / r["trusted"] for r in shares if r["trusted"]}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.coalesce("lang", F.lit(""))]
    languages = sorted(r["lang"] for r in shares if r["lang"] and r["n"] >= min_trusted and r["trusted"])
    own = in_languages(languages)
    texts = marked.select(F.col("text").cast("binary"), own.alias("own"), F.when(trusted, weight).alias("weight"))
    counts = texts.mapInArrow(_count_batches, "own boolean, bucket long, raw long, trusted double")
    # Two rows a bucket: the number of buckets is fixed, whatever the corpus holds.
    rows = counts.groupBy("own", "bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()

    def log_ratio(rows: pd.DataFrame) -> np.ndarray:
        ratio = np.zeros(1 << BUCKET_BITS)
        ratio[rows["bucket"]] = np.log((rows["trusted"] + prior) / (rows["raw"] + prior))
        return ratio

    pooled = rows.groupby("bucket", as_index=False)[["raw", "trusted"]].sum()
    # Both sides get the same total, also where some languages have no trusted text.
    pooled["trusted"] *= pooled["raw"].sum() / max(pooled["trusted"].sum(), 1.0)
    return log_ratio(rows[rows["own"]]), log_ratio(pooled), languages


def in_languages(languages: Iterable[str]) -> Column:
    """Whether a document's language is one of ``languages``; false for null."""
    return F.coalesce(F.col("lang").isin(*languages), F.lit(False))


def features_of(balanced: np.ndarray | None, pooled: np.ndarray | None) -> Callable:
    """A column function from a text as binary, and whether the balanced ratio is for it, to the struct of ``FEATURES``."""

    @F.pandas_udf(FEATURES)
    def measure(texts: pd.Series, own: pd.Series) -> pd.DataFrame:
        rows = [text_features(t or b"", balanced if o else pooled) for t, o in zip(texts, own, strict=True)]
        frame = pd.DataFrame(rows, columns=[f.split()[0] for f in FEATURES.split(", ")])
        return frame.astype({"score": "float64"})

    return measure


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, min_score: float = -0.1) -> DataFrame:
    """``docs`` with the struct column ``quality``: the features, base_failed and kept.

    base_failed: under 50 words, or over half of the words in repeated 3-word
    windows.  Other documents are kept if their score is at least ``min_score``.
    Where the language (column lang) is null or has too few trusted texts, the
    score comes from a model of all languages together.  Only without any trusted
    text is there no score.  A null text counts as an empty one.  An input column named quality is replaced.
    """
    balanced, pooled, languages = fit_log_ratios(docs.select("doc_id", "text", "lang"), trusted_ids)
    measure = features_of(balanced, pooled)
    judged = docs.withColumn("quality", measure(F.col("text").cast("binary"), in_languages(languages)))
    q = F.col("quality")
    failed = (q["n_words"] < 50) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
    kept = ~failed & (F.coalesce(q["score"], F.lit(0.0)) >= min_score)
    return judged.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), kept.alias("kept")))
