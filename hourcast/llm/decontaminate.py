"""Benchmark decontamination with a positional inverted index of the corpus.

The index holds a posting (term, document, position) for every corpus word
that occurs in a benchmark item.  Each window of consecutive item words is
looked up through its rarest term; the postings of its second-rarest term,
shifted by the distance between the two in the item, are intersected with
those.  Where both lie exactly as far apart as in the item, the whole window is
compared with the text: an exact phrase.  Where they are off by a few words, the
match is reported as a proximity match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import ascii_lower, stored, text_or_empty

#: ASCII characters that are no part of a word, before and after lower-casing.
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)
SPLIT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms of the benchmark that are sent to every task (about 50 bytes each); larger sets are joined by a shuffle.
MAX_BROADCAST_TERMS = 500_000
#: Positions are joined in blocks of this many words, so a join key holds few postings.
BLOCK = 16


def word_list(text: Column) -> Column:
    """The words of a text in order, and an empty string after the last one."""
    inner = F.btrim(text_or_empty(text), F.lit(SEPARATORS))
    return F.when(inner == "", F.array(F.lit(""))).otherwise(F.concat(F.split(inner, SPLIT), F.array(F.lit(""))))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item, item_id, words, start, size) for each window of ``length`` words; a shorter item is one window.

    ``item`` is a key for each distinct pair of id and text: ids may be null or
    shared by several texts, and repeated rows count once.
    """
    # A hash skips nulls, so whether the id is null is hashed too.
    key = F.xxhash64("item_id", F.col("item_id").isNull(), "text")
    words = items.select("item_id", "text").distinct().select(key.alias("item"), "item_id", word_list(ascii_lower(F.col("text"))).alias("w"))
    words = words.select("item", "item_id", F.slice("w", 1, F.size("w") - 1).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    return words.select("item", "item_id", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))


def build_index(docs: DataFrame, terms: DataFrame, path: str) -> DataFrame:
    """Store the postings (doc_id, text_hash, term, position) of ``terms`` in the texts of ``docs``.

    A document is known by its id and the hash of its text, so repeated ids do
    not mix.  The empty term marks the end of each text: its position is the
    number of words.
    """
    terms = terms.select(F.col("term").alias("known")).union(terms.sparkSession.createDataFrame([("",)], "known string"))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(word_list(F.col("text"))).alias("position", "word"))
    postings = words.withColumn("term", ascii_lower(F.col("word")))
    if terms.count() <= MAX_BROADCAST_TERMS:
        terms = F.broadcast(terms)
    found = postings.join(terms, F.col("term") == F.col("known"), "left_semi")
    return stored(found.select("doc_id", "text_hash", "term", "position"), path)


def rarest_pairs(windows: DataFrame, index: DataFrame) -> DataFrame:
    """For each window, the two rarest of its terms that the corpus has, with their places in the item.

    A window with a term that the corpus lacks cannot occur as a whole, but a
    near copy of it can: ``whole`` tells the two apart.  Where fewer than two of
    several words occur, there is no pair.  A window of one word has the same
    term twice.
    """
    counts = index.where(F.col("term") != "").groupBy("term").count()
    places = windows.select("item", "start", "size", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("place"), "words")
    places = places.select("item", "start", "size", "place", F.get("words", F.col("place")).alias("term"))
    ranked = places.join(counts, "term").groupBy("item", "start", "size").agg(
        F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("by_count")
    )
    first, second = F.get("by_count", F.lit(0)), F.get("by_count", F.least(F.lit(1), F.col("size") - 1))
    return (
        ranked.where(F.size("by_count") >= F.least(F.lit(2), F.col("size")))
        .select(
            "item",
            first["term"].alias("term"),
            first["place"].alias("place"),
            second["term"].alias("term2"),
            (second["place"] - first["place"]).alias("shift"),
            (F.size("by_count") == F.col("size")).alias("whole"),
        )
        .groupBy("item", "term", "place", "term2", "shift")
        .agg(F.max("whole").alias("whole"))
    )


def intersect(pairs: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """Where both terms of a pair occur: (doc_id, text_hash, item, offset, off_by, exact).

    ``offset`` is the place of the item's first word in the document and
    ``off_by`` how many words the second term is away from where it belongs.
    ``exact`` marks places where a whole window can lie.
    """
    # Only postings of looked-up terms are shuffled; both lists of terms are parts of the benchmark's vocabulary.
    small = pairs.count() <= MAX_BROADCAST_TERMS
    hint = F.broadcast if small else (lambda df: df)
    first = index.join(hint(pairs), "term").select(
        "doc_id", "text_hash", "item", "term2", "whole", (F.col("position") - F.col("place")).alias("offset"),
        (F.col("position") + F.col("shift")).alias("expected"),
    )
    first = first.withColumn(
        "block", F.explode(F.array_distinct(F.array(*[F.floor((F.col("expected") + d) / BLOCK) for d in (-slack, slack)])))
    )
    second = index.join(hint(pairs.select(F.col("term2").alias("term")).distinct()), "term", "left_semi").select(
        F.col("doc_id").alias("doc_id2"), F.col("text_hash").alias("text_hash2"), F.col("term").alias("other"), "position",
        F.floor(F.col("position") / BLOCK).alias("block2"),
    )
    off_by = F.abs(F.col("position") - F.col("expected"))
    return (
        first.join(
            second,
            F.col("doc_id").eqNullSafe(F.col("doc_id2"))
            & (F.col("text_hash") == F.col("text_hash2"))
            & (F.col("term2") == F.col("other"))
            & (F.col("block") == F.col("block2"))
            & (off_by <= slack),
        )
        .groupBy("doc_id", "text_hash", "item", "offset")
        .agg(F.min(off_by).alias("off_by"), F.max(F.col("whole") & (off_by == 0)).alias("exact"))
    )


def find_matches(docs: DataFrame, items: DataFrame, path: str, window: int = 10, slack: int = 3) -> DataFrame:
    """Benchmark passages in the texts of ``docs``, one row per document.

    Returns doc_id, text_hash, n_words, hits (positions of words inside an
    exact occurrence of a window), item_ids (items with such an occurrence) and
    near_item_ids (items of which only the two rarest terms of a window lie
    close to their places).  A null or empty text has no words, an item without
    words has no window, and rows equal in id and text give equal results.  Items
    that share an id, or have none, are all looked for and reported under that id.
    """
    windows = item_windows(items, window)
    windows = stored(windows, f"{path}/windows")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    index = build_index(docs.select("doc_id", "text"), terms, f"{path}/index")
    found = stored(intersect(rarest_pairs(windows, index), index, slack), f"{path}/found")

    texts_of = windows.where("start = 0").select("item", "item_id", "words", "size")
    exact = found.where("exact").join(texts_of, "item").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("item_id", "offset", "words", "size")).alias("places")
    )
    exact = exact.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "places")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = texts.join(exact, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    texts = texts.select("doc_id", "text_hash", "places", word_list(ascii_lower(F.col("text"))).alias("w"))

    def occurrences(p: Column) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(p["words"]) - p["size"]),
            lambda s: (p["offset"] + s >= 0)
            & (F.slice("w", F.greatest(p["offset"] + s, F.lit(0)) + 1, p["size"]) == F.slice(p["words"], s + 1, p["size"])),
        )
        return F.struct(p["item_id"].alias("item_id"), F.flatten(F.transform(starts, lambda s: F.sequence(p["offset"] + s, p["offset"] + s + p["size"] - 1))).alias("at"))

    hit = texts.select("doc_id", "text_hash", F.filter(F.transform("places", occurrences), lambda m: F.size(m["at"]) > 0).alias("m"))
    hit = hit.select("doc_id", "text_hash", F.array_distinct(F.flatten("m.at")).alias("hits"), F.array_distinct("m.item_id").alias("item_ids"))
    # In structs, as collect_set leaves out nulls.
    near = found.join(texts_of.select("item", "item_id"), "item").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("item_id"))["item_id"].alias("near")
    )
    both = hit.dropDuplicates(["doc_id", "text_hash"]).select(F.col("doc_id").alias("d1"), F.col("text_hash").alias("h1"), "hits", "item_ids")
    near = near.select(F.col("doc_id").alias("d2"), F.col("text_hash").alias("h2"), "near")
    rows = index.where("term = ''").select("doc_id", "text_hash", F.col("position").cast("long").alias("n_words"))
    rows = rows.join(both, F.col("doc_id").eqNullSafe(F.col("d1")) & (F.col("text_hash") == F.col("h1")), "left")
    rows = rows.join(near, F.col("doc_id").eqNullSafe(F.col("d2")) & (F.col("text_hash") == F.col("h2")), "left")
    none = F.expr(f"cast(array() as array<{dict(items.dtypes)['item_id']}>)")
    ids = F.coalesce("item_ids", none)
    return rows.select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("hits", F.expr("cast(array() as array<int>)")).alias("hits"),
        ids.alias("item_ids"),
        F.array_except(F.coalesce("near", none), ids).alias("near_item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, path: str, window: int = 10) -> DataFrame:
    """The documents without any exact benchmark window."""
    bad = find_matches(docs, items, path, window).where(F.size("hits") > 0)
    bad = bad.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("bad_id")) & (F.xxhash64(docs["text"]) == F.col("bad_hash"))
    return docs.join(bad, same, "left_anti")
