"""Ranked lexical search: the best documents for each item of a query set.

Every task indexes its documents in blocks.  A block's posting lists carry
range-maximum tables, which give the greatest impact of a term on any document
of an interval in two look-ups.  Their sum over an item's terms bounds the score
of every document in the interval.  The search takes the interval with the
greatest bound first, scores the document where the largest impact lies and
splits the interval there.  It ends when no interval left can reach the best
documents found, so the result is that of scoring everything.
"""

from __future__ import annotations

import functools
import math
import string
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.text import stored
from hourcast.session import ship_package

#: Items searched together; a larger query set is searched in several passes over the documents.
ITEMS_AT_ONCE = 2000
#: A block is searched when it has this many documents or postings.
BLOCK_DOCS, BLOCK_POSTINGS = 4096, 1 << 19
#: Shorter intervals are scored whole; of each item this many intervals are split at once.
SHORT, AT_ONCE = 32, 16
#: Bits for a document's place in a range-maximum entry, below the impact.
PLACE = 13

#: Letters A-Z in lower case; ASCII characters other than letters and digits as spaces.
TO_TERMS = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b) in string.ascii_letters + string.digits else 32 for b in range(128)
) + bytes(range(128, 256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or b"").translate(TO_TERMS).split()


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class ItemTerms:
    """The distinct terms of each item, as numbers in one array."""

    def __init__(self, terms: list[list[int]]):
        self.n = np.array([len(t) for t in terms], np.int64)
        self.start = np.cumsum(self.n) - self.n
        self.flat = np.array([t for each in terms for t in each], np.int64)

    def spread(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of ``items``, term) for each term of the given items, and where each row starts; every item has terms."""
        n = self.n[items]
        return np.repeat(np.arange(len(items)), n), self.flat[ranges(self.start[items], n)], np.cumsum(n) - n


class Best:
    """The ``k`` best (score, doc_id) of each item: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.score = np.zeros((items, k), np.int64)
        self.doc = np.full((items, k), np.iinfo(np.int64).min)

    def can_enter(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> np.ndarray:
        last = self.score[item, -1]
        return (score > last) | ((score == last) & (doc < self.doc[item, -1]))

    def add(self, item: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        fits = self.can_enter(item, score, doc)
        item, score, doc = item[fits], score[fits], doc[fits]
        if not len(item):
            return
        changed = np.unique(item)
        item = np.concatenate([item, np.repeat(changed, self.k)])
        score = np.concatenate([score, self.score[changed].ravel()])
        doc = np.concatenate([doc, self.doc[changed].ravel()])
        order = np.lexsort([doc, -score, item])
        first = np.searchsorted(item[order], changed)
        top = order[first[:, None] + np.arange(self.k)]
        self.score[changed], self.doc[changed] = score[top], doc[top]


class Block:
    """Posting lists of some documents with a range-maximum table.

    ``docs`` are ascending ids; a posting is (term, place in docs, impact).
    """

    def __init__(self, docs: np.ndarray, term: np.ndarray, place: np.ndarray, impact: np.ndarray):
        self.docs, self.size = docs, len(docs)
        key = term * self.size + place
        order = np.argsort(key)
        self.key, self.impact, self.place = key[order], impact[order], place[order]
        # Equal impacts are told apart by a shuffled place, so ties split an interval evenly too.
        self.doc_at = np.random.default_rng(7).permutation(self.size)
        shuffled = np.argsort(self.doc_at)
        self.table = [(self.impact << PLACE) | shuffled[self.place]]
        while 2 ** len(self.table) <= self.size and 2 ** len(self.table) <= len(self.key):
            half, last = 2 ** (len(self.table) - 1), self.table[-1]
            self.table.append(np.concatenate([np.maximum(last[:-half], last[half:]), last[-half:]]))
        self.table = np.stack(self.table)
        self.log = np.frexp(np.arange(self.size + 1))[1] - 1

    def postings(self, row: np.ndarray, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 posting of each term among the places of its row's interval."""
        base = term * self.size
        return np.searchsorted(self.key, base + low[row]), np.searchsorted(self.key, base + high[row])

    def bounds(self, items: ItemTerms, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest score an interval can hold, and the place of its largest impact."""
        row, term, start = items.spread(item)
        first, end = self.postings(row, term, low, high)
        top = np.zeros(len(row), np.int64)
        held = np.flatnonzero(end > first)
        first, end = first[held], end[held]
        level = self.log[end - first]
        top[held] = np.maximum(self.table[level, first], self.table[level, end - (1 << level)])
        largest = np.maximum.reduceat(top, start)
        return np.add.reduceat(top >> PLACE, start), self.doc_at[largest & ((1 << PLACE) - 1)]

    def scores(self, items: ItemTerms, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, score, doc_id) of every document in the intervals that has a term of the item."""
        row, term, _ = items.spread(item)
        first, end = self.postings(row, term, low, high)
        at, n = ranges(first, end - first), high - low
        start = np.cumsum(n) - n
        # Sums of at most 2**53 are exact as doubles.
        score = np.bincount(
            np.repeat(start[row] - low[row], end - first) + self.place[at], weights=self.impact[at], minlength=int(n.sum())
        ).astype(np.int64)
        held = np.flatnonzero(score)
        return np.repeat(item, n)[held], score[held], self.docs[ranges(low, n)[held]]

    def search(self, items: ItemTerms, best: Best) -> None:
        """Add the block's documents that belong to the best of each item."""
        item = np.flatnonzero(items.n)
        if not len(item) or not len(self.key):
            return
        low, high = np.zeros(len(item), np.int64), np.full(len(item), self.size)
        bound, split = self.bounds(items, item, low, high)
        while True:
            open_ = best.can_enter(item, bound, self.docs[low])
            item, low, high, bound, split = (a[open_] for a in (item, low, high, bound, split))
            if not len(item):
                return
            # The intervals with the greatest bounds of each item.
            order = np.lexsort([-bound, item])
            sorted_items = item[order]
            taken = order[np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items) < AT_ONCE]
            short = high[taken] - low[taken] <= SHORT
            whole, parted = taken[short], taken[~short]
            at = split[parted]
            best.add(*self.scores(
                items, np.concatenate([item[whole], item[parted]]), np.concatenate([low[whole], at]), np.concatenate([high[whole], at + 1])
            ))
            new = [np.tile(item[parted], 2), np.concatenate([low[parted], at + 1]), np.concatenate([at, high[parted]])]
            new = [a[new[1] < new[2]] for a in new]
            left = np.delete(np.arange(len(item)), taken)
            fresh = self.bounds(items, *new) if len(new[0]) else (bound[:0], split[:0])
            item, low, high, bound, split = (
                np.concatenate([old[left], more]) for old, more in zip((item, low, high, bound, split), (*new, *fresh), strict=True)
            )


def count_terms(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): a text's number of terms, and how often it has each wanted term."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text)
                held = Counter(words)
                common = wanted.keys() & held.keys()
                sizes.append(len(words))
                terms.append([wanted[t] for t in common])
                counts.append([held[t] for t in common])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n": sizes, "terms": terms, "counts": counts})

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>")


def search_items(docs: DataFrame, items: list[tuple[int, list[bytes]]], path: str, k: int) -> DataFrame:
    """(place in ``items``, doc_id, score): candidates that hold each item's ``k`` best documents."""
    wanted = {t: i for i, t in enumerate(sorted({t for _, terms in items for t in terms}))}
    counted = stored(count_terms(docs, wanted), f"{path}/terms")
    total, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row a wanted term
    weight = np.zeros(max(1, len(wanted)), np.int64)
    for term, df in held:
        weight[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
    item_terms = ItemTerms([[wanted[t] for t in sorted(terms)] for _, terms in items])

    def blocks(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        waiting, docs_, postings = [], 0, 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch[start : start + 256]
                waiting.append(part)
                docs_, postings = docs_ + len(part), postings + int(part["terms"].map(len).sum())
                if docs_ > BLOCK_DOCS - 256 or postings >= BLOCK_POSTINGS:
                    yield pd.concat(waiting)
                    waiting, docs_, postings = [], 0, 0
        if waiting:
            yield pd.concat(waiting)

    def search(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        best, no_id = Best(len(item_terms.n), k), np.iinfo(np.int64).max
        for rows in blocks(batches):
            rows = rows.assign(doc_id=rows["id"].where(rows["has_id"], no_id).astype(np.int64)).sort_values("doc_id")
            sizes = rows["terms"].map(len).to_numpy()
            term, tf = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            norm = 100 - 90 + 90 * rows["n"].to_numpy() * total // max(length, 1)
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(norm, sizes)))
            useful = impact > 0
            place = np.repeat(np.arange(len(rows)), sizes)
            Block(rows["doc_id"].to_numpy(), term[useful], place[useful], impact[useful]).search(item_terms, best)
        item, rank = np.nonzero(best.score)
        doc = pd.array(best.doc[item, rank], "Int64")
        doc[best.doc[item, rank] == no_id] = pd.NA
        yield pd.DataFrame({"item": item, "doc_id": doc, "score": best.score[item, rank]})

    # A null among numbers would turn them into floating point.
    known = counted.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNotNull().alias("has_id"), "n", "terms", "counts")
    return known.where("n > 0").mapInPandas(search, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, path: str, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each item.

    A document's score sums a weight for each distinct term of the item that it
    holds, greater for rare terms, for repeated ones and in short documents.
    Equal scores go by ascending doc_id, null last.  A null or empty text has no
    terms and is never found.  Rows that repeat an item are one item; other texts
    under the same item_id are items of their own.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = stored(items.select("item_id", F.col("text").cast("binary").alias("text")).distinct(), f"{path}/items")
    parts = -(-items.count() // ITEMS_AT_ONCE)
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        listed = [(r["item_id"], list(set(terms_of(r["text"])))) for r in rows]
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(listed)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = search_items(docs, listed, f"{path}/part={part}", k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, found)
