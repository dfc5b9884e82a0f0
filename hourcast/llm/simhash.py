"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Fingerprints that differ in at most ``bits`` bits are equal or nearly equal in
one of their two halves: one half differs in at most ``bits // 2``.  For each half,
a vantage-point tree built from a bounded sample splits the fingerprints by
their distance to a vantage point.  The triangle inequality tells which other
side a fingerprint near the boundary must also visit; it is compared there in
full.  Links become components by repeated stars, so a group of copies is never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import row_id, stored
from hourcast.session import ship_package

#: Aimed-at number of distinct fingerprints in a leaf, and sampled fingerprints for each leaf.
LEAF_ROWS, LEAF_SAMPLE = 4096, 16
#: Most fingerprints sampled to build a tree (8 MB); leaves grow beyond LEAF_ROWS when it is reached.
MAX_SAMPLE = 1_000_000
#: Most fingerprints on either side of one comparison task; larger leaves become several tasks.
MAX_SIDE = 16_384


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    count, ones = len(words) - n + 1, np.zeros(64, np.int64)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for start in range(0, count, 1 << 16):
        part = words[start : start + (1 << 16) + n - 1]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*(part[k:] for k in range(n)), strict=False))), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints_of(shingle: int) -> Callable:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or b"", shingle) for t in texts], dtype="int64")

    return fingerprints


class Node(NamedTuple):
    """An inner node: values at most ``radius`` from ``vantage`` belong to ``near``, the others to ``far``."""

    vantage: int
    radius: int
    near: int
    far: int


def build_tree(sample: np.ndarray, leaves: int) -> list[Node | None]:
    """A vantage-point tree over 32-bit values; None is a leaf.  The first node is the root."""
    nodes: list[Node | None] = [None]
    todo = [(0, sample, leaves)]
    while todo:
        at, values, n = todo.pop()
        if n < 2 or len(values) < 4:
            continue
        best = None
        for vantage in values[:: max(1, len(values) // 8)][:8]:
            distance = np.bitwise_count(values ^ vantage)
            radius = int(np.median(distance))
            near = distance <= radius
            # Few values on the boundary, and halves of like size.
            cost = np.mean(np.abs(distance - radius - 0.5) < 1) + abs(near.mean() - 0.5)
            if 0 < near.sum() < len(values) and (best is None or cost < best[0]):
                best = cost, vantage, radius, near
        if best is None:
            continue
        _, vantage, radius, near = best
        nodes[at] = Node(int(vantage), radius, len(nodes), len(nodes) + 1)
        nodes += [None, None]
        todo += [(len(nodes) - 2, values[near], n // 2), (len(nodes) - 1, values[~near], n - n // 2)]
    return nodes


def route(nodes: list[Node | None], values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the value, leaf, whether the leaf is its home) for every leaf a value lives in or visits.

    Of two values within ``reach`` of each other, at least one visits the home of the other.
    """
    found = []
    everything = np.arange(len(values))
    todo = [(0, everything, everything[:0])]
    while todo:
        at, home, guest = todo.pop()
        if not len(home) and not len(guest):
            continue
        node = nodes[at]
        if node is None:
            found.append((np.concatenate([home, guest]), at, len(home)))
            continue
        own = np.bitwise_count(values[home] ^ np.uint32(node.vantage)).astype(int)
        other = np.bitwise_count(values[guest] ^ np.uint32(node.vantage)).astype(int)
        inside = own <= node.radius
        near_boundary = home[~inside & (own <= node.radius + reach)]
        todo.append((node.near, home[inside], np.concatenate([guest[other <= node.radius + reach], near_boundary])))
        todo.append((node.far, home[~inside], guest[other > node.radius - reach]))
    if not found:
        return everything, everything, everything.astype(bool)
    return (
        np.concatenate([rows for rows, _, _ in found]),
        np.concatenate([np.full(len(rows), leaf) for rows, leaf, _ in found]),
        np.concatenate([np.arange(len(rows)) < homes for rows, _, homes in found]),
    )


def link_side(residents: np.ndarray, guests: np.ndarray, bits: int) -> pd.DataFrame:
    """Links that connect all pairs of a resident and a guest within ``bits``; at most one a value."""
    group = np.arange(len(residents))
    match = np.full(len(guests), -1)
    for start in range(0, len(guests), 256):
        close = np.bitwise_count(guests[start : start + 256, None] ^ residents) <= bits
        for i in np.flatnonzero(close.any(axis=1)):
            at = np.flatnonzero(close[i])
            match[start + i] = at[0]
            groups = np.unique(group[at])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    linked = match >= 0
    a = np.concatenate([residents, guests[linked]]).view(np.int64)
    b = np.concatenate([residents[group], residents[group[match[linked]]]]).view(np.int64)
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})[a != b]


def near_pairs(distinct: DataFrame, path: str, bits: int) -> DataFrame:
    """Links (a > b) between the distinct values of column fingerprint that connect all within ``bits``."""
    total = distinct.count()
    leaves = min(-(-total // LEAF_ROWS), MAX_SAMPLE // LEAF_SAMPLE)
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(leaves * LEAF_SAMPLE if leaves > 1 else 0).toPandas()
    halves = sample["fingerprint"].to_numpy(np.int64).view(np.uint32).reshape(-1, 2)
    trees = [build_tree(halves[:, k].copy(), leaves) for k in (0, 1)]

    def to_leaves(frames):
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            for k, tree in enumerate(trees):
                rows, leaf, home = route(tree, values.view(np.uint32).reshape(-1, 2)[:, k], bits // 2)
                yield pd.DataFrame({"leaf": 2 * leaf + k, "fingerprint": values[rows], "home": home})

    placed = stored(distinct.mapInPandas(to_leaves, "leaf long, fingerprint long, home boolean"), f"{path}/leaves")
    sides = placed.groupBy("leaf").agg(
        F.ceil(F.count_if("home") / MAX_SIDE).alias("resident_parts"), F.ceil(F.count("*") / MAX_SIDE).alias("guest_parts")
    )
    placed = placed.join(sides, "leaf")
    part = F.xxhash64("fingerprint")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    residents = placed.where("home").select(
        "leaf", F.pmod(part, "resident_parts").alias("i"), each("guest_parts").alias("j"), "fingerprint", F.lit(True).alias("resident")
    )
    guests = placed.where("resident_parts > 0").select(
        "leaf", each("resident_parts").alias("i"), F.pmod(part, "guest_parts").alias("j"), "fingerprint", F.lit(False).alias("resident")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values, resident = group["fingerprint"].to_numpy(np.int64).view(np.uint64), group["resident"].to_numpy(bool)
        return link_side(values[resident], values[~resident], bits)

    return residents.unionByName(guests).groupBy("leaf", "i", "j").applyInPandas(link, "a long, b long").distinct()


def components(links: DataFrame, path: str) -> DataFrame:
    """(a, b) for each linked value but the smallest of its component, which is b.

    Neighbours are hung from the smallest one they know, from larger values
    first and then from smaller ones, until nothing changes.
    """
    links, before, turn = stored(links, f"{path}/links-0"), None, 0
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before, turn = now, turn + 1
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        hung = links.join(least, F.col("a") == F.col("u"))
        links = least.union(hung.where("b > m").select("b", "m")).toDF("a", "b").distinct()
        links = stored(links, f"{path}/links-{turn}")
    return links


def near_duplicates(docs: DataFrame, path: str, shingle: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, unit, fingerprint, group, component_id) for every row of ``docs``.

    unit identifies the row and group names the component: the smallest
    fingerprint reachable over links of at most ``bits`` differing bits.
    component_id is the smallest doc_id of the group, null if all are null.
    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", row_id(docs).alias("unit"), fingerprints_of(shingle)(F.col("text").cast("binary")).alias("fingerprint"))
    rows = stored(rows, f"{path}/fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), f"{path}/distinct")
    member = components(near_pairs(distinct.select("fingerprint"), path, bits), path)
    groups = distinct.join(member, F.col("fingerprint") == F.col("a"), "left")
    groups = groups.select("fingerprint", "least", F.coalesce("b", "fingerprint").alias("group"))
    least = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    groups = groups.select("fingerprint", "group").join(least, "group")
    return rows.join(groups, "fingerprint").select("doc_id", "unit", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, path: str, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the smallest doc_id, null last, then the smallest row id."""
    found = near_duplicates(docs, path, shingle, bits)
    kept = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "unit")).alias("first"))
    kept = kept.select(F.col("first.unit").alias("kept_unit"))
    rows = docs.select(F.struct("*").alias("doc"), row_id(docs).alias("kept_unit"))
    return rows.join(kept, "kept_unit", "left_semi").dropDuplicates(["kept_unit"]).select("doc.*")
