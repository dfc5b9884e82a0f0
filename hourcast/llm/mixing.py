"""Mixing sources to target weights by pivotal rounding of copy probabilities.

A source's target divided by its size is the number of copies each of its
documents should have.  The whole part is certain; the fraction is a
probability.  Two documents at a time trade probability, weighted by their
sizes, until one of them is in or out.  Every trade keeps the words the
pair is expected to give.  Documents are dealt into groups of bounded size; each
group leaves one open document, and these form the next level's groups until one
a source is left.  It is rounded, and smaller documents are swapped to make up for
what that adds or takes.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import row_id, stored
from hourcast.session import ship_package


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], max_copies: int) -> dict[str | None, float]:
    """Words each source should give, in total as many as all sources have.

    Sources take the weights in turn, by code point with null last.  No target
    exceeds ``max_copies`` times its source's size; what is cut off goes to the
    other sources by their weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        share = sum(weight[s] for s in free)
        targets = {s: left * weight[s] / share for s in free}
        over = {s: float(max_copies * sizes[s]) for s in free if targets[s] > max_copies * sizes[s]}
        if not over:
            return capped | targets
        capped |= over


def round_pairwise(p: np.ndarray, size: np.ndarray, u: np.ndarray) -> int:
    """Round the probabilities ``p`` in place, trading between neighbours; the index left open or -1."""
    held = -1
    for j in range(len(p)):
        if not 0.0 < p[j] < 1.0:
            continue
        if size[j] <= 0:
            p[j] = float(u[j] < p[j])
            continue
        if held < 0:
            held = j
            continue
        i = held
        up = min(size[i] * (1 - p[i]), size[j] * p[j])
        down = min(size[i] * p[i], size[j] * (1 - p[j]))
        move = up if u[j] * (up + down) < down else -down
        p[i], p[j] = p[i] + move / size[i], p[j] - move / size[j]
        for k in (i, j):
            if min(abs(p[k]), abs(1 - p[k])) < 1e-9:
                p[k] = round(p[k])
        held = next((k for k in (i, j) if 0.0 < p[k] < 1.0), -1)
    return held


def settle(p: np.ndarray, size: np.ndarray, held: int) -> None:
    """Round the last open document, and swap others in or out until the words it is off are made up for."""
    excess = size[held] * (round(p[held]) - p[held])
    p[held] = round(p[held])
    for k in np.argsort(-size, kind="stable"):
        if k != held and 0 < size[k] <= abs(excess) and p[k] == (excess > 0):
            p[k] = 1 - p[k]
            excess -= np.sign(excess) * size[k]


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    # Large documents first: small ones then settle what is left.
    group = group.sort_values(["unit_size", "draw", "unit"], ascending=[False, True, True], ignore_index=True)
    p, size = group["p"].to_numpy(copy=True), group["unit_size"].to_numpy()
    held = round_pairwise(p, size, group["draw"].to_numpy())
    if held >= 0 and group["groups"][0] == 1:
        settle(p, size, held)
        held = -1
    return group.assign(p=p, open=group.index == held)[["source_no", "unit", "unit_size", "p", "open"]]


def mix_sources(
    units: DataFrame, path: str, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 17, group_rows: int = 4096
) -> DataFrame:
    """Decide how many copies of each document the mixture takes.

    ``units`` has the columns unit (the row's id as text), source and size.
    Returns unit, source_size, target (those of its source) and copies, one row
    per distinct unit; equal rows are one unit and get equal copies.  The same
    rows and seed give the same copies on any partitioning.  Sizes of null or 0
    count as 0.  An empty table gives an empty result.
    """
    spark = units.sparkSession
    ship_package(spark)
    units = units.groupBy("source", "unit").agg(F.sum(F.coalesce("size", F.lit(0))).cast("double").alias("unit_size"))
    units = stored(units, f"{path}/units")
    per_source = units.groupBy("source").agg(F.sum("unit_size").cast("long").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in per_source}
    targets = source_targets(sizes, weights, max_copies) if sizes else {}
    rows = [
        (i, r["source"], r["size"], float(targets[r["source"]]), targets[r["source"]] / r["size"] if r["size"] else 0.0, r["n"])
        for i, r in enumerate(per_source)
    ]
    sources = spark.createDataFrame(rows, "source_no int, name string, source_size long, target double, rate double, n long")
    known = units.join(sources, F.col("source").eqNullSafe(F.col("name")))
    largest = max([r["n"] for r in per_source], default=0)
    groups = F.ceil(F.col("n") / group_rows)
    todo = known.select("source_no", "unit", "unit_size", (F.col("rate") - F.floor("rate")).alias("p"), groups.alias("groups"))
    decided = []
    for level in range(max(1, math.ceil(math.log(max(largest, 2), group_rows)))):
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed + level), "unit"), 11) / float(1 << 53)
        todo = todo.withColumn("draw", draw).withColumn("group", F.pmod(F.xxhash64(F.lit(-seed - level), "unit"), F.col("groups")))
        done = todo.groupBy("source_no", "group").applyInPandas(
            _round_group, "source_no int, unit string, unit_size double, p double, open boolean"
        )
        done = stored(done, f"{path}/level={level}")
        decided.append(done.where("not open").select("source_no", "unit", "p"))
        todo = done.where("open").join(sources.select("source_no", "n"), "source_no").select(
            "source_no", "unit", "unit_size", "p", F.ceil(F.col("n") / float(group_rows) ** (level + 2)).alias("groups")
        )
    rounded = functools.reduce(DataFrame.unionByName, decided)
    return rounded.join(sources, "source_no").select(
        F.col("name").alias("source"), "unit", "source_size", "target", (F.floor("rate") + F.round("p")).cast("int").alias("copies")
    )


def take_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``docs`` with every row repeated as often as ``copies``, made of units named by ``row_id``, says.

    Columns of any name keep their values.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_id(docs).alias("unit"), F.col("source"))
    mixed = copies.where("copies > 0").select(F.col("unit").alias("mixed_unit"), F.col("source").alias("mixed_source"), "copies")
    same = (F.col("unit") == F.col("mixed_unit")) & F.col("source").eqNullSafe(F.col("mixed_source"))
    return rows.join(mixed, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
