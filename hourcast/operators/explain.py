"""Per-row path attributions of boosted-tree predictions, and their global summary.

A boosted regressor predicts ``sum_t w_t * tree_t(x)``.  Walking a row down
each tree, every split moves the node value from the parent's prediction to
the child's; that change, times the tree weight, is credited to the split
feature.  The root values form the bias, so for every row

    bias + sum(contributions) == prediction

exactly.  This is a path attribution (Saabas), not a Shapley value.

The fitted trees are small (at most trees x 2^(depth+1) nodes) and are the
only thing read on the driver; rows are attributed on the executors in Arrow
batches, with one vectorised pass per tree level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators.trees import FEATURES, feature_names


def tree_nodes(spark: SparkSession, model: PipelineModel, path: str) -> list[dict]:
    """The fitted trees of the pipeline's boosted stage, as node arrays (saved to ``path`` to read them)."""
    gbt = model.stages[-1]
    gbt.write().overwrite().save(path)
    rows = spark.read.parquet(f"{path}/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("values"),
        F.col("nodeData.split.numCategories").alias("categories"),
    ).collect()
    weights = list(gbt.treeWeights)
    trees = []
    for t, w in enumerate(weights):
        nodes = sorted((r for r in rows if r.treeID == t), key=lambda r: r.id)
        trees.append(dict(
            weight=float(w),
            prediction=[float(r.prediction) for r in nodes],
            left=[int(r.left) for r in nodes],
            right=[int(r.right) for r in nodes],
            feature=[int(r.feature) for r in nodes],
            values=[list(r.values or []) for r in nodes],
            categorical=[int(r.categories) > 0 for r in nodes],
        ))
    return trees


def _attribute(x: np.ndarray, trees: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    n, f = x.shape
    contrib = np.zeros((n, f))
    bias = 0.0
    for tree in trees:
        w = tree["weight"]
        pred = np.asarray(tree["prediction"])
        left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
        bias += w * pred[0]
        node = np.zeros(n, dtype=np.int64)
        active = left[node] >= 0
        while active.any():
            go_left = np.zeros(n, dtype=bool)
            for nid in np.unique(node[active]):
                rows = active & (node == nid)
                feat, vals = tree["feature"][nid], tree["values"][nid]
                if tree["categorical"][nid]:
                    go_left[rows] = np.isin(x[rows, feat], vals)
                else:
                    go_left[rows] = x[rows, feat] <= vals[0]
            nxt = np.where(go_left, left[node], right[node])
            idx = np.nonzero(active)[0]
            feats = np.asarray(tree["feature"])[node[idx]]
            np.add.at(contrib, (idx, feats), w * (pred[nxt[idx]] - pred[node[idx]]))
            node = np.where(active, nxt, node)
            active = left[node] >= 0
    return np.full(n, bias), contrib


def path_contributions(model: PipelineModel, rows: DataFrame, trees: list[dict], keep=()) -> DataFrame:
    """``keep`` columns plus ``bias``, ``contributions`` (one per feature, in model order) and ``prediction``."""
    from hourcast.session import ship_package

    ship_package(rows.sparkSession)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(rows)
    data = prepared.select(*keep, vector_to_array(F.col(FEATURES)).alias("_x"))
    names = feature_names(model)
    schema = ", ".join(
        [f"`{c}` {prepared.schema[c].dataType.simpleString()}" for c in keep]
        + ["bias double", "contributions array<double>", "prediction double"]
    )

    def run(batches):
        for pdf in batches:
            x = np.stack(pdf["_x"].to_numpy()) if len(pdf) else np.zeros((0, len(names)))
            bias, contrib = _attribute(x, trees)
            out = pdf[list(keep)].copy()
            out["bias"] = bias
            out["contributions"] = list(contrib)
            out["prediction"] = bias + contrib.sum(axis=1)
            yield out

    return data.mapInPandas(run, schema)


def mean_abs_contribution(contribs: DataFrame, names: list[str]) -> DataFrame:
    """(feature, mean_abs_contribution) over all attributed rows, in one aggregation."""
    aggs = [F.avg(F.abs(F.col("contributions")[i])).alias(f"_c{i}") for i in range(len(names))]
    wide = contribs.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_c{i}").alias("mean_abs_contribution"))
                      for i, n in enumerate(names)])
    return wide.select(F.explode(pairs).alias("p")).select("p.*")
