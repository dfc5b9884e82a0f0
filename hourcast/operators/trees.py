"""Gradient-boosted tree forecasters (MLlib) over the feature rows.

One joint model covers all zones, with the zone id as a categorical feature
(``StringIndexer`` with an extra bucket for zones unseen in training); a
specialist model covers one zone.  Executors build the split histograms and
the driver only picks splits, so training rows never leave the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.config import FEATURE_COLUMNS, KEY, PREDICTION, Y

ZONE_INDEX = "zone_index"
FEATURES = "features"
LABEL = "label"

# Tree settings; every one can be overridden through ``params``.
DEFAULT_GBT = dict(
    maxDepth=6,
    maxIter=20,
    stepSize=0.3,
    subsamplingRate=1.0,
    seed=20240301,
    lossType="squared",
    validationTol=0.001,
    minInstancesPerNode=5,
)


def _gbt(params: dict, max_bins: int, validation_col: str | None) -> GBTRegressor:
    settings = {**DEFAULT_GBT, **(params or {})}
    gbt = GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, predictionCol=PREDICTION, maxBins=max_bins, **settings)
    if validation_col:
        gbt.setValidationIndicatorCol(validation_col)
    return gbt


def _with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn(LABEL, F.col(Y).cast("double"))


def fit_joint_gbt(
    train: DataFrame,
    params: dict | None = None,
    validation_col: str | None = "is_validation",
    feature_cols=FEATURE_COLUMNS,
    category: str = KEY,
) -> PipelineModel:
    """One regressor over all zones: the given features plus the zone, or another column, as a category.

    ``maxBins`` must exceed the number of categories, so the indexer is fitted
    first and the bins are set from its label count.  Every node's split
    statistics grow with the bins; for very many zones, give their group
    (:func:`hourcast.operators.groups.with_group`) as the category.
    """
    indexer = StringIndexer(
        inputCol=category, outputCol=ZONE_INDEX, handleInvalid="keep", stringOrderType="alphabetAsc"
    ).fit(train)
    max_bins = max(32, len(indexer.labels) + 1)
    assembler = VectorAssembler(inputCols=[*feature_cols, ZONE_INDEX], outputCol=FEATURES)
    pipe = Pipeline(stages=[indexer, assembler, _gbt(params, max_bins, validation_col)])
    return pipe.fit(_with_label(train))


def fit_series_gbt(train: DataFrame, key_value: str, feature_cols=FEATURE_COLUMNS, params: dict | None = None) -> PipelineModel:
    """A specialist for one zone on an explicit feature list; neither zone nor time is a feature."""
    rows = train.where(F.col(KEY) == F.lit(key_value))
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)
    pipe = Pipeline(stages=[assembler, _gbt(params, 32, None)])
    return pipe.fit(_with_label(rows))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every input column plus ``predicted_pickup_count``; helper columns dropped."""
    scored = model.transform(rows)
    return scored.select(*[F.col(c) for c in rows.columns], F.col(PREDICTION).cast("double").alias(PREDICTION))


def errors_by_tree_count(model: PipelineModel, rows: DataFrame) -> list[float]:
    """Mean absolute error on ``rows`` of the model's first tree, its first two, and so on; NaN without rows.

    Boosting only ever adds trees, so the first n are the model that a fit with
    n trees gives.
    """
    gbt = model.stages[-1]
    inputs = PipelineModel(model.stages[:-1]).transform(_with_label(rows))
    return [float(e) for e in gbt.evaluateEachIteration(inputs, "absolute")]


def feature_names(model: PipelineModel) -> list[str]:
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    return list(assembler.getInputCols())


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Split-gain importance per feature (normalised to sum 1), from the fitted trees."""
    gbt = model.stages[-1]
    vec = gbt.featureImportances.toArray()
    return list(zip(feature_names(model), [float(v) for v in vec]))


def tree_count(model: PipelineModel) -> int:
    return int(model.stages[-1].getNumTrees)


def save_model(model: PipelineModel, path: str) -> None:
    """Store a model under a path, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
