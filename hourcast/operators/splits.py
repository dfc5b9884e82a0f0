"""Time-based splits of the feature rows: never random, never splitting an hour."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.config import TS
from hourcast.functions import ntz_literal


def holdout_split(features: DataFrame, cutoff, warm_col: str = "lag_168h") -> DataFrame:
    """Drop warm-up rows (``warm_col`` NULL); add ``split`` = 'train' before the cutoff, else 'holdout'."""
    return features.where(F.col(warm_col).isNotNull()).withColumn(
        "split", F.when(F.col(TS) < ntz_literal(cutoff), F.lit("train")).otherwise(F.lit("holdout"))
    )


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "holdout").drop("split")


def warm_train(features: DataFrame, cutoff, warm_col: str = "lag_168h") -> DataFrame:
    """The 'train' rows of :func:`holdout_split`, selected with predicates the Parquet scan can push down."""
    return features.where(F.col(warm_col).isNotNull() & (F.col(TS) < ntz_literal(cutoff)))


def warm_holdout(features: DataFrame, cutoff, warm_col: str = "lag_168h") -> DataFrame:
    """The 'holdout' rows of :func:`holdout_split`, selected with predicates the Parquet scan can push down."""
    return features.where(F.col(warm_col).isNotNull() & (F.col(TS) >= ntz_literal(cutoff)))


def validation_cutoff(train: DataFrame, fraction: float = 0.1):
    """The first hour at which the running share of training rows reaches 1 - fraction.

    Rows are first counted per hour, so the window below runs over one row per
    distinct hour (bounded by the configured range), not over the training rows.
    The comparison is done in integers to stay exact.
    """
    if not 0 < fraction < 1:
        raise ValueError("fraction must be in (0, 1)")
    keep = 1 - Fraction(str(fraction))
    per_hour = train.groupBy(TS).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.orderBy(TS).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("n").over(Window.partitionBy())
    shares = per_hour.select(TS, running.alias("upto"), total.alias("total"))
    reached = F.col("upto") * F.lit(keep.denominator) >= F.col("total") * F.lit(keep.numerator)
    row = shares.agg(F.min(F.when(reached, F.col(TS))).alias("cutoff")).first()
    return None if row is None else row["cutoff"]


def sequential_validation_split(train: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Add ``is_validation``: true for training hours after the validation cutoff."""
    cutoff = validation_cutoff(train, fraction)
    if cutoff is None:
        return train.withColumn("is_validation", F.lit(False))
    return train.withColumn("is_validation", F.col(TS) > ntz_literal(cutoff))
