"""Aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_quantile(col: str, p: float) -> Column:
    """Exact discrete quantile: the value at 1-based position ceil(p * n).

    ``percentile_disc`` picks the smallest value whose cumulative share reaches
    ``p``, which is that position; NULLs are skipped.  Spark computes it with
    a partial aggregate per group, so no group is gathered into one row.
    """
    return F.expr(f"percentile_disc({float(p)}) WITHIN GROUP (ORDER BY `{col}`)")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or zero (ANSI mode raises on zero)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
