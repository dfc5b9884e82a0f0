"""Column expressions shared by the operators (all JVM-side built-ins)."""

from hourcast.functions.time import (
    date_literal,
    hour_floor,
    hour_sequence,
    ntz_literal,
    weekday_name,
)
from hourcast.functions.stats import lower_quantile, safe_ratio

__all__ = [
    "date_literal",
    "hour_floor",
    "hour_sequence",
    "ntz_literal",
    "weekday_name",
    "lower_quantile",
    "safe_ratio",
]
