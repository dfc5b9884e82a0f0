"""hourcast: hourly demand forecasting for many series at once, on Spark.

The library turns a raw event log (taxi trips) into gap-free hourly series per
zone, adds leakage-safe lag, rolling, calendar and holiday features, fits
seasonal-naive, per-series ARIMA and gradient-boosted tree models, and reports
their accuracy and seasonal demand profiles.  Every step is a DataFrame or
MLlib operation so that the work is partitioned and shuffled by Spark.
"""

from hourcast.config import ForecastConfig

#: Stored results of another version are rebuilt, not read.
__version__ = "0.2"

__all__ = ["ForecastConfig"]
