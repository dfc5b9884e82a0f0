"""Run configuration: the time range, cutoffs and other knobs of a forecast run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

# Column names shared by every stage of the panel.
KEY = "pickup_location_id"
TS = "spine_hour"
Y = "pickup_count"
PREDICTION = "predicted_pickup_count"

# The ten numeric model features, in the order the models see them.
FEATURE_COLUMNS = (
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "roll_mean_24h",
    "roll_mean_7d",
    "hour_of_day",
    "day_of_week",
    "month_of_year",
    "is_holiday",
    "is_holiday_adjacent",
)

FEATURE_TABLE_COLUMNS = (KEY, TS, Y) + FEATURE_COLUMNS


def parse_ts(value: str | datetime) -> datetime:
    """Parse a wall-clock timestamp given as text or datetime (no time zone)."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(str(value).strip())


def format_ts(value: datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of one forecast run.

    ``range_start``/``range_end`` give the half-open history ``[start, end)``
    on whole hours; ``cutoff`` splits training from holdout hours.
    """

    range_start: str = "2023-09-01 00:00:00"
    range_end: str = "2024-04-01 00:00:00"
    cutoff: str = "2024-03-01 00:00:00"
    region: str = "US"
    lags: tuple[int, ...] = (1, 24, 168)
    rolling_windows: tuple[tuple[int, str], ...] = ((24, "roll_mean_24h"), (168, "roll_mean_7d"))
    season_hours: int = 168
    validation_fraction: float = 0.1
    volume_window: tuple[str, str] = ("2023-09-01 00:00:00", "2023-10-01 00:00:00")
    volume_floor: int = 7400
    weather_station: str = "990417-00121"
    specialist_zone: str = "142"
    forecast_horizon: int = 168
    arima_max_order: tuple[int, int] = (3, 2)
    staging_folder: str = "store://demand-staging/trips/"
    expected_months: tuple[str, str] = ("2023-09", "2024-03")
    min_file_bytes: int = 1_000_000
    gbt_params: dict = field(default_factory=dict)

    def __post_init__(self):
        start, end = self.start, self.end
        if start >= end:
            raise ValueError(f"empty range [{self.range_start}, {self.range_end})")
        for t in (start, end, self.cutoff_ts):
            if (t.minute, t.second, t.microsecond) != (0, 0, 0):
                raise ValueError(f"{t} is not on the hour")

    @property
    def start(self) -> datetime:
        return parse_ts(self.range_start)

    @property
    def end(self) -> datetime:
        return parse_ts(self.range_end)

    @property
    def cutoff_ts(self) -> datetime:
        return parse_ts(self.cutoff)

    @property
    def last_hour(self) -> datetime:
        return self.end - timedelta(hours=1)

    @property
    def n_hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600)

    @property
    def n_days(self) -> int:
        return (self.last_hour.date() - self.start.date()).days + 1

    def with_(self, **changes) -> "ForecastConfig":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return ForecastConfig(**values)
