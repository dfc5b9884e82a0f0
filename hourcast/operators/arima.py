"""Seasonal ARIMA per series, fitted and forecast inside Spark tasks.

Spark groups the panel by zone and hands each zone's series to one Python
worker as an Arrow batch (``applyInPandas``); a series has one row per hour
of the configured range, so a group is bounded by the range and not by the
event volume.  Within a series the model is:

1. Seasonality: the mean by hour of week (period 168, which also carries the
   daily cycle) when at least two weeks exist, else by hour of day when two
   days exist; it is subtracted from the series.
2. Differencing: d = 1 when a KPSS level-stationarity test rejects at 5%
   (Kwiatkowski et al., 1992), else d = 0.
3. Orders: (p, q) up to ``max_order`` chosen by AICc, each candidate estimated
   by Hannan-Rissanen regression (1982) on one common sample; candidates
   with a non-stationary AR or non-invertible MA part are rejected.
4. Forecast: the ARMA recursion with future shocks set to zero, integrated
   when d = 1, plus the seasonal profile.

Series that are too short or constant get a fallback model with a status
instead of failing the job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from hourcast.config import KEY, TS, Y

MODEL_SCHEMA = (
    f"{KEY} string, status string, p int, d int, q int, seasonal_periods array<int>, "
    "intercept double, ar array<double>, ma array<double>, sigma2 double, aicc double, n_obs int, "
    f"train_end timestamp_ntz, last_values array<double>, last_residuals array<double>, "
    "profile array<double>, next_phase int"
)
FORECAST_SCHEMA = f"{KEY} string, {TS} timestamp_ntz, horizon_step int, arima_forecast double"

# KPSS level-stationarity test, 5% critical value (Kwiatkowski et al., 1992, table 1).
KPSS_CRITICAL_5PCT = 0.463
# Largest (p, q) tried when none is given.
MAX_ORDER = (3, 2)


def kpss_level(x: np.ndarray) -> float:
    """KPSS statistic for level stationarity with a Bartlett long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(3 * np.sqrt(n) / 13)
    lrv = e @ e / n
    for k in range(1, lags + 1):
        lrv += 2 * (1 - k / (lags + 1)) * (e[k:] @ e[:-k]) / n
    if lrv <= 1e-12:
        return 0.0
    return float((s @ s) / (n * n * lrv))


def _lags(x: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
    return [x[rows - j] for j in range(1, k + 1)]


def _stable(coefs: np.ndarray, sign: float) -> bool:
    if len(coefs) == 0:
        return True
    roots = np.roots(np.r_[1.0, sign * np.asarray(coefs)])
    return bool(np.all(np.abs(roots) < 0.999))


def _long_order(n: int, max_p: int, max_q: int) -> int:
    """Order of the long autoregression that estimates the innovations of n values."""
    return int(min(max(10, np.ceil(10 * np.log10(n)), max_p + max_q), n // 4))


def _enough_rows(n: int, max_p: int, max_q: int) -> bool:
    """Whether both regressions over n values have more rows than coefficients."""
    if n < 2:
        return False
    m = _long_order(n, max_p, max_q)
    return n - m > m + 1 and n - max(m + max_q, max_p) > max_p + max_q + 1


def _fit_arma(w: np.ndarray, intercept: bool, orders: list[tuple[int, int]]):
    """Best (p, q) by AICc on a common sample; returns a dict of the chosen model.

    ``orders`` are the candidates (a single fixed (p, q) pair, for example).
    """
    max_p = max(p for p, _ in orders)
    max_q = max(q for _, q in orders)
    n = len(w)
    m = _long_order(n, max_p, max_q)
    # Stage 1: a long autoregression gives estimates of the innovations.
    rows1 = np.arange(m, n)
    x1 = np.column_stack([np.ones(len(rows1))] + _lags(w, rows1, m))
    coef1, *_ = np.linalg.lstsq(x1, w[rows1], rcond=None)
    innov = np.zeros(n)
    innov[rows1] = w[rows1] - x1 @ coef1
    start = max(m + max_q, max_p)
    rows = np.arange(start, n)
    target = w[rows]
    best = None
    for p, q in orders:
        cols = ([np.ones(len(rows))] if intercept else []) + _lags(w, rows, p) + _lags(innov, rows, q)
        if cols:
            x = np.column_stack(cols)
            coef, *_ = np.linalg.lstsq(x, target, rcond=None)
            resid = target - x @ coef
        else:
            coef, resid = np.zeros(0), target.copy()
        i0 = 1 if intercept else 0
        c = float(coef[0]) if intercept else 0.0
        phi, theta = coef[i0:i0 + p], coef[i0 + p:i0 + p + q]
        if not (_stable(phi, -1.0) and _stable(theta, 1.0)):
            continue
        n_eff = len(resid)
        sigma2 = float(resid @ resid / n_eff)
        k = p + q + i0 + 1
        if sigma2 <= 0 or n_eff - k - 1 <= 0:
            continue
        loglik = -0.5 * n_eff * (np.log(2 * np.pi * sigma2) + 1)
        aicc = -2 * loglik + 2 * k + 2 * k * (k + 1) / (n_eff - k - 1)
        if best is None or aicc < best["aicc"]:
            best = dict(p=p, q=q, intercept=c, ar=[float(v) for v in phi], ma=[float(v) for v in theta],
                        sigma2=sigma2, aicc=float(aicc), resid=resid)
    return best


def fit_series(y: np.ndarray, order: tuple[int, int, int] | None = None, seasons=(24, 168), max_order=MAX_ORDER) -> dict:
    """Fit one series (values in time order); see the module notes.

    ``order`` fixes (p, d, q) instead of choosing it up to ``max_order`` (p, q);
    a series is too short if it has fewer values than a fit of the largest
    candidate needs; ``seasons`` are the
    candidate seasonal periods in hours, the longest one with two full cycles
    in the series is removed as a profile.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    base = dict(status="ok", p=0, d=0, q=0, seasonal_periods=[], intercept=float(y.mean()) if n else 0.0,
                ar=[], ma=[], sigma2=None, aicc=None, n_obs=n, last_values=[float(y[-1])] if n else [0.0],
                last_residuals=[], profile=[], next_phase=0)
    largest = max_order if order is None else (int(order[0]), int(order[2]))
    if not _enough_rows(n - 1, *largest):  # one value may go to differencing
        return {**base, "status": "too_short", "last_values": [base["intercept"]]}
    if np.ptp(y) == 0:
        return {**base, "status": "constant", "sigma2": 0.0}
    periods = sorted(p for p in seasons if n >= 2 * p)
    if periods:
        period = periods[-1]
        phase = np.arange(n) % period
        sums = np.bincount(phase, weights=y, minlength=period)
        profile = sums / np.maximum(np.bincount(phase, minlength=period), 1)
        z = y - profile[phase]
    else:
        period, profile, z = 1, np.zeros(1), y.copy()
    if order is None:
        d = 1 if kpss_level(z) > KPSS_CRITICAL_5PCT else 0
        candidates = [(p, q) for p in range(max_order[0] + 1) for q in range(max_order[1] + 1)]
    else:
        if int(order[1]) not in (0, 1):
            raise ValueError("differencing order d must be 0 or 1")
        d, candidates = int(order[1]), [(int(order[0]), int(order[2]))]
    w = np.diff(z, n=d) if d else z
    best = _fit_arma(w, intercept=(d == 0), orders=candidates)
    if best is None:
        resid = w - (w.mean() if d == 0 else 0.0)
        best = dict(p=0, q=0, intercept=float(w.mean()) if d == 0 else 0.0, ar=[], ma=[],
                    sigma2=float(resid @ resid / len(resid)), aicc=None, resid=resid)
    p, q = best["p"], best["q"]
    return dict(
        status="ok", p=p, d=d, q=q, seasonal_periods=periods, intercept=best["intercept"],
        ar=best["ar"], ma=best["ma"], sigma2=best["sigma2"], aicc=best["aicc"], n_obs=n,
        last_values=[float(v) for v in z[len(z) - (p + d):]] if p + d else [float(z[-1])],
        last_residuals=[float(v) for v in best["resid"][len(best["resid"]) - q:]] if q else [],
        profile=[float(v) for v in profile] if periods else [], next_phase=int(n % period),
    )


def _seq(value) -> list:
    """A stored array as a list (Arrow hands arrays over as NumPy arrays or None)."""
    return [] if value is None else [float(v) for v in value]


def forecast_series(model: dict, horizon: int) -> np.ndarray:
    """The next ``horizon`` values of a fitted series."""
    profile = np.asarray(_seq(model["profile"]), dtype=float)
    period = len(profile)
    season = (
        profile[(int(model["next_phase"]) + np.arange(horizon)) % period] if period else np.zeros(horizon)
    )
    if model["status"] != "ok":
        return np.full(horizon, _seq(model["last_values"])[-1]) + season
    p, d, q = int(model["p"]), int(model["d"]), int(model["q"])
    ar, ma = _seq(model["ar"]), _seq(model["ma"])
    z_hist = _seq(model["last_values"])
    w_hist = list(np.diff(z_hist)) if d else list(z_hist)
    e_hist = _seq(model["last_residuals"])
    level = z_hist[-1] if z_hist else 0.0
    c = float(model["intercept"] or 0.0)
    out = np.empty(horizon)
    for h in range(horizon):
        wf = c
        for i in range(p):
            wf += ar[i] * w_hist[-1 - i]
        for j in range(q):
            wf += ma[j] * (e_hist[-1 - j] if j < len(e_hist) else 0.0)
        w_hist.append(wf)
        e_hist.append(0.0)
        level = level + wf if d else wf
        out[h] = level
    return out + season


def fit_group(pdf: pd.DataFrame, order=None, seasons=(24, 168), max_order=MAX_ORDER) -> pd.DataFrame:
    """``applyInPandas`` body: one zone's (key, ts, y) rows to one model row."""
    pdf = pdf.sort_values(TS)
    model = fit_series(pdf[Y].to_numpy(dtype=float), order, seasons, max_order)
    model[KEY] = pdf[KEY].iloc[0]
    model["train_end"] = pdf[TS].iloc[-1]
    cols = [f.split(" ")[0] for f in MODEL_SCHEMA.split(", ")]
    return pd.DataFrame([{c: model.get(c) for c in cols}])[cols]


def forecast_batches(horizon: int):
    """``mapInPandas`` body: model rows to ``horizon`` forecast rows each."""

    def run(batches):
        for pdf in batches:
            frames = []
            for rec in pdf.to_dict("records"):
                values = forecast_series(rec, horizon)
                end = pd.Timestamp(rec["train_end"])
                frames.append(pd.DataFrame({
                    KEY: rec[KEY],
                    TS: [end + pd.Timedelta(hours=h) for h in range(1, horizon + 1)],
                    "horizon_step": np.arange(1, horizon + 1, dtype="int32"),
                    "arima_forecast": values,
                }))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    return run


def fit_arima(panel, order: tuple[int, int, int] | None = None, seasons=(24, 168), key: str = KEY, max_order=MAX_ORDER):
    """One model row per series of a (key, ts, y) panel; ``order`` None chooses it per series, up to ``max_order``."""
    from hourcast.session import ship_package

    ship_package(panel.sparkSession)
    seasons = tuple(seasons)

    def body(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_group(pdf, order, seasons, max_order)

    return panel.select(key, TS, Y).groupBy(key).applyInPandas(body, MODEL_SCHEMA)


def forecast_arima(models, horizon: int = 168):
    """``horizon`` hourly forecasts after each series' last training hour."""
    from hourcast.session import ship_package

    ship_package(models.sparkSession)
    return models.mapInPandas(forecast_batches(horizon), FORECAST_SCHEMA)
