"""Embedding whitening by spectral divide and conquer.

The covariance of the distinct vectors is summed over the cluster.  Its components
come from polar decompositions: the polar factor of the covariance less a shift
tells the components above the shift from those below, which splits the space in
two; each half is split again until single components are left (QDWH iteration,
Nakatsukasa and Higham 2013).  The matrix of the components is then sent to every
task, which whitens its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import stored
from hourcast.session import ship_package

#: Rows summed at once, and partial sums added up by one task.
ROWS, FAN_IN = 4096, 64


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: eigenvalues become 1 or -1 by their sign."""
    x, low = a / np.linalg.norm(a), np.finfo(float).eps
    identity = np.eye(len(a))
    for _ in range(20):
        # Weights of the iteration that brings singular values in [low, 1] to 1 fastest.
        d = math.cbrt(4 * (1 - low**2) / low**4)
        wa = math.sqrt(1 + d) + 0.5 * math.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * math.sqrt(1 + d)))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack([math.sqrt(wc) * x, identity]))[0]
        new = wb / wc * x + (wa - wb / wc) / math.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        if moved < 1e-13 * math.sqrt(len(a)):
            break
    return x


def split_space(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below ``shift``; None if it does not separate them."""
    n = len(a)
    above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    k = round(np.trace(above))
    if not 0 < k < n or np.linalg.norm(above @ above - above) > 1e-8:
        return None
    draws = np.random.default_rng(5)

    def basis(projector: np.ndarray, size: int) -> np.ndarray:
        q = draws.standard_normal((n, size))
        for _ in range(3):
            q = np.linalg.qr(projector @ q)[0]
        return q

    return basis(above, k), basis(np.eye(n) - above, n - k)


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and the unit eigenvectors as columns.

    Components whose eigenvalues can't be told apart in double precision come in any basis of theirs.
    """
    values, vectors = np.zeros(0), np.zeros((len(a), 0))
    least = len(a) * np.finfo(float).eps * np.linalg.norm(a)
    todo = [np.eye(len(a))]
    while todo:
        v = todo.pop()
        part = v.T @ a @ v
        part = (part + part.T) / 2
        diagonal = np.diag(part)
        halves = None
        if np.linalg.norm(part - np.diag(diagonal)) > least:
            spread = max(np.ptp(diagonal), np.linalg.norm(part - np.diag(diagonal)))
            # The mean always lies between two eigenvalues; a shift that hits one is moved a little.
            shifts = [np.median(diagonal), *[diagonal.mean() + step * spread for step in (0, 1e-3, -1e-3, 1e-2, -1e-2)]]
            halves = next((h for h in (split_space(part, s) for s in shifts) if h is not None), None)
        if halves is None:
            values, vectors = np.append(values, diagonal), np.hstack([vectors, v])
        else:
            todo += [v @ half for half in halves]
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order] / np.linalg.norm(vectors[:, order], axis=0)


class Whitening(NamedTuple):
    """What whitens vectors like those it was fitted on."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, without the rounding errors of large entries."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return (x - whole).astype(float) - rest.astype(float) / self.n

    def transform(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances of n * x from the sums; None beyond 64 bits."""
        off = x - self.sums // self.n
        rest = self.sums % self.n
        if x.size and (int(np.abs(off).max()) + 1) ** 2 * self.n**2 * x.shape[1] >= 1 << 63:
            off, rest = off.astype(object), rest.astype(object)
        return [int(d) if d < 1 << 63 else None for d in ((self.n * off - rest) ** 2).sum(axis=1)]


def matrix(batch: pd.Series) -> np.ndarray:
    return np.stack(batch.to_numpy()).astype(np.int64)


def summed(vectors: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``rows_of(x)``, a small matrix with ``width`` rows, over all batches of vectors.

    Every task adds up its own, and tasks of FAN_IN partial sums each add up the rest.
    """

    def partial(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = rows_of(matrix(batch["x"][start : start + ROWS]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": range(width), "total": list(total)})

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"][:1], "total": [np.sum(np.stack(group["total"].to_numpy()), axis=0)]})

    kind = f"i int, total array<{'long' if width == 1 else 'double'}>"
    parts = vectors.select("x").mapInPandas(partial, kind).withColumn("task", F.spark_partition_id() % FAN_IN)
    parts = parts.groupBy("i", "task").applyInPandas(combine, kind).groupBy("i").applyInPandas(combine, kind)
    return np.stack([r["total"] for r in sorted(parts.collect(), key=lambda r: r["i"])])


def fit_whitening(vectors: DataFrame, path: str, most: int = 16) -> Whitening | None:
    """Fit the first ``most`` components of column x (arrays of whole numbers of one length), each distinct x once.

    Components without variance are left out, so there may be fewer.  None if
    there are no vectors.
    """
    ship_package(vectors.sparkSession)
    distinct = stored(vectors.select("x").distinct(), f"{path}/distinct")
    n, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n:
        return None
    sums = summed(distinct, lambda x: x.sum(axis=0, keepdims=True), 1)[0].astype(np.int64)
    fit = Whitening(n, sums, np.ones(width), np.eye(width), 0.0, 0.0)

    def covariance(model: Whitening) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            z = model.transform(x)
            return z.T @ z

        return summed(distinct, products, len(model.values)) / n

    cov = covariance(fit)
    values, directions = spectrum(cov)
    used = np.flatnonzero(values > width * np.finfo(float).eps * max(values[0], 0))[:most]
    fit = fit._replace(values=values[used], vectors=directions[:, used], trace=float(np.trace(cov)))
    return fit._replace(identity_error=float(np.abs(covariance(fit) - np.eye(len(used))).max())) if len(used) else fit


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for each row of ``vectors`` (vec_id, x); whitened has one entry a component."""

    def apply(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["x"]) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64"),
                "deviation": pd.array(model.deviations(x), "Int64"),
                "whitened": list(model.transform(x)),
            })

    ship_package(vectors.sparkSession)
    return vectors.select("vec_id", "x").mapInPandas(apply, "vec_id long, deviation long, whitened array<double>")


def on_grid(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x): embeddings as whole numbers floor(scale * entry) + offset.

    Rows are dropped if the embedding is null, empty, or has a null, NaN or
    infinite entry, or if its length is not the most common one (the greater of
    equally common ones).  Entries beyond 1e12 count as 1e12.
    """
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(~broken)
    common = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    entry = lambda c: F.greatest(F.least(c.cast("double"), F.lit(1e12)), F.lit(-1e12))
    x = F.transform("embedding", lambda c: F.floor(scale * entry(c)) + offset)
    return whole.where(F.size("embedding") == (common["n"] if common else 0)).select("vec_id", x.alias("x"))
