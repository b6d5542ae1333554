"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix A.  One pass over the rows sums its Gram matrix, whose
Cholesky factor turns A into nearly orthogonal columns by a triangular solve; further passes do the
same to what the passes before them left, so rounding errors do not pile up as they would in the
covariance matrix itself.  The product R of all factors is as small as one vector's dimensions squared,
and its singular vectors are the principal components of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first pass makes the columns well conditioned, the second orthogonal, the third so to double precision.
PASSES = 3
# Directions with less than this share of the largest standard deviation count as constant.
LEAST_SPREAD = 1e-10
COMPONENTS = 32


@dataclass
class Whitening:
    """Fitted on ``n`` vectors with means ``base`` + ``rest`` / ``n``.

    Column k of ``directions`` projects a centred vector on component k + 1, in standard deviations;
    ``explained`` is each component's share of the total variance."""

    n: int
    base: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _usable(vectors: DataFrame, size: int | None = None) -> DataFrame:
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")) \
        .where("size(vector) > 0 and not exists(vector, c -> c is null)")
    return whole if size is None else whole.where(F.size("vector") == size)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.concatenate([*vectors, np.empty(0, np.int64)]).astype(np.int64).reshape(-1, size)


def _sums(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> dict[int, object]:
    """``parts`` of the matrix of each batch, summed over all rows; by position."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            total = total + parts(_matrix(batch["vector"], size)).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"at": np.arange(len(total)), "part": total})

    summed = vectors.select("vector").mapInPandas(add, f"at int, part {kind}").groupBy("at")
    total = F.sum(F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part"))
    return {r[0]: r[1] for r in summed.agg(total).collect()}


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on every row of ``vectors`` (vec_id long, vector array<long>).

    Whole numbers keep means and deviations exact for any number of rows, so embeddings are to be
    scaled and rounded first.  Vectors that are null, empty or hold nulls are left out, and so are
    those whose length is not the most frequent one (of equally frequent ones, the longest).
    Repeated rows count as often as they occur.  Constant directions are no components, so fewer
    than ``components`` may come back, and none for an empty table or equal vectors.

    The rows are read once for every pass, so ``vectors`` should be a written table.
    """
    common = _usable(vectors).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not common:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    size, n = common
    whole = _usable(vectors, size)
    sums = _sums(whole, lambda x: x.sum(0), size, "long")
    base = np.array([int(sums[i]) // n for i in range(size)])
    rest = np.array([int(sums[i]) % n for i in range(size)])

    def gram(done: np.ndarray) -> np.ndarray:
        """The Gram matrix of the centred rows after a triangular solve with the factors so far."""
        def parts(x: np.ndarray) -> np.ndarray:
            q = np.linalg.solve(done.T, ((x - base) - rest / n).T)
            return q @ q.T
        found = _sums(whole, parts, size, "double")
        return np.array([found[i] for i in range(size * size)]).reshape(size, size)

    upper = np.eye(size)
    for k in range(PASSES):
        g = gram(upper)
        # The shift covers the rounding errors of the sums, so that the factor exists for any rows.
        shift = (11 * (n * size + size * (size + 1)) if k == 0 else 10 * size) * np.finfo(float).eps * max(np.diag(g).max(), 1e-300)
        upper = np.linalg.cholesky((g + g.T) / 2 + shift * np.eye(size)).T @ upper
    _, spread, turned = np.linalg.svd(upper)
    kept = np.flatnonzero((spread > LEAST_SPREAD * spread[0]) & (spread > 1e-6))[:components]
    return Whitening(n, base, rest, turned[kept].T / spread[kept] * np.sqrt(n), spread[kept] ** 2 / (spread ** 2).sum())


def _whitened(model: Whitening, x: np.ndarray) -> np.ndarray:
    return ((x - model.base) - model.rest / model.n) @ model.directions


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of whitened ``vectors`` is from the identity: the largest absolute entry of the difference."""
    size = len(model.explained)
    if not size:
        return 0.0

    def parts(x: np.ndarray) -> np.ndarray:
        w = _whitened(model, x)
        return np.vstack([w.T @ w, w.sum(0)])

    found = _sums(_usable(vectors, len(model.base)), parts, len(model.base), "double")
    total = np.array([found[i] for i in range(size * (size + 1))]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, component int, deviation, whitened, explained) for every vector and component.

    ``vectors`` are those of :func:`fit_whitening` or others; the same ones are left out.

    Components are numbered from 1 by falling variance.  ``deviation`` is the sum over all
    dimensions of (n * x - sum)^2, exact; null where that doesn't fit a long.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = len(model.explained)
        for batch in batches:
            x = _matrix(batch["vector"], len(model.base))
            apart = (x - model.base) * model.n - model.rest
            fits = (((x - model.base) * float(model.n) - model.rest) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = pd.Series((apart * apart).sum(1), dtype="Int64").where(pd.Series(fits))
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].astype("Int64").repeat(count).array, "component": np.tile(np.arange(1, count + 1), len(x)),
                "deviation": deviation.repeat(count).array, "whitened": _whitened(model, x).ravel(),
                "explained": np.tile(model.explained, len(x))})

    return _usable(vectors, len(model.base)).mapInPandas(rows, "vec_id long, component int, deviation long, whitened double, explained double")
