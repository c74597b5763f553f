"""Whitened embeddings from a covariance found by polarisation.

Embeddings become whole numbers, so all sums are exact and don't depend on how rows are spread. The
only products are squares: for every dimension and every sum of two dimensions, the squared centred
values are added up. A covariance is half of what the variance of the sum exceeds the two variances by.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.llm.common import arrow_batch, stored
from tremolo.session import ship_package

SCALE = 256
COMPONENTS = 4
#: Entries must be smaller than this for their scaled values to be longs.
LARGEST = float(1 << 54)
#: Rows whose squares are added at once, and entries for which 64 bits hold such a sum.
ROWS, SMALL = 4096, 1 << 22
#: Sums travel as four whole numbers of this many bits.
LIMB = 60


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know: rows fitted, their sums, unit eigenvectors by falling eigenvalue."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    total: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of the rows of ``x``; NaN for components without variance."""
        mean = [divmod(s, self.n) for s in self.sums]
        centred = (x - np.array([q for q, _ in mean])).astype(float) - np.array([r / self.n for _, r in mean])
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.values > 0, 1 / np.sqrt(self.values), np.nan)
        return centred @ self.vectors * scale


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and x, the scaled and rounded-down entries; rows with missing or infinite entries go."""
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.forall("embedding", lambda c: F.abs(c) < LARGEST)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c * scale).cast("long")).alias("x")
    )


def _matrix(column, width: int) -> np.ndarray:
    """Rows of equal width from a list column; short vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def exact_sums(rows: DataFrame, width: int, centre: list[int], pairs: bool) -> dict[tuple[int, int], int]:
    """Exact totals over ``rows`` (x: array<long>) of x - centre, or of squares, by pair of dimensions.

    Without ``pairs``, the key (i, -1) has the sum of dimension i. With them, (i, i) has the sum of
    its squares, and (i, j) that of the squares of dimension i plus dimension j. Each task sends one
    row for each key; what reaches the driver depends on the width of the vectors alone.
    """
    ship_package(rows.sparkSession)
    keys = [(i, i) for i in range(width)] + list(combinations(range(width), 2)) if pairs else [(i, -1) for i in range(width)]
    names = [f"p{k}" for k in range(4)]

    def added(x: np.ndarray) -> list[np.ndarray]:
        if not pairs:
            return [x.sum(0)]
        return [(x * x).sum(0)] + [((x[:, i : i + 1] + x[:, i + 1 :]) ** 2).sum(0) for i in range(width - 1)]

    def run(batches):
        total = np.zeros(len(keys), object)
        for batch in batches:
            matrix = _matrix(batch.column(0), width)
            # Whole numbers of any size where 64 bits could overflow.
            largest = max(np.abs(matrix).max(initial=0), *map(abs, centre))
            kind = np.int64 if largest < SMALL else object
            for start in range(0, len(matrix), ROWS):
                x = matrix[start : start + ROWS].astype(kind) - np.array(centre, kind)
                total += np.concatenate(added(x)).astype(object)
        parts = [[int(t) >> LIMB * k & (1 << LIMB) - 1 for t in total] for k in range(3)] + [[int(t) >> 3 * LIMB for t in total]]
        yield arrow_batch(["i", "j", *names], ["int", "int"] + ["long"] * 4, [*zip(*keys), *parts])

    if not keys:
        return {}
    found = rows.mapInArrow(run, "i int, j int, " + ", ".join(f"{n} long" for n in names)).groupBy("i", "j").agg(
        *(F.sum(F.col(n).cast("decimal(38,0)")).alias(n) for n in names)
    )
    return {(r["i"], r["j"]): sum(int(r[n]) << LIMB * k for k, n in enumerate(names)) for r in found.collect()}


def fit_whitening(vectors: DataFrame, width: int) -> Whitening:
    """Mean and principal components of the rows of ``vectors`` (x: array<long>), each counted as it stands."""
    n = vectors.count()
    sums = exact_sums(vectors, width, [0] * width, pairs=False)
    sums = [sums[i, -1] for i in range(width)]
    centre = [round(s / n) for s in sums]
    squares = exact_sums(vectors, width, centre, pairs=True)
    rest = [s - n * c for s, c in zip(sums, centre)]
    variance = [n * squares[i, i] - rest[i] ** 2 for i in range(width)]
    covariance = np.diag([v / n**2 for v in variance])
    for i, j in combinations(range(width), 2):
        both = n * squares[i, j] - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - variance[i] - variance[j]) / (2 * n**2)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    # Directions without variance come out of eigh as tiny numbers of either sign.
    values = np.where(values > width * np.finfo(float).eps * max(values[0], 0), values, 0)
    # Either sign is an eigenvector; the largest entry is made positive, so that runs agree.
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(width)] < 0, -1, 1)
    return Whitening(n, sums, axes, values, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``vectors`` and the identity."""
    width, used = len(fitted.sums), np.flatnonzero(fitted.values > 0)
    keys = [(i, j) for i in range(len(used)) for j in range(i, len(used))]

    def run(batches):
        total = np.zeros((len(used), len(used)))
        for batch in batches:
            white = fitted.project(_matrix(batch.column(0), width))[:, used]
            total += white.T @ white
        yield arrow_batch(["i", "j", "total"], ["int", "int", "double"], [*zip(*keys), [total[k] for k in keys]])

    if not keys:
        return 0.0
    found = vectors.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return max(abs(r["total"] / fitted.n - (r["i"] == r["j"])) for r in found.collect())


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The first whitened components of every embedding.

    ``embeddings`` has vec_id and embedding; only these are read. Mean and covariance are those of the
    distinct vectors, so copies don't count. Returns for each row and component: vec_id, component (from
    1), n (distinct vectors), deviation (squared distance from the mean, times n squared; null if it exceeds
    a long), whitened, explained (share of the variance) and identity_error (of the components returned).
    Rows without a vector, or with missing, infinite or huge entries (over 2**54), are left out. A vector
    shorter than the longest ends in zeros. Components without variance have a null ``whitened``. An empty
    table gives no rows.
    """
    rows = scaled_vectors(embeddings, scale)
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    width = distinct.agg(F.max(F.size("x"))).first()[0] or 0
    names = {
        "vec_id": "long", "component": "int", "n": "long", "deviation": "long", "whitened": "double",
        "explained": "double", "identity_error": "double",
    }
    schema = ", ".join(f"{n} {k}" for n, k in names.items())
    if not width:
        return embeddings.sparkSession.createDataFrame([], schema)
    fitted = fit_whitening(distinct, width)
    kept = min(components, width)
    fitted = Whitening(fitted.n, fitted.sums, fitted.vectors[:, :kept], fitted.values[:kept], fitted.total)
    error = identity_error(distinct, fitted)
    explained = [v / fitted.total if fitted.total else 0.0 for v in fitted.values.tolist()]
    reach = max(map(abs, fitted.sums))

    def deviations(x: np.ndarray) -> list[int | None]:
        largest = int(np.abs(x).max(initial=0)) * fitted.n + reach
        kind = np.int64 if width * largest**2 < 1 << 63 else object
        found = ((x.astype(kind) * fitted.n - np.array(fitted.sums, kind)) ** 2).sum(1)
        return [int(d) if d < 1 << 63 else None for d in found]

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            white = fitted.project(x)
            ids, far = batch.column(0).to_pylist(), deviations(x)
            m = len(ids)
            for k in range(kept):
                yield arrow_batch([*names], [*names.values()], [
                    ids, [k + 1] * m, [fitted.n] * m, far,
                    white[:, k] if fitted.values[k] > 0 else [None] * m, [explained[k]] * m, [error] * m,
                ])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whiten_embeddings(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
