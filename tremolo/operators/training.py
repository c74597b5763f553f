"""Fitting fault classifiers to window features spread over a cluster.

Both fits add up whole numbers: features, weights and errors are rounded to multiples of a power of
two, so that every sum is exact. The fitted models are therefore the same however the rows are
partitioned, and what one load adds to a sum can be taken out of it without a trace.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremolo.operators.joins import checked_broadcast
from tremolo.schemas import FEATURE_COLS
from tremolo.session import ship_package

#: Neurons of the fault network's layers, input first.
LAYERS = (16, 30, 16, 2)
STEPS = 100
RATE = 0.02
#: Training ends once the squared error of an example's scores, on average, is below this.
ENOUGH = 0.01
SEED = 7

#: Values are multiples of 2**-16; with these bounds, products over ROWS rows add up exactly in doubles.
GRID = 2.0**16
VALUE_BOUND, ERROR_BOUND, ROWS = 32.0, 4.0, 8192

#: Scale of the products that are summed for each load, and the ridge added to their diagonal.
PRODUCT_SCALE = float(1 << 30)
RIDGE = 1e-6


def _rounded(x: np.ndarray, bound: float = VALUE_BOUND) -> np.ndarray:
    return np.clip(np.round(x * GRID) / GRID, -bound, bound)


def gradient_sums(weights: list[np.ndarray], x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Sums over the rows of ``x``, times GRID**2: squared error, then the gradient of every parameter.

    ``weights`` alternates weight matrices and biases. The error is that of the outputs against 1 for
    the label's neuron and 0 for the other, before the last layer cuts off negative values.
    """
    depth = len(weights) // 2
    inputs, sums = [_rounded(x)], []
    for k in range(depth):
        sums.append(_rounded(inputs[-1] @ weights[2 * k] + weights[2 * k + 1]))
        inputs.append(np.maximum(sums[-1], 0))
    error = _rounded(sums[-1] - np.eye(sums[-1].shape[1])[label], ERROR_BOUND)
    out = [(error**2).sum(keepdims=True).ravel()]
    for k in reversed(range(depth)):
        out[1:1] = [(inputs[k].T @ error).ravel(), error.sum(0)]
        if k:
            error = _rounded((error @ weights[2 * k].T) * (sums[k - 1] > 0), ERROR_BOUND)
    return np.concatenate(out) * GRID**2


def _total_gradient(examples: DataFrame, weights: list[np.ndarray]) -> list[int]:
    """``gradient_sums`` over all examples; each task sends one number for each parameter."""

    def run(batches):
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = part.column(0).flatten().to_numpy().astype(float).reshape(part.num_rows, -1)
                total = total + gradient_sums(weights, x, part.column(1).to_numpy()).astype(np.int64)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["k", "total"])

    sums = examples.mapInArrow(run, "k int, total long").groupBy("k").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    return [int(total) for _, total in sorted(map(tuple, sums.collect()))]


def train_network(
    examples: DataFrame, layers: tuple[int, ...] = LAYERS, steps: int = STEPS, rate: float = RATE, seed: int = SEED,
) -> list[np.ndarray] | None:
    """Weights and biases of a network with ReLU after every layer, by gradient descent over all rows.

    ``examples`` has features (array) and label (0 or 1); rows with a missing feature don't count. Every
    step sends the weights to the tasks and adds up the gradients of all examples, then moves each weight by
    its gradient relative to the gradient's recent size (Adam). None if the labels are not of both kinds.
    """
    ship_package(examples.sparkSession)
    whole = examples.where(
        (F.size("features") == layers[0]) & F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    ).select(F.col("features").cast("array<float>").alias("features"), F.col("label").cast("int").alias("label"))
    rows = whole.persist()
    try:
        counts = dict(rows.groupBy("label").count().collect())
        if not (counts.get(0) and counts.get(1)):
            return None
        n, random = sum(counts.values()), np.random.RandomState(seed)
        weights = []
        for a, b in zip(layers, layers[1:]):
            weights += [_rounded(random.normal(size=(a, b)) * np.sqrt(2 / a)), np.zeros(b)]
        ends = np.cumsum([w.size for w in weights])[:-1]
        mean, square = 0.0, 0.0
        for step in range(1, steps + 1):
            error, *gradient = (total / (n * int(GRID) ** 2) for total in _total_gradient(rows, weights))
            if error < ENOUGH:
                break
            gradient = np.array(gradient)
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            weights = [_rounded(w - m.reshape(w.shape)) for w, m in zip(weights, np.split(move, ends))]
        return weights
    finally:
        rows.unpersist()


def _terms() -> Column:
    """A constant and all features, as one array."""
    return F.array(F.lit(1.0), *(F.col(c).cast("double") for c in FEATURE_COLS))


def load_sums(features: DataFrame) -> DataFrame:
    """Per load, label and pair of terms, the sum of their products over windows without missing features."""
    n = len(FEATURE_COLS) + 1
    places = F.sequence(F.lit(0), F.lit(n - 1))
    products = F.flatten(F.transform(places, lambda i: F.transform(
        F.sequence(i, F.lit(n - 1)), lambda j: F.struct(
            i.alias("i"), j.alias("j"),
            F.round(F.get("terms", i) * F.get("terms", j) * PRODUCT_SCALE).try_cast("decimal(38,0)").alias("product"),
        ))))
    return features.dropna(subset=[*FEATURE_COLS, "label"]).select("load", "label", _terms().alias("terms")).select(
        "load", "label", F.inline(products)
    ).groupBy("load", "label", "i", "j").agg(F.sum("product").alias("total"))


def _discriminant(sums: dict[int, np.ndarray]) -> list[float] | None:
    """Weights of the terms whose sum is above 0 for label 1; both labels weigh the same."""
    if any(not sums[label][0, 0] for label in (0, 1)):
        return None
    means = [np.array([[t / int(sums[k][0, 0]) for t in row] for row in sums[k].tolist()]) for k in (0, 1)]
    both = means[0] + means[1]
    scale = np.sqrt(np.diag(both))
    scale[scale == 0] = 1
    fitted = np.linalg.solve(both / np.outer(scale, scale) + RIDGE * np.eye(len(both)), (means[1][0] - means[0][0]) / scale)
    return (fitted / scale).tolist()


def unseen_load_models(features: DataFrame) -> list[tuple[int, list[float] | None]]:
    """(load, weights) of a model for every load, fitted to the windows of all other loads.

    One pass adds up products of features by load; a load's model comes from the sums of all loads less its
    own, so one pass serves all models, and a load's own windows leave no trace in its model. What reaches
    the driver is one small table per load.
    """
    n = len(FEATURE_COLS) + 1
    own = defaultdict(lambda: {k: np.zeros((n, n), object) for k in (0, 1)})
    for load, label, i, j, total in load_sums(features).collect():
        own[load][label][i, j] = own[load][label][j, i] = int(total)
    whole = {k: sum((sums[k] for sums in own.values()), np.zeros((n, n), object)) for k in (0, 1)}
    loads = sorted(r["load"] for r in features.select("load").distinct().collect())
    return [(load, _discriminant({k: whole[k] - own[load][k] for k in (0, 1)})) for load in loads]


def predict_unseen_loads(features: DataFrame) -> DataFrame:
    """state, load, window_id, label and the prediction of a model fitted to all other loads.

    The prediction is NULL for a window with a missing feature, and where the other loads don't have
    windows of both labels.
    """
    table = features.sparkSession.createDataFrame(unseen_load_models(features), "of_load int, weights array<double>")
    score = F.aggregate(F.zip_with(_terms(), "weights", lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    return features.join(checked_broadcast(table), F.col("load") == F.col("of_load"), "left").select(
        "state", "load", "window_id", "label", (score > 0).cast("int").alias("prediction")
    )
