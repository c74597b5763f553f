"""Score examples with the conventional (ANN) and spiking (SNN) networks.

Parameters come from the checkpoint parameter table. Only the chosen models' parameters
are collected (a few thousand numbers per model, many models in groups of bounded size),
turned into NumPy arrays and broadcast; examples are scored where they lie with ``mapInPandas``,
a whole Arrow batch at a time, with no shuffle.

Spiking dynamics (current-based leaky integrate-and-fire, reset by subtraction): each
Linear layer pairs with the next LIF layer; per example ``I`` and ``V`` start at 0 and at
every step, for every pair in order::

    I = a * (I + x W)        a = exp(-dt / tau_syn), 0 when tau_syn is 0
    V = b * V + I + bias     b = exp(-dt / tau_mem), 0 when tau_mem is 0
    s = min(cap, max(0, floor(V / threshold)))
    V = V - s * threshold    s is the next pair's x

The input ``x`` is the example's integer spike input at every step.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremolo.session import ship_package

#: Parameter values that are loaded and broadcast together; a single larger network goes alone.
GROUP_VALUES = 5_000_000


@dataclass
class Layer:
    index: int
    kind: str
    params: dict[str, np.ndarray] = field(default_factory=dict)


@dataclass
class Network:
    model_id: str
    family: str
    layers: list[Layer]

    @property
    def spiking(self) -> bool:
        return self.family != "ann"


def _as_array(rows: pd.DataFrame) -> np.ndarray:
    shape = (int(rows["i"].max()) + 1, int(rows["j"].max()) + 1)
    out = np.zeros(shape, dtype=np.float64)
    out[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["value"].to_numpy()
    return out


def network_groups(params: DataFrame, limit: int = GROUP_VALUES) -> list[list[str]]:
    """Model ids in groups of at most ``limit`` parameter values, to be scored one group after another."""
    groups, room = [], 0
    for row in params.groupBy("model_id").count().orderBy("model_id").collect():
        if not groups or row["count"] > room:
            groups.append([])
            room = limit
        groups[-1].append(row["model_id"])
        room -= row["count"]
    return groups


def load_networks(params: DataFrame, model_ids: list[str] | None = None) -> dict[str, Network]:
    """Collect the parameters of ``model_ids`` (all when None) into NumPy networks."""
    if model_ids is not None:
        params = params.where(F.col("model_id").isin(model_ids))
    pdf = params.toPandas()
    networks: dict[str, Network] = {}
    for model_id, model_rows in pdf.groupby("model_id", sort=True):
        layers = []
        for (index, kind), layer_rows in model_rows.groupby(["layer", "kind"], sort=True):
            layer = Layer(int(index), kind)
            for param, rows in layer_rows.groupby("param"):
                layer.params[param] = _as_array(rows)
            layers.append(layer)
        networks[model_id] = Network(model_id, model_rows["family"].iloc[0], layers)
    return networks


def _vector(value: np.ndarray | None, n: int, default: float = 0.0) -> np.ndarray:
    """A scalar, vector or n x 1 parameter as a length-``n`` vector."""
    if value is None:
        return np.full(n, default)
    flat = value.reshape(-1)
    return np.full(n, flat[0]) if flat.size == 1 else flat[:n].astype(np.float64)


def _decay(tau: np.ndarray, dt: float) -> np.ndarray:
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(tau == 0.0, 0.0, np.exp(-dt / np.where(tau == 0.0, 1.0, tau)))


def ann_forward(net: Network, x: np.ndarray) -> np.ndarray:
    """``relu(... relu(x W + b) ...)`` through every Linear layer, ReLU after each."""
    h = x
    for layer in net.layers:
        if "Linear" in layer.kind:
            w = layer.params["weight"]
            b = _vector(layer.params.get("bias"), w.shape[1])
            h = np.maximum(h @ w + b, 0.0)
    return h


@dataclass
class SpikePair:
    weight: np.ndarray
    alpha: np.ndarray
    beta: np.ndarray
    bias: np.ndarray
    threshold: np.ndarray
    cap: float


def spike_pairs(net: Network) -> list[tuple[int, SpikePair]]:
    """(LIF layer position, parameters) of every Linear -> LIF pair, in layer order."""
    pairs = []
    weight = None
    for pos, layer in enumerate(net.layers):
        if "Linear" in layer.kind:
            weight = layer.params["weight"]
        elif "LIF" in layer.kind and weight is not None:
            n = weight.shape[1]
            p = layer.params
            dt = float(p["dt"].reshape(-1)[0]) if "dt" in p else 1e-3
            pairs.append((pos, SpikePair(
                weight=weight,
                alpha=_decay(_vector(p.get("tau_syn"), n), dt),
                beta=_decay(_vector(p.get("tau_mem"), n), dt),
                bias=_vector(p.get("bias"), n),
                threshold=_vector(p.get("threshold"), n, 1.0),
                cap=float(p["max_spikes_per_dt"].reshape(-1)[0]) if "max_spikes_per_dt" in p else np.inf,
            )))
            weight = None
    return pairs


def snn_simulate(net: Network, x: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Output raster ``(n, steps, out)`` and per-layer spike totals per example ``(n, layers)``."""
    pairs = [p for _, p in spike_pairs(net)]
    n = x.shape[0]
    current = [np.zeros((n, p.weight.shape[1])) for p in pairs]
    voltage = [np.zeros((n, p.weight.shape[1])) for p in pairs]
    totals = np.zeros((n, len(pairs)))
    raster = np.zeros((n, steps, pairs[-1].weight.shape[1]))
    for t in range(steps):
        s = x
        for k, p in enumerate(pairs):
            current[k] = p.alpha * (current[k] + s @ p.weight)
            voltage[k] = p.beta * voltage[k] + current[k] + p.bias
            s = np.minimum(p.cap, np.maximum(0.0, np.floor(voltage[k] / p.threshold)))
            voltage[k] = voltage[k] - s * p.threshold
            totals[:, k] += s.sum(axis=1)
        raster[:, t, :] = s
    return raster, totals


def feature_matrix(features: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Stack ``array<float>`` cells into an (n, 16) float64 matrix and a mask of complete rows."""
    lengths = np.fromiter((-1 if v is None else len(v) for v in features), np.int64, len(features))
    x, ok = np.zeros((len(features), 16)), lengths == 16
    if ok.any():
        x[ok] = np.concatenate(features[ok].tolist()).astype(np.float32).reshape(-1, 16)
        ok &= ~np.isnan(x).any(axis=1)
        x[~ok] = 0
    return x, ok


def spike_input(x: np.ndarray, scale: float = 100.0) -> np.ndarray:
    """Single-precision features widened, scaled and truncated toward zero."""
    return np.trunc(x * scale)


def _first_argmax(values: np.ndarray) -> np.ndarray:
    return np.argmax(values, axis=1).astype("int32")


ANN_SCHEMA = "score0 double, score1 double, prediction int"
SNN_SCHEMA = "last_step array<bigint>, last_value bigint, counts array<bigint>, prediction int"


def ann_score(examples: DataFrame, net: Network, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score0, score1, prediction``; NULL features give NULLs."""
    ship_package(examples.sparkSession)
    bc = examples.sparkSession.sparkContext.broadcast(net)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in examples.select(*keep).schema) + ", " + ANN_SCHEMA

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = bc.value
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            scores = ann_forward(model, x)
            out = pdf[keep].copy()
            out["score0"] = np.where(ok, scores[:, 0], np.nan)
            out["score1"] = np.where(ok, scores[:, 1], np.nan)
            out["prediction"] = pd.array(
                [int(p) if good else None for p, good in zip(_first_argmax(scores), ok)], dtype="Int32"
            )
            yield out

    return examples.select(*keep, "features").mapInPandas(score, schema)


def snn_score(examples: DataFrame, net: Network, keep: list[str], steps: int = 50) -> DataFrame:
    """``keep`` plus last-step spikes, its last value, total counts and the argmax class."""
    ship_package(examples.sparkSession)
    bc = examples.sparkSession.sparkContext.broadcast(net)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in examples.select(*keep).schema) + ", " + SNN_SCHEMA

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = bc.value
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            raster, _ = snn_simulate(model, spike_input(x), steps)
            counts = raster.sum(axis=1).astype(np.int64)
            last = raster[:, -1, :].astype(np.int64)
            out = pdf[keep].copy()
            out["last_step"] = [list(v) if good else None for v, good in zip(last, ok)]
            out["last_value"] = pd.array([int(v[-1]) if good else None for v, good in zip(last, ok)], dtype="Int64")
            out["counts"] = [list(v) if good else None for v, good in zip(counts, ok)]
            out["prediction"] = pd.array(
                [int(p) if good else None for p, good in zip(_first_argmax(counts), ok)], dtype="Int32"
            )
            yield out

    return examples.select(*keep, "features").mapInPandas(score, schema)


def snn_raster(examples: DataFrame, net: Network, keep: list[str], steps: int = 50) -> DataFrame:
    """One row per example, step (1..steps) and output neuron with its spike count."""
    ship_package(examples.sparkSession)
    bc = examples.sparkSession.sparkContext.broadcast(net)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in examples.select(*keep).schema)
    schema += ", step int, neuron int, spikes bigint"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = bc.value
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            if not ok.any():
                continue
            raster, _ = snn_simulate(model, spike_input(x[ok]), steps)
            n, t, m = raster.shape
            base = pdf.loc[ok, keep].reset_index(drop=True)
            out = base.loc[np.repeat(np.arange(n), t * m)].reset_index(drop=True)
            out["step"] = np.tile(np.repeat(np.arange(1, t + 1), m), n).astype("int32")
            out["neuron"] = np.tile(np.arange(m), n * t).astype("int32")
            out["spikes"] = raster.reshape(-1).astype(np.int64)
            yield out

    return examples.select(*keep, "features").mapInPandas(score, schema)


def _predictions(net: Network, x: np.ndarray, steps: int) -> np.ndarray:
    """Class per row: argmax of ANN scores, or of total output spike counts (ties to 0)."""
    if net.spiking:
        raster, _ = snn_simulate(net, spike_input(x), steps)
        return _first_argmax(raster.sum(axis=1))
    return _first_argmax(ann_forward(net, x))


TALLY_SCHEMA = (
    "model_file string, family string, n_examples bigint, n_pred bigint, correct bigint, "
    "n_both bigint, agree bigint"
)


def prediction_tallies(
    examples: DataFrame,
    nets: dict[str, Network],
    group_cols: list[str],
    reference: str | None = None,
    steps: int = 50,
) -> DataFrame:
    """Per task, group and network: examples, non-NULL predictions, correct ones, and agreement.

    ``n_both`` and ``agree`` compare each network with the ``reference`` network on rows
    where both predict. Counts are summed inside the task, so only one small row per
    task, group and network leaves it; sum them with a ``groupBy``.
    """
    ship_package(examples.sparkSession)
    bc = examples.sparkSession.sparkContext.broadcast((nets, reference))
    group_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in examples.select(*group_cols).schema)
    schema = (group_schema + ", " if group_cols else "") + TALLY_SCHEMA

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, ref_name = bc.value
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            label = pdf["label"].to_numpy()
            preds = {name: _predictions(net, x, steps) for name, net in models.items()}
            ref = preds.get(ref_name) if ref_name else None
            groups = pdf.groupby(group_cols, sort=False).indices if group_cols else {(): np.arange(len(pdf))}
            rows = []
            for gkey, idx in groups.items():
                gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                good = ok[idx]
                for name, pred in preds.items():
                    hit = (pred[idx] == label[idx]) & good
                    both = good if ref is not None else np.zeros_like(good)
                    agree = both & (pred[idx] == ref[idx]) if ref is not None else both
                    rows.append((*gkey, name, models[name].family, len(idx), int(good.sum()),
                                 int(hit.sum()), int(both.sum()), int(agree.sum())))
            if rows:
                yield pd.DataFrame(rows, columns=[*group_cols, "model_file", "family", "n_examples",
                                                  "n_pred", "correct", "n_both", "agree"])

    return examples.select(*group_cols, "label", "features").mapInPandas(score, schema)


def layer_activity(examples: DataFrame, nets: dict[str, Network], steps: int = 50) -> DataFrame:
    """Per task and spiking layer: examples scored and spikes emitted (partial sums).

    Each task emits one row per model and layer; summing them is a tiny aggregation.
    """
    ship_package(examples.sparkSession)
    bc = examples.sparkSession.sparkContext.broadcast(nets)
    schema = "model_file string, layer int, n_examples bigint, total_spikes bigint"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value
        sums: dict[tuple[str, int], list[int]] = {}
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            for name, net in models.items():
                pairs = spike_pairs(net)
                _, totals = snn_simulate(net, spike_input(x[ok]), steps) if ok.any() else (None, np.zeros((0, len(pairs))))
                for k, (layer_pos, _) in enumerate(pairs):
                    acc = sums.setdefault((name, net.layers[layer_pos].index), [0, 0])
                    acc[0] += int(ok.sum())
                    acc[1] += int(totals[:, k].sum())
        if sums:
            yield pd.DataFrame(
                [(m, l, v[0], v[1]) for (m, l), v in sums.items()],
                columns=["model_file", "layer", "n_examples", "total_spikes"],
            ).astype({"layer": "int32"})

    return examples.select("features").mapInPandas(score, schema)


DRAWN_SCHEMA = "draw int, model_file string, family string, prediction bigint, predicted_class int, seconds double"


def score_drawn(drawn: DataFrame, nets: dict[str, Network], steps: int = 50) -> DataFrame:
    """Score drawn rows with every network, timing each network's pass inside the task.

    ``prediction`` is what the comparison page reports: the ANN's class, and for a
    spiking network the last output neuron's spikes at the last step. ``predicted_class``
    is the argmax class for both. ``seconds`` is the network's elapsed scoring time for
    the batch that held the row (parameters are loaded before timing starts).
    """
    ship_package(drawn.sparkSession)
    bc = drawn.sparkSession.sparkContext.broadcast(nets)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            for name, net in sorted(models.items()):
                start = time.perf_counter()
                if net.spiking:
                    raster, _ = snn_simulate(net, spike_input(x), steps)
                    shown = raster[:, -1, -1]
                    cls = _first_argmax(raster.sum(axis=1))
                else:
                    cls = _first_argmax(ann_forward(net, x))
                    shown = cls
                seconds = time.perf_counter() - start
                yield pd.DataFrame({
                    "draw": pdf["draw"].astype("int32"),
                    "model_file": name,
                    "family": net.family,
                    "prediction": pd.array([int(v) if g else None for v, g in zip(shown, ok)], dtype="Int64"),
                    "predicted_class": pd.array([int(v) if g else None for v, g in zip(cls, ok)], dtype="Int32"),
                    "seconds": seconds,
                })

    return drawn.select("draw", "features").mapInPandas(score, DRAWN_SCHEMA)
