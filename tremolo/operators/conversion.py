"""Converting the conventional network into a spiking one.

Each ReLU neuron becomes an integrate-and-fire neuron that never forgets: over many steps of the same
input, its spikes times its threshold approach its activation times the number of steps. A threshold
that is a small part of the layer's largest activation on training examples makes the spikes of single
steps follow the activations closely, so errors don't build up from layer to layer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremolo.operators.scoring import Network, feature_matrix
from tremolo.session import ship_package

#: Spikes per step of a neuron at its layer's largest activation on training examples.
LEVELS = 1000
#: Most spikes in a step, and the scale of the integer inputs, as in the shipped converted networks.
CAP, INPUT_SCALE = 65536.0, 100.0
#: Seconds: a step, a membrane that keeps its charge, and a synapse that is empty again after a step.
STEP, KEEP, FORGET = 0.001, 1e9, 1e-4


def _parameters(net: Network) -> list[tuple[np.ndarray, np.ndarray]]:
    layers = [layer.params for layer in net.layers if "Linear" in layer.kind]
    return [(p["weight"], p["bias"].reshape(-1) if "bias" in p else np.zeros(p["weight"].shape[1])) for p in layers]


def largest_activations(examples: DataFrame, net: Network) -> list[float]:
    """The largest activation of every layer over ``examples`` (features); rows with missing ones don't count."""
    ship_package(examples.sparkSession)
    parameters = _parameters(net)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, ok = feature_matrix(pdf["features"])
            x, out = x[ok], []
            for weight, bias in parameters:
                x = np.maximum(x @ weight + bias, 0)
                out.append(float(x.max(initial=0)))
            yield pd.DataFrame({"layer": range(len(out)), "largest": out})

    rows = examples.select("features").mapInPandas(run, "layer int, largest double")
    found = dict(rows.groupBy("layer").agg(F.max("largest")).collect())
    return [found.get(k, 0.0) for k in range(len(parameters))]


def spiking_layers(net: Network, largest: list[float], levels: int = LEVELS) -> tuple[dict[str, dict], float]:
    """Layers of the spiking network, in checkpoint form, and the score that a spike stands for in each step."""
    # A synapse passes on this part of its input within the step; the weights make up for it.
    passed = np.exp(-STEP / FORGET) / (1 - np.exp(-STEP / FORGET))
    layers, unit = {}, 1 / INPUT_SCALE
    for k, ((weight, bias), top) in enumerate(zip(_parameters(net), largest)):
        n, threshold = len(bias), (top or 1.0) / levels
        layers[f"{2 * k}_LinearTorch"] = {"weight": weight * unit / passed}
        layers[f"{2 * k + 1}_LIFTorch"] = {
            "tau_mem": [KEEP] * n, "tau_syn": [[FORGET]] * n, "bias": bias, "threshold": [threshold] * n,
            "dt": STEP, "max_spikes_per_dt": CAP, "noise_std": 0.0, "learning_window": 0.5, "leak_mode": "taus",
            "spike_generation_fn": None,
        }
        unit = threshold
    return layers, unit
