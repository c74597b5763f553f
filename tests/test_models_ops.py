"""Checkpoint parsing and validation, request resolution, and both networks against plain loops."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tremolo.operators import models as mdl
from tremolo.operators import scoring as sc


def _weight(rows, cols, layer):
    return [[((7 * i + 13 * j + 5 * layer) % 17 - 8) / 16 for j in range(cols)] for i in range(rows)]


def _direct_body():
    lif = lambda n, cap: {"tau_mem": json.dumps(0.0014426950408889636), "tau_syn": json.dumps([[0.0014426950408889636]] * n),
                          "bias": "0.0", "threshold": "1.0", "dt": "0.001", "max_spikes_per_dt": json.dumps(cap),
                          "noise_std": "0.0", "leak_mode": json.dumps("taus"), "spike_generation_fn": None}
    layers = {"3_LinearTorch": {"weight": json.dumps(_weight(30, 2, 3))}, "1_LIFTorch": lif(30, 31.0),
              "0_LinearTorch": {"weight": json.dumps(_weight(16, 30, 0))}, "4_LIFTorch": lif(2, 1.0),
              "2_TimeStepDropout": {"p": "0.0", "training": "true"}}
    return json.dumps({"seq": layers})


def _ann_body(second_rows=30):
    layers = {}
    for idx, (i, o) in zip((0, 2, 4), ((16, 30), (second_rows, 16), (16, 2))):
        layers[f"{idx}_Linear"] = {"weight": json.dumps(_weight(i, o, idx)),
                                   "bias": json.dumps([((3 * j + idx) % 5 - 2) / 8 for j in range(o)])}
    return json.dumps(layers)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("SynNet_kaggle_5timesteps_20epochs.json", _direct_body()),
        ("ann_test_kaggle.json", _ann_body()),
        ("converted_rp_model_20epochs_10timesteps_kaggle.json", _ann_body(second_rows=24)),
        # Made up for the test: a checkpoint cut short, so it is not valid JSON.
        ("converted_rp_model_20epochs_35timesteps_kaggle.json", _ann_body()[:300]),
    ]
    return spark.createDataFrame(rows, "file_name string, body string")


def test_validation(files):
    got = {r.file_name: (r.parses, r.n_layers, r.shapes_chain, r.valid) for r in mdl.validate_checkpoints(files).collect()}
    assert got == {
        "SynNet_kaggle_5timesteps_20epochs.json": (True, 5, True, True),
        "ann_test_kaggle.json": (True, 3, True, True),
        "converted_rp_model_20epochs_10timesteps_kaggle.json": (True, 3, False, False),
        "converted_rp_model_20epochs_35timesteps_kaggle.json": (False, None, None, False),
    }


def test_parameters_flatten_every_numeric_value(files):
    rows = mdl.checkpoint_parameters(files).collect()
    assert {r.model_id for r in rows} == {"SynNet_kaggle_5timesteps_20epochs.json", "ann_test_kaggle.json"}
    direct = [r for r in rows if r.model_id.startswith("SynNet")]
    assert {r.family for r in direct} == {"direct"} and {r.timesteps for r in direct} == {5}
    w = {(r.i, r.j): r.value for r in direct if r.layer == 3 and r.param == "weight"}
    assert len(w) == 60 and w[(29, 1)] == _weight(30, 2, 3)[29][1]
    tau = [r for r in direct if r.layer == 1 and r.param == "tau_syn"]
    assert len(tau) == 30 and {r.j for r in tau} == {0}
    assert not [r for r in direct if r.param in ("leak_mode", "spike_generation_fn")]
    ann = [r for r in rows if r.model_id == "ann_test_kaggle.json"]
    assert {r.family for r in ann} == {"ann"} and {r.timesteps for r in ann} == {None}
    assert len(ann) == 16 * 30 + 30 + 30 * 16 + 16 + 16 * 2 + 2


def test_request_resolution(spark, files):
    reqs = spark.createDataFrame(
        [(1, "train", "5"), (2, "convert", "10"), (3, None, "35"), (4, "Train", "5"), (5, "train", " 5"), (6, "train", None)],
        "request_id long, mode string, timesteps string",
    )
    got = {r.request_id: (r.model_file, r.found) for r in mdl.resolve_requests(reqs, mdl.validate_checkpoints(files)).collect()}
    assert got[1] == ("SynNet_kaggle_5timesteps_20epochs.json", True)
    assert got[2] == ("converted_rp_model_20epochs_10timesteps_kaggle.json", False)
    assert got[3] == ("converted_rp_model_20epochs_35timesteps_kaggle.json", False)
    assert got[4] == ("converted_rp_model_20epochs_5timesteps_kaggle.json", False)
    assert got[5] == ("SynNet_kaggle_ 5timesteps_20epochs.json", False)
    assert got[6] == (None, False)


def test_single_neuron_spikes(spark):
    tau = np.array([[-0.001 / math.log(0.5)]])
    net = sc.Network("m", "direct", [
        sc.Layer(0, "LinearTorch", {"weight": np.array([[1.0]])}),
        sc.Layer(1, "LIFTorch", {"tau_syn": tau, "tau_mem": tau, "bias": np.array([[0.0]]), "threshold": np.array([[1.0]]),
                                 "dt": np.array([[0.001]]), "max_spikes_per_dt": np.array([[31.0]])}),
    ])
    raster, totals = sc.snn_simulate(net, np.array([[3.0]]), 4)
    assert raster[0, :, 0].tolist() == [1, 2, 2, 3] and totals[0, 0] == 8


def test_networks_match_plain_loops(spark, files):
    params = mdl.checkpoint_parameters(files)
    nets = sc.load_networks(params)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 16)).astype(np.float32).astype(np.float64)

    ann = nets["ann_test_kaggle.json"]
    h = x.tolist()
    for layer in ann.layers:
        w, b = layer.params["weight"], layer.params["bias"].reshape(-1)
        h = [[max(0.0, sum(row[i] * w[i][j] for i in range(len(row))) + b[j]) for j in range(w.shape[1])] for row in h]
    assert np.allclose(sc.ann_forward(ann, x), np.array(h), rtol=1e-12, atol=1e-12)

    snn = nets["SynNet_kaggle_5timesteps_20epochs.json"]
    inputs = sc.spike_input(x)
    raster, _ = sc.snn_simulate(snn, inputs, 7)
    pairs = sc.spike_pairs(snn)
    for r in range(5):
        cur = [[0.0] * p.weight.shape[1] for _, p in pairs]
        vol = [[0.0] * p.weight.shape[1] for _, p in pairs]
        for t in range(7):
            s = inputs[r].tolist()
            for k, (_, p) in enumerate(pairs):
                out = []
                for j in range(p.weight.shape[1]):
                    cur[k][j] = p.alpha[j] * (cur[k][j] + sum(s[i] * p.weight[i][j] for i in range(len(s))))
                    vol[k][j] = p.beta[j] * vol[k][j] + cur[k][j] + p.bias[j]
                    spikes = min(p.cap, max(0.0, math.floor(vol[k][j] / p.threshold[j])))
                    vol[k][j] -= spikes * p.threshold[j]
                    out.append(spikes)
                s = out
            assert raster[r, t].tolist() == s


def test_scoring_in_spark_gives_null_for_incomplete_vectors(spark, files):
    nets = sc.load_networks(mdl.checkpoint_parameters(files))
    ex = spark.createDataFrame([(1, [0.5] * 16), (2, [0.5] * 15 + [None]), (3, None)], "k long, features array<float>")
    ann = {r.k: r for r in sc.ann_score(ex, nets["ann_test_kaggle.json"], ["k"]).collect()}
    assert ann[1].prediction in (0, 1) and ann[2].score0 is None and ann[3].prediction is None
    snn = {r.k: r for r in sc.snn_score(ex, nets["SynNet_kaggle_5timesteps_20epochs.json"], ["k"], 50).collect()}
    assert len(snn[1].counts) == 2 and snn[2].last_step is None and snn[3].prediction is None
    raster = sc.snn_raster(ex, nets["SynNet_kaggle_5timesteps_20epochs.json"], ["k"], 50)
    assert raster.count() == 100 and raster.where(F.col("k") != 1).count() == 0
    summed = raster.groupBy("neuron").agg(F.sum("spikes").alias("s")).orderBy("neuron").collect()
    assert [r.s for r in summed] == snn[1].counts
