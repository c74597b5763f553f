"""Trained fault classifiers and the converted spiking network. All feature values are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tremolo.operators import datasets as ds
from tremolo.operators import scoring as sc
from tremolo.operators import training as tr
from tremolo.operators.models import ANN_FILE
from tremolo.plans import models as mdl
from tremolo.plans import training as jobs
from tremolo.schemas import FEATURE_COLS

WINDOW = "state string, load int, window_id long, label int, " + ", ".join(f"{c} double" for c in FEATURE_COLS)


def _windows(seed: int, n: int = 240, loads: int = 4):
    """Windows whose deviation grows with the load and, a little more, with a broken tooth."""
    rng, rows = np.random.RandomState(seed), []
    for i in range(n):
        load, label = 10 * (i % loads), i // loads % 2
        f = rng.normal(0, 0.1, 16)
        f[0] = load
        f[[2, 7, 12]] = (1 + load / 50) * (1 + 0.1 * label) + rng.normal(0, 0.01, 3)
        f[[5, 10, 15]] = 0
        rows.append(["hb"[label], load, i, label, *f.tolist()])
    return rows


def _examples(spark, n: int, seed: int = 1):
    rng = np.random.RandomState(seed)
    x = rng.normal(size=(n, 16)).astype(np.float32)
    rows = [(v.tolist(), int(v[0] + v[1] * v[2] > 0)) for v in x] + [([None] * 16, 1), (None, 0)]
    return spark.createDataFrame(rows, "features array<float>, label int")


def test_gradient_equals_finite_differences():
    rng = np.random.RandomState(2)
    weights = [w for a, b in ((5, 4), (4, 3), (3, 2)) for w in (rng.normal(size=(a, b)), rng.normal(size=b))]
    weights = [np.round(0.4 * w * tr.GRID) / tr.GRID for w in weights]
    x, label = rng.normal(size=(50, 5)), rng.randint(0, 2, 50)
    sums = tr.gradient_sums(weights, x, label) / tr.GRID**2
    ends = np.cumsum([w.size for w in weights])
    for k, step in ((0, 2**-7), (3, 2**-7), (5, 2**-7)):
        moved = [w.copy() for w in weights]
        moved[k].ravel()[1] += step
        up = tr.gradient_sums(moved, x, label)[0] / tr.GRID**2
        moved[k].ravel()[1] -= 2 * step
        down = tr.gradient_sums(moved, x, label)[0] / tr.GRID**2
        slope = 2 * sums[1 + ends[k] - weights[k].size + 1]
        assert abs((up - down) / (2 * step) - slope) < 0.03 * abs(slope) + 0.2


def test_trained_network_does_not_depend_on_partitions(spark):
    examples = _examples(spark, 900)
    one, other = (tr.train_network(examples.repartition(n), steps=12) for n in (1, 7))
    assert all((a == b).all() for a, b in zip(one, other))


def test_trained_network_needs_both_labels(spark):
    assert tr.train_network(_examples(spark, 40).where("label = 1")) is None
    assert tr.train_network(_examples(spark, 40).limit(0)) is None


def test_fault_network_scores_come_from_its_checkpoint(spark, sf_small, tmp_path):
    got = {tuple(r[c] for c in ds.KEY): r for r in jobs.fault_network_training(spark, sf_small, str(tmp_path)).collect()}
    net = jobs._saved_network(spark, str(tmp_path / "checkpoints"), ANN_FILE)
    assert [p.params["weight"].shape for p in net.layers] == [(16, 30), (30, 16), (16, 2)]
    tests = spark.read.parquet(str(tmp_path / "examples")).where("split = 'test'")
    again = sc.ann_score(tests, net, ds.KEY).collect()
    assert len(got) == len(again) > 0
    assert all(got[r[0], r[1], r[2]]["score0"] == r["score0"] for r in again)
    accuracy = {r["split"]: r["accuracy"] for r in spark.read.parquet(str(tmp_path / "accuracy")).collect()}
    assert set(accuracy) == {"train", "val", "test"} and accuracy["train"] > 0.95


def test_fault_network_on_most_data_is_right(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    for job in (jobs.fault_network_training, jobs.unseen_load_predictions):
        rows = [r for r in job(spark, data).collect() if r["prediction"] is not None]
        assert len(rows) > 100 and sum(r["prediction"] == r["label"] for r in rows) > 0.95 * len(rows)


def test_a_load_leaves_no_trace_in_its_own_model(spark):
    rows = _windows(3)
    changed = [r if r[1] != 20 else [*r[:3], 1 - r[3], *(v * 37.7 for v in r[4:])] for r in rows]
    before, after = (dict(tr.unseen_load_models(spark.createDataFrame(r, WINDOW).repartition(n))) for r, n in ((rows, 2), (changed, 5)))
    assert before[20] == after[20] and before[10] != after[10]


def test_unseen_loads_are_predicted(spark):
    rows = _windows(4)
    rows[0][6] = None
    got = {r["window_id"]: r for r in tr.predict_unseen_loads(spark.createDataFrame(rows, WINDOW)).collect()}
    assert len(got) == len(rows) and got[0]["prediction"] is None
    assert sum(r["prediction"] == r["label"] for r in got.values()) > 0.95 * len(rows)


@pytest.mark.parametrize("labels", [(0,), (1,)])
def test_no_prediction_without_both_labels(spark, labels):
    rows = [r for r in _windows(5) if r[3] in labels or r[1] == 0]
    got = tr.predict_unseen_loads(spark.createDataFrame(rows, WINDOW)).collect()
    assert all((r["prediction"] is None) == (r["load"] == 0) for r in got)
    assert tr.predict_unseen_loads(spark.createDataFrame([], WINDOW)).count() == 0


def test_converted_network_follows_the_scores(spark, sf_small, tmp_path):
    rows = jobs.spiking_conversion(spark, sf_small, str(tmp_path)).collect()
    top = max(max(r["score0"], r["score1"]) for r in mdl.ann_scores(spark, sf_small).collect() if r["score0"] is not None)
    scored = [r for r in rows if r["score0"] is not None]
    assert scored and len({r["unit"] for r in rows}) == 1 and rows[0]["unit"] > 0
    for r in scored:
        assert abs(r["count0"] * r["unit"] - r["score0"]) < 0.02 * top and abs(r["count1"] * r["unit"] - r["score1"]) < 0.02 * top
    net = jobs._saved_network(spark, str(tmp_path), jobs.CONVERTED_FILE)
    assert net.family == "converted" and len(sc.spike_pairs(net)) == 3
