"""Model summary jobs agree with the per-example scores they summarize (sf0.01)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import duck
from tremolo.operators.models import ANN_FILE, DEFAULT_SNN_FILE
from tremolo.plans import models, telemetry

KEY = ("state", "load", "window_id")


@pytest.fixture(scope="module")
def scores(spark, sf_small):
    ann = {tuple(r[k] for k in KEY): r for r in models.ann_scores(spark, sf_small).where("split = 'test'").collect()}
    snn = {tuple(r[k] for k in KEY): r for r in models.snn_scores(spark, sf_small).collect()}
    return ann, snn


def test_sweep_and_agreement_follow_the_scores(spark, sf_small, scores):
    ann, snn = scores
    sweep = {r.model_file: r for r in models.checkpoint_sweep_accuracy(spark, sf_small).collect()}
    for name, rows in ((ANN_FILE, ann), (DEFAULT_SNN_FILE, snn)):
        preds = [r for r in rows.values() if r.prediction is not None]
        assert sweep[name].n == len(preds)
        assert sweep[name].correct == sum(r.prediction == r.label for r in preds)
    agree = {r.model_file: r for r in models.ann_snn_agreement(spark, sf_small).collect()}[DEFAULT_SNN_FILE]
    both = [k for k in snn if snn[k].prediction is not None and ann[k].prediction is not None]
    assert agree.n == len(both) and agree.agree == sum(ann[k].prediction == snn[k].prediction for k in both)


def test_accuracy_by_load_and_comparison(spark, sf_small, scores):
    ann, snn = scores
    for r in models.accuracy_by_load(spark, sf_small).collect():
        keys = [k for k in ann if k[:2] == (r.state, r.load)]
        assert r.n == len(keys)
        assert r.ann_correct == sum(ann[k].prediction == ann[k].label for k in keys)
        assert r.snn_correct == sum(snn[k].prediction == snn[k].label for k in keys)
    for r in models.model_output_comparison(spark, sf_small).collect():
        k = tuple(r[c] for c in KEY)
        assert r.ann_prediction == ann[k].prediction and r.snn_prediction == snn[k].prediction
        assert r.snn_last_value == snn[k].last_value


def test_raster_and_layer_activity_add_up(spark, sf_small, scores):
    _, snn = scores
    raster = models.snn_output_raster(spark, sf_small).groupBy(*KEY, "neuron").agg(F.sum("spikes").alias("s")).collect()
    for r in raster:
        assert snn[tuple(r[c] for c in KEY)].counts[r.neuron] == r.s
    last = models.snn_output_raster(spark, sf_small).where("step = 50").collect()
    for r in last:
        assert snn[tuple(r[c] for c in KEY)].last_step[r.neuron] == r.spikes
    activity = [r for r in models.spike_activity_per_layer(spark, sf_small).collect() if r.model_file == DEFAULT_SNN_FILE]
    out_layer = max(activity, key=lambda r: r.layer)
    complete = [r for r in snn.values() if r.counts is not None]
    assert out_layer.n_examples == len(complete)
    assert out_layer.total_spikes == sum(sum(r.counts) for r in complete)


def test_daily_active_devices_within_five_percent(spark, sf_small):
    exact = duck(sf_small, """
        SELECT CAST(ts AS DATE) AS day, count(DISTINCT device_id) AS n FROM (
            SELECT device_id, ts FROM board_power UNION ALL SELECT device_id, ts FROM host_power
            UNION ALL SELECT device_id, ts FROM energy_log UNION ALL SELECT device_id, ts FROM sensor_feed
        ) GROUP BY 1""")
    want = {str(d)[:10]: n for d, n in zip(exact["day"], exact["n"])}
    got = {str(r.day): r.devices for r in telemetry.daily_active_devices_approx(spark, sf_small).collect()}
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_run_latency_quantiles_within_rank_tolerance(spark, sf_small):
    from tremolo.plans.runs import run_latency_quantiles

    resolved = {r.request_id: r.model_file for r in models.model_request_resolution(spark, sf_small).collect()}
    times: dict = {}
    for r in spark.read.parquet(f"{sf_small}/inference_runs.parquet").dropDuplicates(["run_id"]).collect():
        f = resolved.get(r.request_id) if r.request_id is not None else None
        times.setdefault(f, {"snn": [], "ann": []})
        for side in ("snn", "ann"):
            t = r[f"{side}_time"]
            if t is not None and t > 0:
                times[f][side].append(t)
    for row in run_latency_quantiles(spark, sf_small).collect():
        for side in ("snn", "ann"):
            vals = sorted(times[row.model_file][side])
            n = len(vals)
            assert row[f"n_{side}"] == n
            for q in (0.5, 0.9, 0.99):
                got = row[f"{side}_p{int(q * 100)}"]
                if n == 0:
                    assert got is None
                    continue
                target = max(1, -(-round(q * n * 1000) // 1000))
                ranks = [i + 1 for i, v in enumerate(vals) if v == got]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
