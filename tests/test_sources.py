"""Readers for checkpoint folders, the text energy log, the baseline store, and recording unions."""

from __future__ import annotations

import json
import os
import tempfile

from tremolo.operators.features import union_recordings
from tremolo.operators.models import validate_checkpoints
from tremolo.operators.telemetry import latest_by_source
from tremolo.sources.baselines import load_baselines, save_baselines
from tremolo.sources.checkpoints import read_checkpoint_files
from tremolo.sources.energy_log import scan_energy_log


def test_checkpoint_folder_reads_like_the_table(spark):
    root = tempfile.mkdtemp(prefix="tremolo-test-ckpt-")
    layer = {"0_Linear": {"weight": json.dumps([[0.5, -0.5]] * 16), "bias": json.dumps([0.0, 0.0])}}
    with open(os.path.join(root, "ann_test_kaggle.json"), "w") as fh:
        fh.write(json.dumps(layer))
    os.makedirs(os.path.join(root, "old"))
    with open(os.path.join(root, "old", "broken.json"), "w") as fh:
        fh.write('{"0_Linear": {"weight": "[[0.5')  # made up for the test: a cut-off upload
    with open(os.path.join(root, "README.txt"), "w") as fh:
        fh.write("not a checkpoint")
    got = {r.file_name: r.valid for r in validate_checkpoints(read_checkpoint_files(spark, root)).collect()}
    assert got == {"ann_test_kaggle.json": True, "broken.json": False}


def test_text_energy_log_numbers_lines_and_missing_log_is_empty(spark):
    root = tempfile.mkdtemp(prefix="tremolo-test-log-")
    path = os.path.join(root, "energy_log.csv")
    with open(path, "w") as fh:
        fh.write("0.5,xylo\n4.2,mac\n,xylo\n3.9,mac\n")
    rows = scan_energy_log(spark, path, fmt="csv").orderBy("seq").collect()
    assert [(r.seq, r.value, r.source) for r in rows] == [(1, 0.5, "xylo"), (2, 4.2, "mac"), (3, None, "xylo"), (4, 3.9, "mac")]
    log = scan_energy_log(spark, path, fmt="csv").selectExpr("1L AS device_id", "seq", "source", "value")
    assert [(r.xylo, r.mac) for r in latest_by_source(log).collect()] == [(None, 3.9)]
    assert scan_energy_log(spark, os.path.join(root, "missing")).count() == 0
    assert scan_energy_log(spark, os.path.join(root, "missing.csv"), fmt="csv").count() == 0


def test_baseline_store_keeps_the_latest_per_device(spark):
    import datetime as dt

    store = os.path.join(tempfile.mkdtemp(prefix="tremolo-test-base-"), "baselines")
    assert load_baselines(spark, store).count() == 0
    schema = "device_id long, baseline_id long, requested_at timestamp, baseline_energy double"
    t = dt.datetime(2026, 3, 1)
    save_baselines(spark, spark.createDataFrame([(1, 10, t, 2.0), (2, 11, t, None)], schema), store)
    save_baselines(spark, spark.createDataFrame([(1, 12, t + dt.timedelta(hours=1), 3.0), (1, 9, t - dt.timedelta(hours=1), 9.0)], schema), store)
    assert [(r.device_id, r.baseline_id, r.baseline_energy) for r in load_baselines(spark, store).collect()] == [(1, 12, 3.0)]


def test_union_fills_missing_channels(spark):
    four = spark.createDataFrame([("h30hz0.csv", 0, 1.0, 2.0, 3.0, 4.0)], "file_path string, row_in_file long, a1 double, a2 double, a3 double, a4 double")
    three = spark.createDataFrame([(5.0, 6.0, 7.0, "b30hz10.csv", 0)], "a1 double, a2 double, a3 double, file_path string, row_in_file long")
    got = {r.file_path: r.a4 for r in union_recordings(four, three).collect()}
    assert got == {"h30hz0.csv": 4.0, "b30hz10.csv": None}
