"""Copies of recordings, drift, run energy and positions with gaps, on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tremolo.operators import positions
from tremolo.operators.datasets import conv_inputs
from tremolo.operators.features import distribution_distance, recording_copies
from tremolo.operators.positions import sequence_positions
from tremolo.operators.runs import energy_during
from tremolo.plans import features
from tremolo.schemas import ENERGY_LOG, METERED_RUNS, VIBRATION_ROWS

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_copies_need_equal_readings_at_equal_rows(spark):
    files = {
        "a/h1": (9, [(0, 1.0, None), (1, 2.0, 3.0)]),
        "b/x": (5, [(1, 2.0, 3.0), (0, 1.0, None)]),
        "c/h1": (5, [(0, None, 1.0), (1, 2.0, 3.0)]),  # the missing reading is in the other channel
        "d/h1": (1, [(0, 1.0, None)]),
    }
    rows = [
        {"file_path": path, "row_in_file": i, "a1": a1, "a2": a2, "a3": 0.0, "a4": None, "file_modified": _at(landed)}
        for path, (landed, lines) in files.items() for i, a1, a2 in lines
    ]
    table = spark.createDataFrame([tuple(r[c] for c in VIBRATION_ROWS.fieldNames()) for r in rows], VIBRATION_ROWS)
    found = {r["file_path"]: tuple(r)[1:] for r in recording_copies(table).collect()}
    assert found == {"a/h1": (2, 2, "b/x"), "b/x": (2, 2, "b/x"), "c/h1": (2, 1, "c/h1"), "d/h1": (1, 1, "d/h1")}


def test_distance_between_distributions_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    one, two = rng.normal(0, 1, 700).round(2), rng.normal(0.4, 1, 300).round(2)
    left = spark.createDataFrame([(float(x), None) for x in one], "f1 double, f2 double")
    right = spark.createDataFrame([(float(x), 1.0) for x in two] + [(None, None)], "f1 double, f2 double")
    first, second = distribution_distance(left, right, ["f1", "f2"]).orderBy("feature").collect()
    expected = max(abs((one <= x).mean() - (two <= x).mean()) for x in np.concatenate([one, two]))
    assert tuple(first)[:3] == (1, 700, 300) and first["distance"] == pytest.approx(expected, abs=1e-12)
    assert tuple(second) == (2, 0, 300, None)


def test_energy_of_a_run_counts_parts_of_seconds(spark):
    log = [(1, 1, _at(0.5), "xylo", 2.0), (1, 2, _at(2), "xylo", 4.0), (1, 3, _at(3.2), "mac", 10.0), (1, 2, _at(2), "xylo", 4.0)]
    runs = [
        (1, 1, _at(3.5), 1.0, 2.25),  # three quarters of a second at 2, a second and a half at 4
        (2, 1, _at(100), None, 1.0),  # after the last reading
        (3, 1, _at(2), None, 0.0),
        (4, 2, _at(2), 1.0, 1.0),  # a device without readings
    ]
    found = {
        r["run_id"]: tuple(r)[2:]
        for r in energy_during(spark.createDataFrame(runs, METERED_RUNS), spark.createDataFrame(log, ENERGY_LOG)).collect()
    }
    assert found[1] == pytest.approx((2.25, 7.5, 0.0, 4.0, 10.0))
    assert found[2][1:] == found[3][1:] == found[4][1:] == (None,) * 4


def test_one_gap_shuffles_only_its_own_block(spark):
    rows = [(g, s) for g in range(5) for s in range(40) if (g, s) != (3, 7)]
    df = spark.createDataFrame(rows, "g int, s long")
    positioned = sequence_positions(df, ["g"], ["g"], ["s"], "s")
    found = {(r["g"], r["s"]): (r["pos"], r["group_rows"]) for r in positioned.collect()}
    assert found == {(g, s): (s - (g == 3 and s > 7), 40 - (g == 3)) for g, s in rows}


def test_convolution_inputs_have_a_channel_axis(spark):
    schema = "state string, load int, window_id long, split string, features array<float>, target array<long>"
    row = conv_inputs(spark.createDataFrame([("h", 0, 1, "val", [1.0, None], [1, 0])], schema), steps=3).first()
    assert row["sample"] == [[1.0, None]] and row["spike_sample"] == [[[1.0, None]]] * 3 and row["split"] == "val"
