"""Telemetry operators on small rows, and the as-of and running-max operators against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tremolo.operators import runs as rn
from tremolo.operators import telemetry as tel
from tremolo.operators.asof import asof_latest, running_max_before
from tremolo.plans.telemetry import measure_baselines

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_board_power_per_second(spark):
    rows = [
        (1, 1, ts(0.1), "core", 0.001), (1, 2, ts(0.2), "core", 0.003), (1, 3, ts(0.3), "io", 0.0005),
        (1, 3, ts(0.3), "io", 0.0005),  # the same event delivered twice
        (1, 4, ts(0.4), "pll", 9.0), (1, 5, ts(1.5), "core", 0.002), (1, 6, ts(1.6), "io", None),
    ]
    df = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, channel string, value double")
    got = {r.window_start: r for r in tel.board_power_per_second(df).collect()}
    first = got[ts(0)]
    assert (first.n_core, first.n_io) == (2, 1) and first.value == pytest.approx(0.25)
    second = got[ts(1)]
    assert (second.n_core, second.n_io, second.value) == (1, 0, None)


def test_host_rows_skip_failed_and_repeated_readings(spark):
    rows = [(1, 1, ts(0), 1e-6, 2e-6), (1, 1, ts(0), 1e-6, 2e-6), (1, 2, ts(1), None, 1e-6), (1, 3, ts(2), 1e-6, None)]
    df = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, cpu double, gpu double")
    out = tel.host_energy_rows(df).collect()
    assert len(out) == 1 and out[0].value == pytest.approx(3.0) and out[0].source == "mac"


def test_latest_value_per_source_with_zero_for_silent_source(spark):
    schema = "device_id long, seq long, ts timestamp, source string, value double"
    log = spark.createDataFrame([(1, 1, ts(0), "xylo", 1.0), (1, 2, ts(1), "mac", 2.0), (1, 3, ts(2), "xylo", 3.0),
                                 (2, 1, ts(0), "xylo", 1.0), (3, 1, ts(0), "mac", 5.0), (3, 2, ts(1), "mac", None)], schema)
    got = {r.device_id: (r.xylo, r.mac) for r in tel.latest_by_source(log).collect()}
    assert got == {1: (3.0, 2.0), 2: (1.0, 0.0), 3: (0.0, None)}


def test_recent_points_keep_the_newest_distinct_seq(spark):
    seqs = list(range(1, 52))
    random.Random(1).shuffle(seqs)
    rows = [(7, s, ts(s), float(s)) for s in seqs] + [(7, 51, ts(51), 51.0), (8, 1, ts(1), 1.0)]
    df = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp, a1 double").repartition(4)
    out = tel.recent_points(df, ["device_id"]).collect()
    seven = sorted((r.seq, r.recency) for r in out if r.device_id == 7)
    assert [s for s, _ in seven] == list(range(2, 52))
    assert dict(seven)[51] == 1 and dict(seven)[2] == 50
    assert [r.seq for r in out if r.device_id == 8] == [1]


def test_latency_ratio_and_failures(spark):
    rows = [(1, 1, 10, ts(0), "1", 0.02, "0", 0.5), (1, 1, 10, ts(0), "1", 0.02, "0", 0.5),
            (2, None, 10, ts(1), "Error: no model", 0.0, "3", 0.25), (3, 2, 10, ts(86400), "0", None, "Error: x", 0.0)]
    df = spark.createDataFrame(rows, "run_id long, request_id long, device_id long, ts timestamp, ann_output string, "
                                     "ann_time double, snn_output string, snn_time double")
    ratio = {r.run_id: r.ratio for r in rn.latency_ratio(df).collect()}
    assert ratio == {1: 25.0, 2: None, 3: None}
    days = {r.day: (r.runs, r.ann_errors, r.snn_errors, r.clean) for r in rn.failures_per_day(df).collect()}
    assert days == {T0.date(): (2, 1, 0, 1), (T0 + dt.timedelta(days=1)).date(): (1, 0, 1, 0)}


def test_baseline_uses_the_next_five_complete_readings(spark):
    readings = [(1, k, ts(k), k * 1e-3 / 2, k * 1e-3 / 2) for k in range(1, 7)]
    readings += [(1, 0, ts(-5), 1.0, 1.0), (1, 7, ts(7), None, 1.0), (1, 3, ts(3), 1.5e-3, 1.5e-3)]
    host = spark.createDataFrame(readings, "device_id long, seq long, ts timestamp, cpu double, gpu double")
    reqs = spark.createDataFrame([(100, 1, ts(0.5)), (101, 1, ts(5.5)), (102, 2, ts(0))],
                                 "baseline_id long, device_id long, requested_at timestamp")
    got = {r.baseline_id: r for r in measure_baselines(reqs, host).collect()}
    assert got[100].readings == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0]) and got[100].baseline_energy == pytest.approx(3.0)
    assert got[101].n_readings == 1 and got[101].baseline_energy is None
    assert got[102].n_readings == 0 and got[102].readings == [] and got[102].baseline_energy is None


def test_asof_matches_brute_force_across_days(spark):
    rng = random.Random(11)
    right = []
    for dev in (1, 2):
        for seq in range(400):
            right.append((dev, seq, ts(rng.uniform(0, 5 * 86400)), rng.choice([None, rng.random()]), rng.random()))
    left = [(i, rng.choice([1, 2, 3]), ts(rng.uniform(-3600, 6 * 86400))) for i in range(300)]
    rdf = spark.createDataFrame(right, "device_id long, seq long, ts timestamp, x double, y double")
    ldf = spark.createDataFrame(left, "lid long, device_id long, at timestamp")
    for inclusive in (True, False):
        got = {r.lid: (r.x, r.y) for r in asof_latest(ldf, rdf, ["device_id"], "at", "ts", ["seq"], ["x", "y"], inclusive).collect()}
        for lid, dev, at in left:
            cands = sorted((r for r in right if r[0] == dev and (r[2] <= at if inclusive else r[2] < at)), key=lambda r: (r[2], r[1]))
            xs = [r[3] for r in cands if r[3] is not None]
            ys = [r[4] for r in cands]
            assert got[lid] == (xs[-1] if xs else None, ys[-1] if ys else None)


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(d, s, rng.random()) for d in (1, 2) for s in rng.sample(range(3000), 500)]
    df = spark.createDataFrame(rows, "device_id long, seq long, v double")
    got = {(r.device_id, r.seq): r.prev for r in running_max_before(df, ["device_id"], "seq", F.col("v"), "prev", 128).collect()}
    for d, s, _ in rows:
        earlier = [v for dd, ss, v in rows if dd == d and ss < s]
        assert got[(d, s)] == (max(earlier) if earlier else None)


def test_lateness_counts_repeats_and_late_events(spark):
    rows = [(1, 1, ts(10)), (1, 2, ts(5)), (1, 2, ts(5)), (1, 3, ts(20)), (1, 4, ts(30))]
    df = spark.createDataFrame(rows, "device_id long, seq long, ts timestamp")
    r = tel.arrival_lateness(df).first()
    assert (r.n_events, r.n_repeats, r.n_late, r.max_lateness_s) == (4, 1, 1, 5.0)


def test_quantiles_stay_within_the_rank_tolerance(spark, sf_small):
    from tremolo.plans.telemetry import energy_log

    log = energy_log(spark, sf_small)
    exact = {}
    for r in tel.distinct_rows(log).where("value is not null").collect():
        exact.setdefault((r.device_id, r.source), []).append(r.value)
    for r in tel.value_quantiles(log).collect():
        vals = sorted(exact[(r.device_id, r.source)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_days_and_hours_are_utc_whatever_the_session_zone(spark):
    from tremolo.plans.telemetry import tick_grid

    rows = [(1, None, 10, dt.datetime(2026, 3, 1, 23, 50), "0", 0.1, "Error: x", 0.0),
            (2, None, 10, dt.datetime(2026, 3, 2, 0, 10), "0", 0.1, "1", 0.2)]
    runs = spark.createDataFrame(rows, "run_id long, request_id long, device_id long, ts timestamp, ann_output string, "
                                       "ann_time double, snn_output string, snn_time double")
    log = spark.createDataFrame([(1, 1, dt.datetime(2026, 3, 29, 0, 59, 58), "xylo", 1.0),
                                 (1, 2, dt.datetime(2026, 3, 29, 1, 0, 1, 500000), "mac", 2.0)],
                                "device_id long, seq long, ts timestamp, source string, value double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = sorted((str(r.day), r.runs) for r in rn.failures_per_day(runs).collect())
            assert days == [("2026-03-01", 1), ("2026-03-02", 1)], zone
            ticks = [r.tick for r in tick_grid(log).orderBy("tick").collect()]
            assert len(ticks) == 4 and len(set(ticks)) == 4, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_power_during_runs_matches_brute_force(spark):
    rng = random.Random(9)
    log = [(d, s, ts(rng.uniform(0, 30)), rng.choice(["xylo", "mac"]), rng.choice([None, rng.random()]))
           for d in (1, 2) for s in range(300)]
    log += log[:5]  # rows appended twice
    runs = [(i, None, rng.choice([1, 2, 3]), ts(rng.uniform(0, 32)), "0", rng.uniform(0, 0.5), "1", rng.choice([None, rng.uniform(0, 3)]))
            for i in range(60)]
    ldf = spark.createDataFrame(log, "device_id long, seq long, ts timestamp, source string, value double")
    rdf = spark.createDataFrame(runs, "run_id long, request_id long, device_id long, ts timestamp, ann_output string, "
                                      "ann_time double, snn_output string, snn_time double")
    got = {r.run_id: r for r in rn.power_during(rdf, ldf).collect()}
    once = {(d, s): (t, src, v) for d, s, t, src, v in log}
    for run_id, _, dev, end, _, ann, _, snn in runs:
        end_us = int((end - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        start_us = end_us - int((ann + (snn or 0.0)) * 1_000_000)
        inside = [(src, v) for (d, _), (t, src, v) in once.items()
                  if d == dev and v is not None and start_us <= int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) <= end_us]
        for source in ("xylo", "mac"):
            vals = [v for s_, v in inside if s_ == source]
            assert got[run_id][f"n_{source}"] == len(vals)
            assert got[run_id][f"mean_{source}"] == (pytest.approx(sum(vals) / len(vals)) if vals else None)


def test_energy_log_ingest_adds_nothing_when_run_again(spark, sf_small):
    import os
    import tempfile

    from tremolo.plans.telemetry import board_power_per_second, energy_log_ingest, host_energy_rows

    path = os.path.join(tempfile.mkdtemp(prefix="tremolo-test-ingest-"), "log")
    first = energy_log_ingest(spark, sf_small, path).count()
    again = energy_log_ingest(spark, sf_small, path).count()
    expected = board_power_per_second(spark, sf_small).count() + host_energy_rows(spark, sf_small).count()
    assert first == again == expected
