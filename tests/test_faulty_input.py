"""Faults in real input that must not stop or falsify a job. All inputs are made up for the tests."""

from __future__ import annotations

import json

from tremolo.operators import models as mdl
from tremolo.operators import scoring as sc
from tremolo.plans.store import input_version
from tremolo.sources.energy_log import ingest_rows, scan_ingested
from tremolo.sources.power_logs import extract_samples


def test_checkpoint_bodies_must_be_one_json_value(spark):
    empty = json.dumps({"0_Linear": {"weight": "[]"}})
    bodies = {"trailing": '{"a": "1"} x', "single": "{'a': '1'}", "cut": '{"a": ', "array": "[1,2]", "number": "5",
              "object": "{}", "two": "{},{}", "empty": empty, "null": None}
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = {r["file_name"]: r for r in mdl.validate_checkpoints(files).collect()}
    assert {k for k, r in got.items() if r["parses"]} == {"array", "number", "object", "empty"}
    assert not any(r["valid"] for r in got.values())
    assert got["empty"]["shapes_chain"] is False and got["cut"]["n_layers"] is None


def test_power_log_blocks_begin_at_lines(spark):
    head = "*** Sampled system activity (Mon Mar  2 10:00:0{} 2026 +0000) (100.00ms elapsed) ***"
    bad = "*** Sampled system activity (Mon Feb 31 10:00:00 2026 +0000) (100.00ms elapsed) ***"
    body = "\n".join(["intro", head.format(1), "note: " + head.format(2), "CPU Power: 7 mW", bad, "CPU Power: 9 mW"])
    rows = extract_samples(spark.createDataFrame([(1, body)], "log_id long, body string"), ["log_id"]).collect()
    assert [(r["block_no"], r["cpu_mw"], r["ts"] is None) for r in rows] == [(1, 7.0, False), (2, 9.0, True)]


def test_corrected_seconds_replace_logged_ones(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(1, e, "xylo", v) for e, v in values], "device_id long, entry long, source string, value double"
                                     ).selectExpr("*", "timestamp_seconds(1772445600 + entry) AS ts")

    path = str(tmp_path / "log")
    for batch in (rows((1, 5.0), (2, 6.0)), rows((1, 5.0), (2, 7.0), (3, None)), rows((1, 5.0), (2, 7.0), (3, None))):
        ingest_rows(spark, path, batch)
    assert sorted(r["value"] or 0 for r in scan_ingested(spark, path).collect()) == [0, 5.0, 7.0]
    assert spark.read.parquet(path).count() == 4


def test_replaced_nested_file_changes_the_input_version(spark, tmp_path):
    nested = tmp_path / "in" / "deep"
    nested.mkdir(parents=True)
    (nested / "a").write_text("one")
    before = input_version(spark, [str(tmp_path / "in")])
    assert before == input_version(spark, [str(tmp_path / "in")])
    (nested / "b").write_text("two")
    assert before != input_version(spark, [str(tmp_path / "in")])


def test_checkpoints_are_scored_in_groups(spark):
    params = spark.createDataFrame([(m, i) for m in "abcd" for i in range(3 if m != "c" else 9)], "model_id string, i int")
    assert sc.network_groups(params, 6) == [["a", "b"], ["c"], ["d"]]
    assert sc.network_groups(params.where("i < 0")) == []
