"""Parsing of host power-sampler logs."""

from __future__ import annotations

import datetime as dt

from tremolo.sources.power_logs import extract_samples

# Made up for the test: two samples in one second, a missing GPU line, a combined figure
# above the sum, then a block cut off mid-line.
LOG = """Machine model: Test1,1
Boot time: Wed Jan  8 00:00:00 2025 +0100

*** Sampled system activity (Wed Jan  8 01:02:03 2025 +0100) (100.25ms elapsed) ***
CPU 0 frequency: 1000 MHz
CPU Power: 5000 mW
GPU Power: 100 mW
ANE Power: 0 mW
Combined Power (CPU + GPU + ANE): 5101 mW

*** Sampled system activity (Wed Jan  8 01:02:03 2025 +0100) (99.5ms elapsed) ***
CPU Power: 4000 mW
ANE Power: 0 mW
Combined Power (CPU + GPU + ANE): 4000 mW

*** Sampled system activity (Thu Jan 16 23:59:59 2025 -0700) (101.00ms elapsed) ***
CPU Power: 30"""


def test_blocks_are_parsed_in_text_order(spark):
    logs = spark.createDataFrame([(1, 9, LOG), (2, 9, "no samples here")], "log_id long, device_id long, body string")
    rows = sorted(extract_samples(logs, ["log_id", "device_id"]).collect(), key=lambda r: (r.log_id, r.block_no))
    assert [r.block_no for r in rows] == [1, 2, 3] and {r.log_id for r in rows} == {1}
    assert rows[0].ts == dt.datetime(2025, 1, 8, 0, 2, 3) and rows[1].ts == rows[0].ts
    assert rows[0].elapsed_ms == 100.25 and rows[1].elapsed_ms == 99.5
    assert (rows[0].cpu_mw, rows[0].gpu_mw, rows[0].ane_mw, rows[0].combined_mw) == (5000.0, 100.0, 0.0, 5101.0)
    assert rows[1].gpu_mw is None and rows[1].cpu_mw == 4000.0
    assert rows[2].ts == dt.datetime(2025, 1, 17, 6, 59, 59) and rows[2].cpu_mw is None
