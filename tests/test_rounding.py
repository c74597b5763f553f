"""Rounding by the exact value of a double, against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tremolo.functions.rounding import round_exactly


@pytest.mark.parametrize("places", [2, 4])
def test_rounds_the_exact_value(spark, places):
    rng = random.Random(places)
    values = [0.37925, 0.03125, 0.125, -0.125, 0.0, 1e-320, 2.675, 1e30, 0.045]
    values += [(2 * rng.randrange(10**6) + 1) / (2 * 10**places) for _ in range(3000)]
    values += [rng.randrange(10**7) / 32 for _ in range(500)] + [rng.expovariate(1) for _ in range(3000)]
    step = Decimal(1).scaleb(-places)
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").select("v", round_exactly(F.col("v"), places).alias("r"))
    for v, r in rows.collect():
        if v is None:
            assert r is None
        elif v < 1e20:
            assert r == float(Decimal(v).quantize(step, ROUND_HALF_UP)), v


def test_latency_ratio_of_near_ties(spark):
    from tremolo.operators.runs import latency_ratio

    rows = spark.createDataFrame([(1, 0.37925, 0.03125), (2, 8.0, 1.0)], "run_id long, ann_time double, snn_time double")
    got = {r["run_id"]: r for r in latency_ratio(rows).collect()}
    assert (got[1]["ann_time"], got[1]["snn_time"], got[2]["ratio"]) == (0.3792, 0.0313, 0.13)
