"""Split sizes, encodings and draws of the example sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tremolo.functions.arrays import argmax_class, one_hot, scale_to_int, spike_readout
from tremolo.operators import datasets as ds


@pytest.mark.parametrize("n, sizes", [(10, (7, 1, 2)), (18, (12, 1, 5)), (90, (62, 9, 19)), (198, (138, 19, 41))])
def test_split_sizes_are_exact_under_any_partitioning(spark, n, sizes):
    windows = spark.range(n).select(F.lit("h").alias("state"), F.lit(0).alias("load"), F.col("id").alias("window_id"))
    for parts in (1, 4):
        split = ds.assign_split(ds.seeded_shuffle(windows.repartition(parts)))
        counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        assert (counts.get("train", 0), counts.get("val", 0), counts.get("test", 0)) == sizes
        assert split.select("position").distinct().count() == n


def test_split_size_per_mode(spark):
    df = spark.createDataFrame([(m,) for m in ("train", "val", "test", "all", "live", "other")], "mode string")
    got = {r.mode: r.n for r in df.select("mode", ds.split_size(F.col("mode"), F.lit(90)).alias("n")).collect()}
    assert got == {"train": 62, "val": 9, "test": 19, "all": 90, "live": 90, "other": 90}


def test_spike_inputs_truncate_single_precision_values(spark):
    df = spark.createDataFrame([([0.35, 0.29, 0.07, -0.019, None],)], "f array<float>")
    assert df.select(scale_to_int("f").alias("s")).first().s == [34, 28, 7, -1, None]


def test_argmax_first_wins_a_tie_and_readout(spark):
    df = spark.createDataFrame([([0.0, 0.0], [[5, 6], [1, 0]]), ([0.2, 0.9], [[1, 1]])], "s array<double>, r array<array<bigint>>")
    last_step, last_value = spike_readout("r")
    rows = df.select(argmax_class("s").alias("c"), last_step.alias("ls"), last_value.alias("lv")).collect()
    assert [r.c for r in rows] == [0, 1]
    assert rows[0].ls == [1, 0] and rows[0].lv == 0


def test_one_hot_targets(spark):
    df = spark.createDataFrame([(0,), (1,)], "label int")
    assert [r.t for r in df.select(one_hot("label").alias("t")).orderBy("label").collect()] == [[1, 0], [0, 1]]


def test_draw_is_reproducible_distinct_and_seed_dependent(spark):
    rows = spark.range(200).select(F.lit("b").alias("state"), F.lit(10).alias("load"), F.col("id").alias("window_id"))
    first = [(r.window_id, r.draw) for r in ds.draw_rows(rows.repartition(3)).collect()]
    again = [(r.window_id, r.draw) for r in ds.draw_rows(rows.repartition(7)).collect()]
    other = [(r.window_id, r.draw) for r in ds.draw_rows(rows, seed=42).collect()]
    assert sorted(first, key=lambda x: x[1]) == sorted(again, key=lambda x: x[1])
    assert len({w for w, _ in first}) == 10 and sorted(d for _, d in first) == list(range(1, 11))
    assert sorted(first) != sorted(other)
    assert ds.draw_rows(rows.limit(4)).count() == 4
