"""Hand-computed cases for recording tagging, windows, statistics and standardization."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tremolo.operators import features as feat
from tremolo.operators.positions import hashed_rank, sequence_positions

ROWS_SCHEMA = "file_path string, row_in_file long, a1 double, a2 double, a3 double, a4 double"


def _rows(spark, files: dict[str, list[tuple]]):
    data = [(path, i, *vals) for path, lines in files.items() for i, vals in enumerate(lines)]
    return spark.createDataFrame(data, ROWS_SCHEMA)


def test_names_pick_recordings_and_loads(spark):
    one = [(1.0, 2.0, 3.0, 4.0)]
    rows = _rows(spark, {"h30hz0.csv": one, "sub/b30hz90.txt": one, "notes.txt": one, "H30hz0.csv": one,
                         "x/h30Hz40.CSV": one, "b25hz0.dat": one})
    got = {(r.file_path, r.state, r.load) for r in feat.accepted_recordings(rows).collect()}
    assert got == {("h30hz0.csv", "h", 0), ("sub/b30hz90.txt", "b", 90), ("x/h30Hz40.CSV", "h", 40), ("b25hz0.dat", "b", 0)}


def test_accepted_name_without_integer_load_fails(spark):
    rows = _rows(spark, {"h30hzXY.csv": [(1.0, 2.0, 3.0, 4.0)]})
    with pytest.raises(Exception, match="no integer load"):
        feat.accepted_recordings(rows).collect()


def test_audit_reports_bad_names_without_failing(spark):
    rows = _rows(spark, {"h30hzXY.csv": [(1.0, None, 3.0, None)], "notes.txt": [(1.0, 2.0, 3.0, 4.0)]})
    got = {r.file_path: r for r in feat.recording_file_audit(rows.withColumn("file_modified", F.current_timestamp())).collect()}
    assert got["h30hzXY.csv"].accepted and got["h30hzXY.csv"].load is None
    assert got["h30hzXY.csv"].null_a2 == 1 and got["h30hzXY.csv"].three_channel
    assert not got["notes.txt"].accepted and got["notes.txt"].state is None


@pytest.mark.parametrize("n, windows", [(299, 0), (300, 0), (301, 1), (600, 1), (601, 2), (900, 2)])
def test_last_window_is_always_dropped(spark, n, windows):
    rows = _rows(spark, {"h30hz10.csv": [(float(i), 0.0, 0.0, 0.0) for i in range(n)]})
    kept = feat.raw_window_features(feat.accepted_recordings(rows))
    assert kept.count() == windows
    counts = feat.series_window_counts(feat.accepted_recordings(rows)).first()
    assert counts.n_windows == windows and counts.n_rows == n


def test_window_spans_two_files_of_a_series(spark):
    a = [(float(i), 1.0, 1.0, 1.0) for i in range(200)]
    b = [(float(200 + i), 1.0, 1.0, 1.0) for i in range(200)]
    rows = _rows(spark, {"r2/h30hz10.csv": b, "r1/h30hz10.csv": a})
    out = feat.raw_window_features(feat.accepted_recordings(rows)).collect()
    assert len(out) == 1
    assert out[0].f1 == pytest.approx(149.5)  # rows 0..299 in path order: all of r1, then 100 of r2


def _stats(spark, values, partitions=3):
    rows = _rows(spark, {"h30hz0.csv": [(v, 0.0, 0.0, 0.0) for v in values]}).repartition(partitions)
    return feat.window_stats(rows.withColumn("k", F.lit(1)), ["k"], ["a1"]).first()


def test_moments_of_a_short_window(spark):
    s = _stats(spark, [1.0, 2.0, 3.0, 4.0, 10.0])
    assert s.a1_mean == pytest.approx(4.0)
    assert s.a1_std == pytest.approx(3.162278, abs=1e-6)
    assert s.a1_kurtosis == pytest.approx(-0.212, abs=1e-9)
    assert s.a1_skew == pytest.approx(1.138420, abs=1e-6)
    assert s.a1_moment1 == 0.0


def test_moments_of_a_ramp(spark):
    s = _stats(spark, [float(i) for i in range(300)])
    assert s.a1_mean == pytest.approx(149.5)
    assert s.a1_std == pytest.approx(86.602059, abs=1e-6)
    assert s.a1_kurtosis == pytest.approx(-1.200027, abs=1e-6)
    assert s.a1_skew == pytest.approx(0.0, abs=1e-12)


def test_constant_window_has_no_shape_statistics(spark):
    s = _stats(spark, [0.1] * 300, partitions=7)
    assert s.a1_std == 0.0 and s.a1_kurtosis is None and s.a1_skew is None


def test_null_reading_nulls_the_channel(spark):
    s = _stats(spark, [1.0, None, 3.0, 4.0])
    assert (s.a1_mean, s.a1_std, s.a1_kurtosis, s.a1_skew, s.a1_moment1) == (None,) * 5
    assert s.a1_n_null == 1


def test_standardize_adds_epsilon_to_the_deviation(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0)], "x double, y double")
    out = feat.standardize(df, feat.fit_scaler(df, ["x", "y"]), ["x", "y"]).orderBy("x").collect()
    assert out[0].x == pytest.approx(-1 / (1 + 1e-6)) and out[1].x == pytest.approx(1 / (1 + 1e-6))
    assert out[0].y == 0.0 and out[1].y == 0.0


def test_pivot_inverts_unpivot(spark):
    rows = _rows(spark, {"h30hz0.csv": [(1.0, None, 3.0, None), (5.0, 6.0, None, 8.0)]})
    long_form = feat.unpivot_channels(rows, ["file_path", "row_in_file"])
    assert long_form.count() == 8
    back = feat.pivot_channels(long_form, ["file_path", "row_in_file"]).select(rows.columns)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_pivot_groups_once(spark, capsys):
    """Grouping by sensor first would hold each sample once per channel."""
    rows = spark.createDataFrame([("f", 1, "a1", 2.0), ("f", 1, "a3", None)], "file_path string, i long, sensor string, reading double")
    wide = feat.pivot_channels(rows, ["file_path", "i"])
    wide.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [tuple(r) for r in wide.collect()] == [("f", 1, 2.0, None, None, None)]


def test_positions_match_a_global_rank_with_gaps_and_many_blocks(spark):
    rng = random.Random(3)
    data = []
    for g in range(3):
        ids = sorted(rng.sample(range(5000), 700))  # gaps in the order column
        data += [(g, f"f{rng.randint(0, 4)}", i) for i in ids]
    df = spark.createDataFrame(data, "g int, f string, o long").dropDuplicates(["g", "f", "o"])
    got = sequence_positions(df, ["g"], ["f", F.floor(F.col("o") / 64)], ["f", "o"], "o").collect()
    by_group: dict[int, list] = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        ordered = sorted(rows, key=lambda r: (r.f, r.o))
        assert [r.pos for r in ordered] == list(range(len(ordered)))
        assert all(r.group_rows == len(ordered) for r in ordered)


def test_hashed_rank_is_a_global_rank(spark):
    df = spark.range(3000).withColumn("h", F.md5(F.col("id").cast("string"))).repartition(5)
    got = sorted((r.h, r.position) for r in hashed_rank(df, "h", ["id"], bucket_chars=2).collect())
    assert [p for _, p in got] == list(range(3000))
    assert math.isclose(len(got), 3000)
