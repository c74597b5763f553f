"""Window features equal a plain Python computation for random recording trees and partitionings."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tremolo.operators import features as feat

NAMES = ["a/h30hz0.csv", "b/h30hz0.csv", "b30hz10.txt", "x/b30hz10.csv", "notes.txt"]


def _moments(x: list):
    if any(v is None for v in x):
        return [None] * 5
    a = np.array(x, dtype=float)
    mean = a.mean()
    d = a - mean
    m2 = (d * d).mean()
    if a.min() == a.max():
        return [mean, 0.0, None, None, 0.0]
    return [mean, math.sqrt(m2), (d ** 4).mean() / m2 ** 2 - 3, (d ** 3).mean() / m2 ** 1.5, 0.0]


def _expected(files: dict[str, list]):
    series: dict[tuple, list] = {}
    for path in sorted(files):
        name = path.rsplit("/", 1)[-1]
        if name[0] not in "hb":
            continue
        key = (name[0], int(name[5:].split(".")[0]))
        series.setdefault(key, []).extend(files[path])
    out = {}
    for (state, load), rows in series.items():
        for w in range((len(rows) - 1) // 300 if rows else 0):
            chunk = rows[w * 300:(w + 1) * 300]
            feats = [float(load)]
            for ch in range(3):
                feats += _moments([r[ch] for r in chunk])
            out[(state, load, w)] = feats
    return out


value = st.one_of(st.none(), st.floats(-5, 5, allow_nan=False), st.just(1.0))
line = st.tuples(value, value, value)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(
    lengths=st.lists(st.integers(0, 650), min_size=len(NAMES), max_size=len(NAMES)),
    null_rate=st.sampled_from([0.0, 0.001, 0.02]),
    parts=st.integers(1, 6),
    seed=st.integers(0, 1000),
)
def test_window_features_match_python(spark, lengths, null_rate, parts, seed):
    rng = np.random.default_rng(seed)
    files = {}
    for name, n in zip(NAMES, lengths):
        vals = rng.normal(size=(n, 3)).round(3)
        rows = [[None if rng.random() < null_rate else float(v) for v in r] for r in vals]
        if n > 320 and seed % 2:
            for r in rows[0:300]:
                r[1] = 0.25  # a constant stretch in channel a2
        files[name] = rows
    data = [(p, i, *r, 0.0) for p, rows in files.items() for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "file_path string, row_in_file long, a1 double, a2 double, a3 double, a4 double")
    got = {(r.state, r.load, r.window_id): [r[f"f{k}"] for k in range(16)]
           for r in feat.raw_window_features(feat.accepted_recordings(df.repartition(parts))).collect()}
    want = _expected(files)
    assert set(got) == set(want)
    for key, feats in want.items():
        for a, b in zip(got[key], feats):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, a, b)
