"""Recording CSV trees and stored feature files read back exactly, also when files span many splits."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tremolo.sources.features import scan_features, write_features


def _write(root: str, rel: str, header: str, lines: list[str]) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join([header, *lines]) + "\n")


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feature_file_round_trip(spark, small_splits):
    cols = [F.col("id").cast("double").alias(f"f{k}") if k != 3 else F.lit(None).cast("double").alias("f3") for k in range(16)]
    df = spark.range(400).select(*cols, (F.col("id") % 2).cast("int").alias("label"))
    path = os.path.join(tempfile.mkdtemp(prefix="tremolo-test-feat-"), "features")
    write_features(df.coalesce(1), path, fmt="csv")
    got = scan_features(spark, path).orderBy("row_no").collect()
    assert [r.row_no for r in got] == list(range(400))
    assert all(r.f0 == r.row_no and r.f3 is None and r.label == r.row_no % 2 for r in got)
