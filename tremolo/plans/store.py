"""Stored intermediate tables, built once per input version and reused by later jobs.

The feature table, the example splits and the checkpoint parameter table are inputs to
many jobs. Each is written to the shared checkpoint folder once per input version (the
input files' paths, sizes and modification times) and read back by every job that needs it,
instead of being recomputed per job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tremolo.session import path_exists, scratch_path


def input_version(spark: SparkSession, paths: Sequence[str]) -> tuple:
    """Each input's path and a digest of its files' paths, lengths and times, through Hadoop's file system."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files, found = fs.listFiles(hpath, True), []
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        out.append((p, hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()))
    return tuple(out)


def reuse_or_build(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[str], None]) -> str:
    """Path of the stored table ``name`` for the current input version, building it if needed."""
    registry = spark.sparkContext.__dict__.setdefault("_tremolo_stored", {})
    key = (name, input_version(spark, inputs))
    path = registry.get(key)
    if path is not None and path_exists(spark, path):
        return path
    path = scratch_path(spark, name)
    build(path)
    registry[key] = path
    return path


def table_paths(root: str, *names: str) -> list[str]:
    return [f"{root.rstrip('/')}/{n}.parquet" for n in names]
