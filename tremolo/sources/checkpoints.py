"""Model checkpoint files: a folder of one-line JSON files, written, and read as ``file_name, body`` rows."""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.functions.names import file_name


def read_checkpoint_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Every checkpoint file under ``path``, each read whole, as ``file_name, body``.

    The result has the shape of the checkpoint table, so validation, flattening and
    scoring apply unchanged.
    """
    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(path)
    )
    return raw.select(file_name(F.col("_metadata.file_path")).alias("file_name"), F.col("value").alias("body"))


def checkpoint_text(layers: Mapping[str, Mapping[str, object]]) -> str:
    """One-line JSON of ``{index}_{kind}`` layers; every parameter but None is JSON text of its own."""

    def text(value):
        return None if value is None else json.dumps(value.tolist() if isinstance(value, np.ndarray) else value)

    return json.dumps({layer: {name: text(v) for name, v in params.items()} for layer, params in layers.items()})


def write_checkpoint_file(spark: SparkSession, folder: str, name: str, layers: Mapping[str, Mapping[str, object]]) -> str:
    """Write a checkpoint as ``folder/name``, replacing an earlier one; any file system that Spark knows."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(checkpoint_text(layers).encode()))
    finally:
        out.close()
    return path.toString()
