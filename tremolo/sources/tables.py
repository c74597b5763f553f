"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremolo.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``{root}/{name}.parquet`` with the declared schema, so columns and types never drift.

    Parquet scans keep filter pushdown and column pruning: only the columns a job uses
    are read.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
