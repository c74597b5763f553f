"""The idle-baseline store: one current baseline per device, replaced by each measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.operators.joins import materialize
from tremolo.session import path_exists

BASELINE_STORE_SCHEMA = "device_id bigint, baseline_id bigint, requested_at timestamp, baseline_energy double"


def current_per_device(measured: DataFrame) -> DataFrame:
    """Each device's latest successful measurement: greatest ``requested_at``, then ``baseline_id``."""
    ok = measured.where(F.col("baseline_energy").isNotNull())
    latest = F.max(F.struct("requested_at", "baseline_id", "baseline_energy")).alias("b")
    return ok.groupBy("device_id").agg(latest).select(
        "device_id", "b.baseline_id", "b.requested_at", "b.baseline_energy"
    )


def save_baselines(spark: SparkSession, measured: DataFrame, path: str) -> None:
    """Merge new measurements into the store, keeping one (the latest) baseline per device."""
    fresh = measured.select("device_id", "baseline_id", "requested_at", "baseline_energy")
    if path_exists(spark, path):
        stored = spark.read.schema(BASELINE_STORE_SCHEMA).parquet(path)
        # Materialize before overwriting the folder this plan reads from.
        fresh = materialize(stored.unionByName(fresh))
    current_per_device(fresh).write.mode("overwrite").parquet(path)


def load_baselines(spark: SparkSession, path: str) -> DataFrame:
    """The stored baselines; a store that does not exist yet reads as no rows, not an error."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], BASELINE_STORE_SCHEMA)
    return spark.read.schema(BASELINE_STORE_SCHEMA).parquet(path)
