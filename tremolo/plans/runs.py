"""Jobs over recorded comparison runs and the requests they ran under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.operators import runs as rn
from tremolo.plans.models import model_request_resolution
from tremolo.sources.tables import read_table


def run_latency_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per run: both elapsed times and how many times slower the spiking side was."""
    return rn.latency_ratio(read_table(spark, root, "inference_runs"))


def inference_failures(spark: SparkSession, root: str) -> DataFrame:
    """Daily runs per device and how many failed on either side."""
    return rn.failures_per_day(read_table(spark, root, "inference_runs"))


def model_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each checkpoint file was requested, whether it exists, and runs under it."""
    return rn.request_counts(model_request_resolution(spark, root), read_table(spark, root, "inference_runs"))


def run_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate run-time quantiles of both sides per requested checkpoint file."""
    resolved = model_request_resolution(spark, root).select("request_id", "model_file")
    runs = rn.distinct_runs(read_table(spark, root, "inference_runs"))
    # Runs without a request have no file; joined, they would all meet in one task.
    without = runs.where(F.col("request_id").isNull()).withColumn("model_file", F.lit(None).cast("string"))
    with_file = runs.where(F.col("request_id").isNotNull()).join(resolved, "request_id", "left")
    return rn.latency_quantiles(with_file.unionByName(without))


def run_power_during(spark: SparkSession, root: str) -> DataFrame:
    """Mean board and host power logged while each comparison run was executing."""
    from tremolo.plans.telemetry import energy_log

    return rn.power_during(read_table(spark, root, "inference_runs"), energy_log(spark, root))


def run_energy_integral(spark: SparkSession, root: str) -> DataFrame:
    """Board and host energy of each metered comparison run, beside the mean of the logged values."""
    return rn.energy_during(read_table(spark, root, "metered_runs"), read_table(spark, root, "metered_power"))
