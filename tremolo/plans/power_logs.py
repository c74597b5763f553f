"""Jobs over collected host power-sampler logs (``power_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.operators.telemetry import MAC
from tremolo.sources.power_logs import extract_samples
from tremolo.sources.tables import read_table


def power_log_extract(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample block: time in UTC, elapsed ms, CPU, GPU, ANE and combined mW."""
    logs = read_table(spark, root, "power_logs")
    return extract_samples(logs, ["log_id", "device_id"]).select(
        "log_id", "block_no", "device_id", "ts", "elapsed_ms", "cpu_mw", "gpu_mw", "ane_mw", "combined_mw"
    )


def power_log_energy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Host energy rows from parsed samples, already in mW (scale 1)."""
    s = power_log_extract(spark, root).where(F.col("cpu_mw").isNotNull() & F.col("gpu_mw").isNotNull())
    return s.select("log_id", "block_no", "device_id", "ts", F.lit(MAC).alias("source"),
                    (F.col("cpu_mw") + F.col("gpu_mw")).alias("value"))


def power_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log: samples, time range, mean power, missing GPU lines, cut-off end, mismatches."""
    samples = power_log_extract(spark, root)
    all4 = F.col("cpu_mw").isNotNull() & F.col("gpu_mw").isNotNull() & F.col("ane_mw").isNotNull() & F.col("combined_mw").isNotNull()
    mismatch = all4 & (F.col("combined_mw") != F.col("cpu_mw") + F.col("gpu_mw") + F.col("ane_mw"))
    per_log = samples.groupBy("log_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_blocks"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("cpu_mw").alias("mean_cpu_mw"), F.avg("gpu_mw").alias("mean_gpu_mw"),
        F.count(F.when(F.col("gpu_mw").isNull(), 1)).cast("int").alias("missing_gpu"),
        F.max_by(F.col("cpu_mw").isNull(), "block_no").alias("cut_off"),
        F.count(F.when(mismatch, 1)).cast("int").alias("mismatched"),
    )
    logs = read_table(spark, root, "power_logs").select("log_id", "device_id")
    return logs.join(per_log, "log_id", "left").select(
        "log_id", "device_id", F.coalesce("n_blocks", F.lit(0)).alias("n_blocks"), "first_ts", "last_ts",
        "mean_cpu_mw", "mean_gpu_mw", "missing_gpu", "cut_off", "mismatched",
    )


