"""The energy log: an append-only table of ``(device_id, seq, ts, source, value)`` rows.

Two monitors append to it. ``append_energy_log`` adds rows; ``merge_energy_batch`` adds
only rows whose ``(device_id, seq)`` the table does not hold yet, so a batch delivered
twice changes nothing. The table is partitioned by UTC day of ``ts``: a repeated row has
the same ``ts`` as its original, so the key lookup only reads the days from a batch's first
to its last, not the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.functions.time import utc_day
from tremolo.schemas import ENERGY_LOG, ENERGY_LOG_CSV
from tremolo.session import path_exists

LOG_COLUMNS = ["device_id", "seq", "ts", "source", "value"]


def scan_energy_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the log with its declared schema; a missing or empty log is an empty table.

    ``fmt="csv"`` reads the monitors' headerless ``value,source`` text form of one log
    file and numbers its lines as ``seq`` (append order).
    """
    schema = ENERGY_LOG_CSV if fmt == "csv" else ENERGY_LOG
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("seq", F.lit(None).cast("long")) if fmt == "csv" else empty
    if fmt == "csv":
        from tremolo.sources.recordings import index_lines

        lines = spark.read.schema(schema).option("header", False).csv(path).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block")
        )
        # The append position of each line: 1 for the first line of the log.
        return index_lines(lines, "_file", "seq").select((F.col("seq") + 1).alias("seq"), "value", "source")
    return spark.read.schema(ENERGY_LOG).parquet(path).select(*LOG_COLUMNS)


def append_energy_log(df: DataFrame, path: str) -> None:
    """Append rows to the log, never overwriting it."""
    df.select(*LOG_COLUMNS).withColumn("day", utc_day("ts")).write.mode("append").partitionBy("day").parquet(path)


def _same_days(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The stored rows from the first to the last day of ``rows``; other days' folders are not read."""
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    return stored.where(F.col("day").between(F.lit(first), F.lit(last)))


def merge_energy_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Insert the batch's unseen ``(device_id, seq)`` keys; existing keys stay unchanged."""
    rows = batch.select(*LOG_COLUMNS).dropDuplicates(["device_id", "seq"]).withColumn("day", utc_day("ts"))
    if path_exists(spark, path):
        stored = _same_days(spark.read.parquet(path), rows).select("device_id", "seq", "day")
        rows = rows.join(stored, ["device_id", "seq", "day"], "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(path)


INGEST_KEY = ["source", "device_id", "entry", "day"]


def _newest(log: DataFrame) -> DataFrame:
    """The latest version of every logged value."""
    latest = F.max_by(F.struct("ts", "value", "version"), "version").alias("latest")
    return log.groupBy(*INGEST_KEY).agg(latest).select(*INGEST_KEY, "latest.*")


def ingest_rows(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append monitor rows ``device_id, ts, source, value, entry`` exactly once.

    ``entry`` identifies a row within its source and device (the reading's ``seq``, or the
    board window's start). A key that the log holds with the same value is skipped, so the
    committed log itself records progress and a rerun adds only what is missing. A value that
    changed, such as a second that gained late events, is appended as the key's next version.
    """
    fresh = rows.withColumn("day", utc_day("ts")).dropDuplicates(INGEST_KEY).withColumn("version", F.lit(0))
    if path_exists(spark, path):
        old = _newest(_same_days(spark.read.parquet(path), fresh)).select(
            *INGEST_KEY, F.col("value").alias("_value"), F.col("version").alias("_version")
        )
        fresh = fresh.join(old, INGEST_KEY, "left").where(
            F.col("_version").isNull() | ~F.col("value").eqNullSafe(F.col("_value"))
        ).withColumn("version", F.coalesce(F.col("_version") + 1, F.lit(0)))
    fresh.select("device_id", "ts", "source", "value", "entry", "version", "day").write.mode("append").partitionBy(
        "day"
    ).parquet(path)


def scan_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested log's rows, the newest version of each: ``device_id, ts, source, value``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "device_id bigint, ts timestamp, source string, value double")
    return _newest(spark.read.parquet(path)).select("device_id", "ts", "source", "value")
