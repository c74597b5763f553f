"""Declared schemas of every input table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VIBRATION_ROWS = _schema(
    ("file_path", StringType()), ("row_in_file", LongType()),
    ("a1", DoubleType()), ("a2", DoubleType()), ("a3", DoubleType()), ("a4", DoubleType()),
    ("file_modified", TimestampType()),
)
BOARD_POWER = _schema(
    ("device_id", LongType()), ("seq", LongType()), ("ts", TimestampType()),
    ("channel", StringType()), ("value", DoubleType()),
)
HOST_POWER = _schema(
    ("device_id", LongType()), ("seq", LongType()), ("ts", TimestampType()),
    ("cpu", DoubleType()), ("gpu", DoubleType()),
)
ENERGY_LOG = _schema(
    ("device_id", LongType()), ("seq", LongType()), ("ts", TimestampType()),
    ("source", StringType()), ("value", DoubleType()),
)
SENSOR_FEED = _schema(
    ("device_id", LongType()), ("seq", LongType()), ("ts", TimestampType()),
    ("a1", DoubleType()), ("a2", DoubleType()), ("a3", DoubleType()), ("a4", DoubleType()),
)
POWER_LOGS = _schema(("log_id", LongType()), ("device_id", LongType()), ("body", StringType()))
CHECKPOINTS = _schema(("file_name", StringType()), ("body", StringType()))
MODEL_REQUESTS = _schema(
    ("request_id", LongType()), ("device_id", LongType()), ("ts", TimestampType()),
    ("mode", StringType()), ("timesteps", StringType()),
)
INFERENCE_RUNS = _schema(
    ("run_id", LongType()), ("request_id", LongType()), ("device_id", LongType()),
    ("ts", TimestampType()), ("ann_output", StringType()), ("ann_time", DoubleType()),
    ("snn_output", StringType()), ("snn_time", DoubleType()),
)
METERED_RUNS = _schema(
    ("run_id", LongType()), ("device_id", LongType()), ("ts", TimestampType()),
    ("ann_time", DoubleType()), ("snn_time", DoubleType()),
)
METERED_STARTS = _schema(
    ("run_id", LongType()), ("device_id", LongType()), ("ts", TimestampType()),
    ("mode", StringType()), ("timesteps", StringType()),
)
FIELD_POWER = _schema(
    ("device_id", LongType()), ("seq", LongType()), ("ts", TimestampType()), ("arrived_at", TimestampType()),
    ("source", StringType()), ("value", DoubleType()),
)
BASELINE_REQUESTS = _schema(
    ("baseline_id", LongType()), ("device_id", LongType()), ("requested_at", TimestampType()),
)

TABLES = {
    "vibration_rows": VIBRATION_ROWS,
    "board_power": BOARD_POWER,
    "host_power": HOST_POWER,
    "energy_log": ENERGY_LOG,
    "sensor_feed": SENSOR_FEED,
    "power_logs": POWER_LOGS,
    "checkpoints": CHECKPOINTS,
    "model_requests": MODEL_REQUESTS,
    "inference_runs": INFERENCE_RUNS,
    "baseline_requests": BASELINE_REQUESTS,
    "metered_power": ENERGY_LOG,
    "metered_runs": METERED_RUNS,
    "metered_starts": METERED_STARTS,
    "field_power": FIELD_POWER,
}

#: One raw recording CSV: a header naming the four channels, then one line per sample.
RECORDING_CSV = _schema(("a1", DoubleType()), ("a2", DoubleType()), ("a3", DoubleType()), ("a4", DoubleType()))

#: The energy log as the monitors write it: headerless ``value,source`` lines.
ENERGY_LOG_CSV = _schema(("value", DoubleType()), ("source", StringType()))

FEATURE_COLS = [f"f{k}" for k in range(16)]

#: Stored feature file: header ``0,...,15,label`` and no key column.
FEATURE_CSV = StructType(
    [StructField(str(k), DoubleType(), True) for k in range(16)] + [StructField("label", IntegerType(), True)]
)

EXAMPLE_FEATURES = ArrayType(FloatType())
ONE_HOT = ArrayType(LongType())
SPIKES = ArrayType(LongType())
