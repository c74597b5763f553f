"""Streaming model-request resolution against the current checkpoint catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremolo.operators.joins import checked_broadcast
from tremolo.operators.models import requested_file


def model_request_stream(requests: DataFrame, validation: DataFrame) -> DataFrame:
    """Each arriving request with its checkpoint file name and whether a valid one exists.

    The catalog is a static table joined to every micro-batch (stored once, and
    broadcast while its size allows); unmatched requests are kept with ``found = false``.
    """
    catalog = validation.where("valid").select(F.col("file_name").alias("model_file"), F.lit(True).alias("_valid"))
    resolved = requests.withColumn("model_file", requested_file(F.col("mode"), F.col("timesteps")))
    return resolved.join(checked_broadcast(catalog), "model_file", "left").select(
        "request_id", "model_file", F.coalesce(F.col("_valid"), F.lit(False)).alias("found")
    )
