"""Store and reload the feature table.

The stored CSV layout has a header ``0,1,...,15,label`` and no key column; Parquet keeps
the window key as well and is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.operators.joins import checked_broadcast
from tremolo.schemas import FEATURE_COLS, FEATURE_CSV


def write_features(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the feature table at ``path``, replacing the previous one."""
    if fmt == "csv":
        out = df.select(*[F.col(c).alias(str(k)) for k, c in enumerate(FEATURE_COLS)], "label")
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        df.write.mode("overwrite").parquet(path)


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature CSV with its declared schema; ``row_no`` is the line position.

    ``enforceSchema=false`` makes the reader check each file's header against the
    declared names ``0..15,label`` and reject any other header. Line positions come from
    per-split counts (see ``index_lines``), so no task holds a whole file; files follow
    each other in name order, one row per file in the offset table.
    """
    from tremolo.sources.recordings import index_lines

    raw = (
        spark.read.schema(FEATURE_CSV)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))
    )
    numbered = index_lines(raw, "_file", "_line")
    # Files of one stored table are read in name order (part files keep the write order).
    per_file = numbered.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(F.lit(1)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return numbered.join(checked_broadcast(starts), "_file").select(
        (F.col("_start") + F.col("_line")).cast("long").alias("row_no"),
        *[F.col(str(k)).alias(c) for k, c in enumerate(FEATURE_COLS)],
        "label",
    )
