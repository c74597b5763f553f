"""Host power-sampler text logs -> one row per sample block.

A block starts at a line ``*** Sampled system activity (D) (Ems elapsed) ***`` where D is
``Www Mmm d HH:MM:SS yyyy +hhmm`` (day padded with a space) and E a decimal. Inside a
block the lines ``CPU Power: N mW``, ``GPU Power: N mW``, ``ANE Power: N mW`` and
``Combined Power (CPU + GPU + ANE): N mW`` give the sample's power. A missing or cut-off
line or an impossible date gives NULL; the combined figure is read as written.

Each log is split in one expression pass: ``split`` with a look-ahead on the block header
keeps the text order, ``posexplode`` numbers blocks, and ``regexp_extract`` reads values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The line that opens a sample block, and the power lines inside one.
HEADER = r"\*\*\* Sampled system activity \(([^)]*)\) \(([0-9.]+)ms elapsed\) \*\*\*"
POWER_LINES = {
    "cpu_mw": r"(?m)^CPU Power: ([0-9.]+) mW\r?$",
    "gpu_mw": r"(?m)^GPU Power: ([0-9.]+) mW\r?$",
    "ane_mw": r"(?m)^ANE Power: ([0-9.]+) mW\r?$",
    "combined_mw": r"(?m)^Combined Power \(CPU \+ GPU \+ ANE\): ([0-9.]+) mW\r?$",
}
#: Sample time without the weekday, after collapsing the day's padding space.
TIME_PATTERN = "MMM d HH:mm:ss yyyy Z"


def read_power_logs(spark: SparkSession, path: str) -> DataFrame:
    """Collected log files, each read whole as text: ``log_file, body``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("value").alias("body")
    )


def _number(text, pattern: str):
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found.cast("double"))


def extract_samples(logs: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row per block: ``id_cols, block_no, ts, elapsed_ms, cpu_mw, gpu_mw, ane_mw, combined_mw``."""
    pieces = F.split(F.col("body"), r"(?m)(?=^\*\*\* Sampled system activity \()")
    blocks = F.filter(pieces, lambda p: p.rlike("^" + HEADER))
    exploded = logs.select(*id_cols, F.posexplode(blocks).alias("_pos", "_text"))
    stamp = F.regexp_extract("_text", "^" + HEADER, 1)
    no_weekday = F.regexp_replace(F.regexp_replace(stamp, r"^\S+\s+", ""), r"\s+", " ")
    return exploded.select(
        *id_cols,
        (F.col("_pos") + 1).cast("int").alias("block_no"),
        F.try_to_timestamp(no_weekday, F.lit(TIME_PATTERN)).alias("ts"),
        F.regexp_extract("_text", "^" + HEADER, 2).cast("double").alias("elapsed_ms"),
        *[_number(F.col("_text"), pat).alias(name) for name, pat in POWER_LINES.items()],
    )
