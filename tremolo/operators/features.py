"""Vibration recordings -> 300-sample windows -> 16 standardized features and a fault label.

The series of a machine state and load is the concatenation of all its recording files
in path order (byte order), each file in line order; a window may span two files.
Position ``p`` falls in window ``p div 300``; a series of ``n`` rows keeps the windows
below ``(n - 1) div 300``, so its last window is always dropped, even when full.
Features: ``f0`` is the load, ``f1..f5`` mean, deviation, kurtosis, skewness and first
central moment of ``a1``, ``f6..f10`` those of ``a2`` and ``f11..f15`` those of ``a3``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremolo.functions.moments import STAT_NAMES, feature_columns, window_moments
from tremolo.functions.names import file_name, is_recording, recording_load, recording_state
from tremolo.operators.joins import materialize
from tremolo.operators.positions import BLOCK_ROWS, sequence_positions
from tremolo.schemas import FEATURE_COLS

#: Samples per feature window.
WINDOW_SIZE = 300
#: Added to the deviation (not the variance) when standardizing.
STD_EPSILON = 1e-6
#: The three channels that carry features; ``a4`` is dropped.
FEATURE_CHANNELS = ("a1", "a2", "a3")
ALL_CHANNELS = ("a1", "a2", "a3", "a4")
SERIES = ["state", "load"]
WINDOW_KEY = ["state", "load", "window_id"]


def tag_recordings(df: DataFrame, path_col: str = "file_path", strict: bool = True) -> DataFrame:
    """Add ``name``, ``accepted``, ``state`` and ``load`` from the file name."""
    name = file_name(path_col)
    return df.withColumn("name", name).select(
        "*",
        is_recording(F.col("name")).alias("accepted"),
        recording_state(F.col("name")).alias("state"),
        recording_load(F.col("name"), strict=strict).alias("load"),
    )


def accepted_recordings(rows: DataFrame, channels: Sequence[str] = ALL_CHANNELS) -> DataFrame:
    """Rows of accepted recording files with ``state`` and ``load``; other files are skipped.

    The name filter is applied before the load is parsed, so only accepted names can fail.
    """
    name = file_name("file_path")
    kept = rows.where(is_recording(name))
    return kept.select(
        "file_path",
        "row_in_file",
        recording_state(name).alias("state"),
        recording_load(name).alias("load"),
        *channels,
    )


def file_blocks(files: DataFrame) -> DataFrame:
    """The row blocks of files whose rows are numbered from 0 without gaps, as ``sequence_positions`` counts them.

    ``files`` has ``file_path, state, load``, ``n_rows`` and how many ``copies`` of each row there are.
    """
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_rows") - 1, F.lit(BLOCK_ROWS).cast("long")))
    size = F.least(F.lit(BLOCK_ROWS), F.col("n_rows") - F.col("row_in_file"))
    return files.withColumn("row_in_file", first).select(
        *SERIES, "file_path", "row_in_file", (size * F.col("copies")).alias("_n"),
        F.col("row_in_file").alias("_lo"), (F.col("row_in_file") + size - 1).alias("_hi"),
    )


def series_positions(recordings: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Add ``pos`` (0-based position within the state/load series) and ``series_rows``.

    With ``files`` (see ``file_blocks``) the recordings are not read to count their rows.
    """
    return sequence_positions(
        recordings,
        group_cols=SERIES,
        block_cols=["file_path", F.floor(F.col("row_in_file") / BLOCK_ROWS)],
        order_cols=["file_path", "row_in_file"],
        dense_col="row_in_file",
        pos_col="pos",
        total_col="series_rows",
        counted=None if files is None else file_blocks(files),
    )


def count_windows(
    df: DataFrame,
    pos_col: str = "pos",
    total_col: str = "series_rows",
    size: int = WINDOW_SIZE,
    keep_last_full: bool = False,
) -> DataFrame:
    """Add ``window_id = pos div size`` and keep only the windows the feature job uses.

    By default ``n`` rows keep the windows below ``(n - 1) div size``: 300 rows give 0
    windows, 600 give 1 and 601 give 2. ``keep_last_full`` keeps every full window.
    """
    n = F.col(total_col)
    kept = F.floor(n / size) if keep_last_full else F.floor((n - 1) / size)
    return df.withColumn("window_id", F.floor(F.col(pos_col) / size).cast("long")).where(
        F.col("window_id") < kept
    )


def window_stats(df: DataFrame, keys: Sequence[str], channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """Wide per-window statistics ``{channel}_{stat}`` and ``{channel}_n_null``, one pass."""
    aggs = [a for ch in channels for a in window_moments(ch)]
    return df.groupBy(*keys).agg(*aggs)


def window_stats_long(wide: DataFrame, keys: Sequence[str], channels: Sequence[str] = FEATURE_CHANNELS) -> DataFrame:
    """One row per window and channel: ``sensor``, the five statistics and ``n_null``."""
    structs = [
        F.struct(
            F.lit(ch).alias("sensor"),
            *[F.col(f"{ch}_{stat}").alias(stat) for stat in STAT_NAMES],
            F.col(f"{ch}_n_null").alias("n_null"),
        )
        for ch in channels
    ]
    return wide.select(*keys, F.inline(F.array(*structs)))


def encode_label(state: str = "state", positive: str = "b"):
    """1 for a broken tooth, 0 for healthy."""
    return (F.col(state) == positive).cast("int")


def raw_window_features(recordings: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Unscaled ``f0..f15`` and ``label`` per kept window of accepted recordings.

    ``files`` has the rows of each file, where they are known (see ``file_blocks``).
    """
    rows = recordings.select("file_path", "row_in_file", "state", "load", *FEATURE_CHANNELS)
    positioned = count_windows(series_positions(rows, files))
    wide = window_stats(positioned, WINDOW_KEY)
    return wide.select(
        *WINDOW_KEY,
        F.col("load").cast("double").alias("f0"),
        *feature_columns(FEATURE_CHANNELS, start=1),
        encode_label().alias("label"),
    )


def fit_scaler(features: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """One row: ``{c}_mean``, ``{c}_std`` (population) and ``{c}_count`` over non-NULL values."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std"), F.count(c).alias(f"{c}_count")]
    return features.agg(*aggs)


def scaler_table(scaler: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """The one-row scaler as one row per feature index: ``feature, mean, std, count``."""
    rows = [
        F.struct(
            F.lit(k).alias("feature"),
            F.col(f"{c}_mean").alias("mean"),
            F.col(f"{c}_std").alias("std"),
            F.col(f"{c}_count").alias("count"),
        )
        for k, c in enumerate(cols)
    ]
    return scaler.select(F.inline(F.array(*rows)))


def standardize(features: DataFrame, scaler: DataFrame, cols: Sequence[str] = FEATURE_COLS, eps: float = STD_EPSILON) -> DataFrame:
    """``(x - mean) / (std + eps)`` for each column; NULL stays NULL.

    The scaler is one row, so the cross join broadcasts a table of fixed size.
    """
    joined = features.crossJoin(F.broadcast(scaler))
    scaled = {c: ((F.col(c) - F.col(f"{c}_mean")) / (F.col(f"{c}_std") + F.lit(eps))).alias(c) for c in cols}
    return joined.select(*[scaled.get(c, F.col(c)) for c in features.columns])


def series_window_counts(recordings: DataFrame) -> DataFrame:
    """Rows, files and kept windows per series, aggregated per file first (small table)."""
    per_file = recordings.groupBy(*SERIES, "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*SERIES).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files")
    ).withColumn("n_windows", F.floor((F.col("n_rows") - 1) / WINDOW_SIZE).cast("long"))


def recording_file_audit(rows: DataFrame) -> DataFrame:
    """Per file: accepted, state, load, rows, NULL readings per channel, three-channel, landed."""
    per_file = rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[(F.count(F.lit(1)) - F.count(ch)).alias(f"null_{ch}") for ch in ALL_CHANNELS],
        F.max("file_modified").alias("landed"),
    )
    tagged = tag_recordings(per_file, strict=False)
    return tagged.select(
        "file_path", "name", "accepted", "state", "load", "n_rows",
        *[f"null_{ch}" for ch in ALL_CHANNELS],
        (F.col("null_a4") == F.col("n_rows")).alias("three_channel"),
        "landed",
    )


def unpivot_channels(df: DataFrame, ids: Sequence[str], channels: Sequence[str] = ALL_CHANNELS) -> DataFrame:
    """Wide channels to long ``(sensor, reading)`` rows, keeping NULL readings."""
    return df.unpivot(list(ids), list(channels), "sensor", "reading")


def pivot_channels(df: DataFrame, ids: Sequence[str], channels: Sequence[str] = ALL_CHANNELS) -> DataFrame:
    """Long ``(sensor, reading)`` rows back to one column per channel; absent gives NULL.

    One aggregate gathers all channels of a sample. ``pivot`` would first group by sensor, which holds
    a task's rows one by one, four times as many.
    """
    readings = [F.expr(f"first(reading) FILTER (WHERE sensor = '{c}')").alias(c) for c in channels]
    return df.groupBy(*ids).agg(*readings)


def union_recordings(*frames: DataFrame) -> DataFrame:
    """Union recording frames by column name; a channel a frame lacks (a three-channel
    logger's ``a4``) becomes NULL. Frames sharing one schema are better read in one scan."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def recording_copies(rows: DataFrame) -> DataFrame:
    """Per recording file: rows, how many files hold the same readings, and the first of them to land.

    A file's content is a 128-bit digest that does not depend on the order of its rows, so no file
    is gathered anywhere: row hashes are combined before the shuffle.
    """
    # Hashing skips NULL, so which channels are missing is hashed too.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in ALL_CHANNELS])
    content = [F.bit_xor(F.xxhash64(F.lit(seed), "row_in_file", missing, *ALL_CHANNELS)).alias(f"content{seed}") for seed in (1, 2)]
    files = rows.groupBy("file_path").agg(F.count("*").alias("n_rows"), F.min("file_modified").alias("landed"), *content)
    same = ["n_rows", "content1", "content2"]
    groups = files.groupBy(*same).agg(
        F.count("*").alias("copies"), F.min(F.struct("landed", "file_path"))["file_path"].alias("original")
    )
    return files.join(groups, same).select("file_path", "n_rows", "copies", "original")


def distribution_distance(recorded: DataFrame, live: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, the largest difference between the two tables' shares of values at or below any x.

    Equal values are counted first. The distinct ones are then sorted over all tasks, and each
    task's running counts start from the sums of the tasks before it.
    """
    sides = ("recorded", "live")
    values = None
    for side, table in zip(sides, (recorded, live)):
        part = table.select(*cols).unpivot([], list(cols), "name", "x").where(F.col("x").isNotNull()).groupBy("name", "x").agg(
            *[(F.count("*") if s == side else F.lit(0).cast("long")).alias(s) for s in sides]
        )
        values = part if values is None else values.unionByName(part)
    counted = values.groupBy("name", "x").agg(*[F.sum(s).alias(s) for s in sides])
    ranged = materialize(counted.repartitionByRange("name", "x").withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("name", "part").agg(*[F.sum(s).alias(f"{s}_part") for s in sides]).select(
        "name", "part",
        *[F.coalesce(F.sum(f"{s}_part").over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(f"{s}_part").over(Window.partitionBy("name")).alias(f"n_{s}") for s in sides],
    )
    so_far = Window.partitionBy("name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = ranged.select("name", "part", *[F.sum(s).over(so_far).alias(s) for s in sides]).join(parts, ["name", "part"])
    share = {s: F.try_divide(F.col(s) + F.col(f"{s}_before"), f"n_{s}") for s in sides}
    found = shares.groupBy("name").agg(
        *[F.max(f"n_{s}").alias(f"n_{s}") for s in sides], F.max(F.abs(share["recorded"] - share["live"])).alias("distance")
    )
    names = recorded.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols, 1)], "feature int, name string")
    return names.join(found, "name", "left").select(
        "feature", *[F.coalesce(f"n_{s}", F.lit(0)).cast("long").alias(f"n_{s}") for s in sides], "distance"
    )
