"""Feature jobs over the raw vibration recordings (``vibration_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremolo.operators import features as feat
from tremolo.operators.joins import materialize
from tremolo.schemas import FEATURE_COLS
from tremolo.session import scratch_path
from tremolo.plans.store import reuse_or_build, table_paths
from tremolo.sources.features import write_features
from tremolo.sources.recordings import count_mixed_lines, mixed_file_rows, scan_mixed_recordings
from tremolo.sources.tables import read_table


def recordings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted recording rows (h*/b* names) with state and load."""
    return feat.accepted_recordings(read_table(spark, root, "vibration_rows"))


def recording_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per recording file: accepted or not, state, load, rows, missing readings, landing time."""
    return feat.recording_file_audit(read_table(spark, root, "vibration_rows"))


def series_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and kept 300-sample windows of every state and load series."""
    return feat.series_window_counts(recordings(spark, root).select("file_path", "state", "load"))


def raw_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The 16 unscaled features and the label of every kept window."""
    return feat.raw_window_features(recordings(spark, root))


def stored_window_features(spark: SparkSession, root: str) -> DataFrame:
    """The unscaled features, stored once per version of the recordings.

    A scaler is fitted on them and then applied to them; stored, both read a table of about 1/300 of
    the recordings' rows instead of aggregating the recordings twice.
    """
    path = reuse_or_build(
        spark, "window_features", table_paths(root, "vibration_rows"),
        lambda p: raw_window_features(spark, root).write.parquet(p),
    )
    return spark.read.parquet(path)


def feature_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population deviation and count of each feature over all kept windows."""
    return feat.scaler_table(feat.fit_scaler(stored_window_features(spark, root)))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardized features, scaler fitted on all windows (not yet stored)."""
    raw = stored_window_features(spark, root)
    return feat.standardize(raw, feat.fit_scaler(raw))


def gearbox_feature_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build the standardized feature table, store it (replacing any previous one) and read it back.

    Storing cuts the lineage: the dataset and scoring jobs start from the stored table.
    Without an explicit ``path`` the table is stored once per version of the recordings
    and reused by later jobs of the same application.
    """
    if path is None:
        path = reuse_or_build(
            spark, "gearbox_features", table_paths(root, "vibration_rows"),
            lambda p: write_features(standardized_features(spark, root), p),
        )
    else:
        write_features(standardized_features(spark, root), path)
    return spark.read.parquet(path).select("state", "load", "window_id", *FEATURE_COLS, "label")


def window_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    """Five statistics and the NULL count per kept window and channel a1..a3, long form."""
    recs = recordings(spark, root).select("file_path", "row_in_file", "state", "load", *feat.FEATURE_CHANNELS)
    wide = feat.window_stats(feat.count_windows(feat.series_positions(recs)), feat.WINDOW_KEY)
    return feat.window_stats_long(wide, feat.WINDOW_KEY)


def channel_long_form(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted sample and channel a1..a4, NULL readings kept."""
    recs = recordings(spark, root).withColumnRenamed("row_in_file", "sample_index")
    return feat.unpivot_channels(recs, ["file_path", "state", "load", "sample_index"])


def channel_wide_form(spark: SparkSession, root: str) -> DataFrame:
    """The long per-channel readings pivoted back to one row per sample, for export."""
    long_form = channel_long_form(spark, root)
    return feat.pivot_channels(long_form, ["file_path", "state", "load", "sample_index"]).select(
        "file_path", "state", "load", "sample_index", *feat.ALL_CHANNELS
    )


def recording_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per recording file, how many files hold the same readings and which of them landed first."""
    return feat.recording_copies(read_table(spark, root, "vibration_rows"))


def recording_folder_features(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The standardized, labelled feature table of a folder of recording CSVs.

    Files of three- and four-channel loggers may lie side by side. The table is written to ``path``,
    replacing any earlier one, and read back. The files are read twice: to count their lines, and to
    make the features.
    """
    counted = count_mixed_lines(spark, folder)
    rows = scan_mixed_recordings(spark, folder, counted).withColumnRenamed("sample_index", "row_in_file")
    raw = materialize(feat.raw_window_features(rows, mixed_file_rows(counted)))
    path = path or scratch_path(spark, "folder_features")
    write_features(feat.standardize(raw, feat.fit_scaler(raw)), path)
    return spark.read.parquet(path).select("state", "load", "window_id", *FEATURE_COLS, "label")
