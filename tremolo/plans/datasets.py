"""Dataset jobs: seeded splits of the feature table and the encodings the networks take."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.functions.arrays import repeat_steps, transform_examples
from tremolo.operators import datasets as ds
from tremolo.operators import features as feat
from tremolo.plans.features import gearbox_feature_table, stored_window_features
from tremolo.schemas import FEATURE_COLS
from tremolo.plans.store import reuse_or_build, table_paths

#: Dataset modes reported by ``split_sizes``.
MODES = ("train", "val", "test", "all", "live")


def _write_splits(spark: SparkSession, root: str, path: str) -> None:
    ds.example_splits(gearbox_feature_table(spark, root)).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"  # splits of an earlier, larger table go as well
    ).partitionBy("split").parquet(path)


def example_splits(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Train, validation and test examples, each split written as its own folder, read back.

    Without an explicit ``path`` the splits are stored once per version of the recordings.
    """
    if path is None:
        path = reuse_or_build(spark, "example_splits", table_paths(root, "vibration_rows"),
                              lambda p: _write_splits(spark, root, p))
    else:
        _write_splits(spark, root, path)
    return spark.read.parquet(path).select(*ds.KEY, "position", "split", "features", "target", "label")


def test_examples(spark: SparkSession, root: str) -> DataFrame:
    """The test split; the split column is a partition of the stored table, so it prunes folders."""
    return example_splits(spark, root).where(F.col("split") == "test")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Examples served by each dataset mode."""
    n = gearbox_feature_table(spark, root).agg(F.count(F.lit(1)).alias("n"))
    modes = F.array(*[F.lit(m) for m in MODES])
    return n.select(F.explode(modes).alias("mode"), "n").select(
        "mode", ds.split_size(F.col("mode"), F.col("n")).cast("long").alias("n")
    )


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Healthy and broken window counts per split, with their share of the split."""
    from pyspark.sql import Window

    counts = example_splits(spark, root).groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def timestep_inputs(spark: SparkSession, root: str, steps: int = ds.TIMESTEPS) -> DataFrame:
    """Test examples repeated over ``steps`` time steps, long form."""
    return ds.timestep_inputs(test_examples(spark, root), steps)


def spike_input_integers(spark: SparkSession, root: str) -> DataFrame:
    """Every example's features times 100, truncated to integers."""
    return ds.spike_inputs(example_splits(spark, root))


def test_row_draw(spark: SparkSession, root: str, n: int = ds.DRAW_SIZE, seed: int = ds.DRAW_SEED) -> DataFrame:
    """Ten distinct test examples for a timing run, in a reproducible order."""
    drawn = ds.draw_rows(test_examples(spark, root).select(*ds.KEY, "label"), n=n, seed=seed)
    return drawn.select(*ds.KEY, "draw", "label")


def feature_transform_hook(
    spark: SparkSession,
    root: str,
    transforms: Sequence[Callable[[Column], Column]] = (),
    steps: int = ds.TIMESTEPS,
) -> DataFrame:
    """Test examples with caller transforms applied to the vector, then repeated over time.

    With no transforms this is the identity, as in the comparison runs.
    """
    examples = test_examples(spark, root)
    transformed = examples.withColumn("features", transform_examples("features", *transforms))
    return transformed.select(
        *ds.KEY, "features", repeat_steps("features", steps).alias("inputs"), "label"
    )


def train_fitted_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Standardize with a scaler fitted on the training split only; every window keeps its split."""
    raw = stored_window_features(spark, root)
    split = ds.assign_split(ds.seeded_shuffle(raw))
    scaler = feat.fit_scaler(split.where(F.col("split") == "train"))
    return feat.standardize(split, scaler).select(*ds.KEY, "split", *FEATURE_COLS, "label")


def series_split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """How many test windows lie directly beside a training window of their series."""
    return ds.split_leakage(example_splits(spark, root))


def conv_input_tensors(spark: SparkSession, root: str, steps: int = ds.TIMESTEPS) -> DataFrame:
    """Every example as input of a one-dimensional convolution: one channel, plain and over time steps."""
    return ds.conv_inputs(example_splits(spark, root), steps)
