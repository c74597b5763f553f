"""Reproducible example sets: seeded order, exact train/validation/test split, encodings.

The order is a hash rank: windows sort by the lower-case hex MD5 of
``'{seed}:{state}:{load}:{window_id}'``, so the same table always gives the same order
under any partitioning. With ``n`` windows the first ``floor(n * 0.7)`` positions are
``train``, the next ``floor(n * 0.1)`` ``val`` and the rest ``test``; the products are
taken in double precision (90 windows give 62 / 9 / 19).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremolo.functions.arrays import float_vector, one_hot, repeat_steps, scale_to_int
from tremolo.operators.positions import hashed_rank
from tremolo.schemas import FEATURE_COLS

#: Seed of the dataset order.
SPLIT_SEED = 42
#: Train and validation fractions; test takes the rest.
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.1
#: Modes that serve every row; any unknown mode does the same.
FULL_MODES = ("all", "live")
#: Default number of spiking time steps.
TIMESTEPS = 50
#: Seed of the timing-run draw; deliberately not the split's seed.
DRAW_SEED = 7
DRAW_SIZE = 10
KEY = ["state", "load", "window_id"]


def seeded_hash(seed: int, key_cols: Sequence[str]) -> Column:
    """Lower-case hex MD5 of ``'{seed}:' + key values joined by ':'`` (numbers in decimal)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))


def seeded_shuffle(df: DataFrame, key_cols: Sequence[str] = KEY, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``position`` (0-based hash rank) and ``n_total``; features and label stay together."""
    hashed = df.withColumn("_hash", seeded_hash(seed, key_cols))
    return hashed_rank(hashed, "_hash", tie_cols=list(key_cols)).drop("_hash")


def split_counts(n: Column) -> tuple[Column, Column]:
    """``floor(n * 0.7)`` and ``floor(n * 0.1)`` in double precision."""
    n_double = n.cast("double")
    return (
        F.floor(n_double * F.lit(TRAIN_FRACTION)).cast("long"),
        F.floor(n_double * F.lit(VAL_FRACTION)).cast("long"),
    )


def assign_split(df: DataFrame, pos_col: str = "position", total_col: str = "n_total") -> DataFrame:
    """Add ``split`` from the position and the total count."""
    n_train, n_val = split_counts(F.col(total_col))
    pos = F.col(pos_col)
    return df.withColumn(
        "split",
        F.when(pos < n_train, "train").when(pos < n_train + n_val, "val").otherwise("test"),
    )


def split_size(mode: Column, n: Column) -> Column:
    """Rows a dataset mode serves: train, val, test by the split; any other mode all ``n``."""
    n_train, n_val = split_counts(n)
    return (
        F.when(mode == "train", n_train)
        .when(mode == "val", n_val)
        .when(mode == "test", n - n_train - n_val)
        .otherwise(n)
    )


def to_examples(df: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Add ``features`` (single precision) and ``target`` (one-hot of ``label``)."""
    return df.withColumn("features", float_vector(*cols)).withColumn("target", one_hot("label"))


def example_splits(features: DataFrame) -> DataFrame:
    """Key, position, split, float features, one-hot target and label for every window."""
    ranked = assign_split(seeded_shuffle(features))
    return to_examples(ranked).select(*KEY, "position", "split", "features", "target", "label")


def timestep_inputs(examples: DataFrame, steps: int = TIMESTEPS) -> DataFrame:
    """Each example's vector repeated over ``steps`` time steps, one row per step."""
    return examples.select(
        *KEY,
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"),
        "features",
        "label",
    )


def spike_inputs(examples: DataFrame, scale: float = 100.0) -> DataFrame:
    """Integer spike inputs: features times ``scale``, truncated toward zero."""
    return examples.select(*KEY, "split", scale_to_int("features", scale).alias("scaled"))


def draw_rows(df: DataFrame, n: int = DRAW_SIZE, seed: int = DRAW_SEED, key_cols: Sequence[str] = KEY) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, ``draw`` numbered 1..n, reproducible per seed.

    ``orderBy(...).limit(n)`` plans a per-partition top-n, so only ``n`` rows per
    partition move; the final numbering runs over those ``n`` rows alone.
    """
    hashed = df.withColumn("_draw_hash", seeded_hash(seed, key_cols))
    top = hashed.orderBy("_draw_hash", *key_cols).limit(n)
    return top.withColumn(
        "draw", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("_draw_hash", *key_cols)).cast("int")
    ).drop("_draw_hash")


def split_leakage(splits: DataFrame) -> DataFrame:
    """Per series: test windows, those directly beside a training window, and their shares.

    Neighbours are found by joining on the window itself, so a long series spreads over all tasks.
    """
    beside = splits.where(F.col("split") == "train").select(
        "state", "load", F.explode(F.array(F.col("window_id") - 1, F.col("window_id") + 1)).alias("window_id")
    ).distinct().withColumn("_near", F.lit(1))
    tests = splits.where(F.col("split") == "test").select("state", "load", "window_id")
    per_series = tests.join(beside, ["state", "load", "window_id"], "left").groupBy("state", "load").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("_near").alias("n_near")
    )
    # One row per series: a table of fixed size.
    overall = Window.partitionBy(F.lit(1))
    return per_series.withColumn("share", F.col("n_near") / F.col("n_test")).withColumn(
        "overall_share", F.sum("n_near").over(overall) / F.sum("n_test").over(overall)
    )


def conv_inputs(examples: DataFrame, steps: int = TIMESTEPS) -> DataFrame:
    """The feature vector with a channel axis (1 x features), and that repeated (steps x 1 x features)."""
    sample = F.array("features")
    return examples.select(
        *KEY, "split", sample.alias("sample"), repeat_steps(sample, steps).alias("spike_sample"), "target"
    )
