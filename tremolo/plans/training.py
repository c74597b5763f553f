"""Training jobs: fit fault classifiers to the recordings, store them and judge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.functions.arrays import float_vector
from tremolo.operators import scoring as sc
from tremolo.operators.conversion import largest_activations, spiking_layers
from tremolo.operators.datasets import KEY
from tremolo.operators.models import ANN_FILE, checkpoint_parameters
from tremolo.operators.training import predict_unseen_loads, train_network
from tremolo.plans.datasets import example_splits, train_fitted_standardize
from tremolo.plans.features import stored_window_features
from tremolo.plans.models import SNN_STEPS, networks
from tremolo.schemas import FEATURE_COLS
from tremolo.session import scratch_path
from tremolo.sources.checkpoints import read_checkpoint_files, write_checkpoint_file

#: File name of a converted network; the number is that of its time steps.
CONVERTED_FILE = f"converted_ann_{SNN_STEPS}timesteps.json"


def _saved_network(spark: SparkSession, folder: str, name: str) -> sc.Network:
    """The network stored as ``folder/name``, as any scoring job would load it."""
    return sc.load_networks(checkpoint_parameters(read_checkpoint_files(spark, folder, name)))[name]


def accuracy(predictions: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: windows, predictions made, correct ones and their share."""
    return predictions.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_windows"), F.count("prediction").alias("n_predicted"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("n_predicted") > 0, F.col("correct") / F.col("n_predicted")))


def fault_network_training(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Train the conventional network on the training split and score the test windows with it.

    ``folder`` gets the network as a checkpoint that the scoring jobs load, and the accuracy on each split as
    the table ``accuracy``. Scores are those of the saved checkpoint. They are NULL for windows with a missing
    feature; if the training windows don't have both labels, all are, and no checkpoint is written.
    """
    folder = folder or scratch_path(spark, "fault_network")
    rows = train_fitted_standardize(spark, root).select(*KEY, "split", "label", float_vector(*FEATURE_COLS).alias("features"))
    path = f"{folder}/examples"
    rows.write.mode("overwrite").parquet(path)
    examples = spark.read.schema(rows.schema).parquet(path)
    weights = train_network(examples.where("split = 'train'"))
    if weights is None:
        scored = examples.select(*KEY, "split", "label", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("score0", "double"), ("score1", "double"), ("prediction", "int"))))
    else:
        layers = {f"{k}_Linear": {"weight": weights[k], "bias": weights[k + 1]} for k in range(0, len(weights), 2)}
        write_checkpoint_file(spark, f"{folder}/checkpoints", ANN_FILE, layers)
        scored = sc.ann_score(examples, _saved_network(spark, f"{folder}/checkpoints", ANN_FILE), [*KEY, "split", "label"])
    accuracy(scored, "split").write.mode("overwrite").parquet(f"{folder}/accuracy")
    return scored.where("split = 'test'").select(*KEY, "label", "score0", "score1", "prediction")


def unseen_load_predictions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every window's label as predicted from windows of other loads only.

    ``folder`` gets the predictions and, as the table ``accuracy``, how many of each load are right.
    """
    folder = folder or scratch_path(spark, "unseen_loads")
    found = predict_unseen_loads(stored_window_features(spark, root))
    found.write.mode("overwrite").parquet(f"{folder}/predictions")
    found = spark.read.schema(found.schema).parquet(f"{folder}/predictions")
    accuracy(found, "load").write.mode("overwrite").parquet(f"{folder}/accuracy")
    return found


def spiking_conversion(spark: SparkSession, root: str, folder: str | None = None, steps: int = SNN_STEPS) -> DataFrame:
    """Convert the conventional network into a spiking one and put both networks' test results side by side.

    Thresholds come from activations on the training examples alone. ``folder`` gets the spiking network as a
    checkpoint of the converted form. ``unit`` is the score that one of the summed output spikes stands for.
    """
    folder = folder or scratch_path(spark, "converted_network")
    examples = example_splits(spark, root)
    net = networks(spark, root, [ANN_FILE])[ANN_FILE]
    layers, unit = spiking_layers(net, largest_activations(examples.where("split = 'train'"), net))
    write_checkpoint_file(spark, folder, CONVERTED_FILE, layers)
    tests = examples.where("split = 'test'").withColumn("inputs", F.col("features"))
    tests = sc.ann_score(tests, net, [*KEY, "inputs"]).withColumnRenamed("inputs", "features")
    both = sc.snn_score(tests, _saved_network(spark, folder, CONVERTED_FILE), [*KEY, "score0", "score1"], steps)
    return both.select(
        *KEY, "score0", "score1", F.get("counts", 0).alias("count0"), F.get("counts", 1).alias("count1"),
        F.lit(unit / steps).alias("unit"),
    )
