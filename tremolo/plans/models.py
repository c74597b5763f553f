"""Checkpoint and scoring jobs: validate and flatten checkpoints, resolve requests, score."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremolo.operators import datasets as ds
from tremolo.operators import models as mdl
from tremolo.operators import scoring as sc
from tremolo.operators.runs import comparison_report
from tremolo.plans.datasets import example_splits, test_examples
from tremolo.plans.store import reuse_or_build, table_paths
from tremolo.sources.tables import read_table

SNN_STEPS = 50
KEY = ds.KEY


def checkpoint_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per checkpoint file: parses, number of layers, whether Linear shapes chain 16 -> 2, valid."""
    return mdl.validate_checkpoints(read_table(spark, root, "checkpoints"))


def checkpoint_parameters(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Flatten every valid checkpoint into one numeric parameter table, stored and read back.

    Files that do not parse or whose shapes do not chain are written to a quarantine
    folder beside the table instead.
    """
    def build(target: str) -> None:
        files = read_table(spark, root, "checkpoints")
        bad = mdl.validate_checkpoints(files).where(~F.col("valid")).select("file_name")
        files.join(bad, "file_name", "left_semi").write.mode("overwrite").parquet(f"{target}/quarantine")
        mdl.checkpoint_parameters(files).write.mode("overwrite").parquet(f"{target}/params")

    if path is None:
        path = reuse_or_build(spark, "model_params", table_paths(root, "checkpoints"), build)
    else:
        build(path)
    return spark.read.parquet(f"{path}/params")


def model_request_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each load request's checkpoint file name and whether a valid checkpoint of that name exists."""
    validation = checkpoint_validation(spark, root)
    return mdl.resolve_requests(read_table(spark, root, "model_requests"), validation).select(
        "request_id", "model_file", "found"
    )


def networks(spark: SparkSession, root: str, model_ids: list[str] | None = None, family: str | None = None):
    """NumPy networks for the named valid checkpoints (all valid ones when None)."""
    params = checkpoint_parameters(spark, root)
    if family == "spiking":
        params = params.where(F.col("family") != "ann")
    return sc.load_networks(params, model_ids)


def _each_group(spark: SparkSession, root: str, score, family: str | None = None, beside: str | None = None) -> DataFrame:
    """Union of ``score(networks)`` over groups of checkpoints small enough to load together.

    The network named ``beside`` joins every group.
    """
    params = checkpoint_parameters(spark, root)
    chosen = params.where(F.col("family") != "ann") if family == "spiking" else params
    groups = sc.network_groups(chosen) or [[]]
    return reduce(DataFrame.union, (score(sc.load_networks(params, sorted({*g, *([beside] if beside else [])}))) for g in groups))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    """Name and family of every valid checkpoint."""
    return checkpoint_parameters(spark, root).select(F.col("model_id").alias("model_file"), "family").distinct()


def _one(nets: dict, name: str):
    if name not in nets:
        raise ValueError(f"no valid checkpoint named {name}")
    return nets[name]


def ann_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every example scored by the conventional network: two scores and the predicted class."""
    net = _one(networks(spark, root, [mdl.ANN_FILE]), mdl.ANN_FILE)
    return sc.ann_score(example_splits(spark, root), net, [*KEY, "split", "label"])


def snn_scores(spark: SparkSession, root: str, model_file: str = mdl.DEFAULT_SNN_FILE, steps: int = SNN_STEPS) -> DataFrame:
    """Every test example scored by a spiking checkpoint over ``steps`` steps."""
    net = _one(networks(spark, root, [model_file]), model_file)
    scored = sc.snn_score(test_examples(spark, root), net, [*KEY, "label"], steps)
    return scored.select(*KEY, F.lit(model_file).alias("model_file"), "label", "last_step", "last_value", "counts", "prediction")


def snn_output_raster(spark: SparkSession, root: str, model_file: str = mdl.DEFAULT_SNN_FILE, steps: int = SNN_STEPS) -> DataFrame:
    """Spikes of each output neuron at each step for every test example."""
    net = _one(networks(spark, root, [model_file]), model_file)
    return sc.snn_raster(test_examples(spark, root), net, KEY, steps)


def spike_activity_per_layer(spark: SparkSession, root: str, steps: int = SNN_STEPS) -> DataFrame:
    """Total and per-example spikes of every LIF layer of every valid spiking checkpoint."""
    examples, found = test_examples(spark, root), []

    def activity(nets: dict) -> DataFrame:
        found.extend((name, net.layers[pos].index) for name, net in nets.items() for pos, _ in sc.spike_pairs(net))
        return sc.layer_activity(examples, nets, steps)

    partial = _each_group(spark, root, activity, family="spiking")
    sums = partial.groupBy("model_file", "layer").agg(
        F.sum("n_examples").alias("n_examples"), F.sum("total_spikes").alias("total_spikes")
    )
    layers = spark.createDataFrame(found, "model_file string, layer int")
    out = layers.join(sums, ["model_file", "layer"], "left").select(
        "model_file", "layer",
        F.coalesce("n_examples", F.lit(0)).cast("long").alias("n_examples"),
        F.coalesce("total_spikes", F.lit(0)).cast("long").alias("total_spikes"),
    )
    return out.withColumn(
        "mean_per_example", F.when(F.col("n_examples") > 0, F.col("total_spikes") / F.col("n_examples"))
    )


def model_output_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Conventional and spiking outputs of each test example side by side (full outer join)."""
    net = _one(networks(spark, root, [mdl.ANN_FILE]), mdl.ANN_FILE)
    ann = sc.ann_score(test_examples(spark, root), net, [*KEY, "label"]).select(
        *KEY, F.col("label").alias("ann_label"), F.col("prediction").alias("ann_prediction")
    )
    snn = snn_scores(spark, root).select(
        *KEY, F.col("label").alias("snn_label"), F.col("last_value").alias("snn_last_value"),
        F.col("prediction").alias("snn_prediction"),
    )
    both = ann.join(snn, KEY, "full")
    agree = F.when(
        F.col("ann_prediction").isNotNull() & F.col("snn_prediction").isNotNull(),
        F.col("ann_prediction") == F.col("snn_prediction"),
    )
    return both.select(
        *KEY, F.coalesce("ann_label", "snn_label").alias("label"),
        "ann_prediction", "snn_last_value", "snn_prediction", agree.alias("agree"),
    )


def _sum_tallies(partial: DataFrame, group_cols: list[str]) -> DataFrame:
    return partial.groupBy(*group_cols, "model_file", "family").agg(
        *[F.sum(c).alias(c) for c in ("n_examples", "n_pred", "correct", "n_both", "agree")]
    )


def checkpoint_sweep_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of every valid checkpoint, spiking ones at 50 steps."""
    examples = test_examples(spark, root)
    t = _sum_tallies(_each_group(spark, root, lambda nets: sc.prediction_tallies(examples, nets, [], None, SNN_STEPS)), [])
    out = _catalog(spark, root).join(t.drop("family"), "model_file", "left")
    n = F.coalesce("n_pred", F.lit(0)).cast("long")
    correct = F.coalesce("correct", F.lit(0)).cast("long")
    return out.select(
        "model_file", "family", n.alias("n"), correct.alias("correct"),
        F.when(n > 0, correct / n).alias("accuracy"),
    )


def ann_snn_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each valid spiking checkpoint predicts the conventional network's class."""
    examples = test_examples(spark, root)
    catalog = _catalog(spark, root).where(F.col("family") != "ann").select("model_file")
    partial = _each_group(
        spark, root, lambda nets: sc.prediction_tallies(examples, nets, [], mdl.ANN_FILE, SNN_STEPS), "spiking", mdl.ANN_FILE
    )
    t = _sum_tallies(partial, []).where(F.col("family") != "ann")
    out = catalog.join(t, "model_file", "left")
    n = F.coalesce("n_both", F.lit(0)).cast("long")
    agree = F.coalesce("agree", F.lit(0)).cast("long")
    return out.select("model_file", n.alias("n"), agree.alias("agree"), F.when(n > 0, agree / n).alias("share"))


def accuracy_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of the conventional and the default spiking network per state and load."""
    nets = networks(spark, root, [mdl.ANN_FILE, mdl.DEFAULT_SNN_FILE])
    by_load = sc.prediction_tallies(test_examples(spark, root), nets, ["state", "load"], None, SNN_STEPS)
    t = _sum_tallies(by_load, ["state", "load"])
    wide = t.groupBy("state", "load").agg(
        F.max("n_examples").alias("n"),
        F.sum(F.when(F.col("model_file") == mdl.ANN_FILE, F.col("correct"))).alias("ann_correct"),
        F.sum(F.when(F.col("model_file") == mdl.DEFAULT_SNN_FILE, F.col("correct"))).alias("snn_correct"),
    )
    return wide.select(
        "state", "load", F.col("n").cast("long").alias("n"),
        F.coalesce("ann_correct", F.lit(0)).cast("long").alias("ann_correct"),
        F.coalesce("snn_correct", F.lit(0)).cast("long").alias("snn_correct"),
    ).withColumn("ann_accuracy", F.col("ann_correct") / F.col("n")).withColumn(
        "snn_accuracy", F.col("snn_correct") / F.col("n")
    )


def drawn_test_rows(spark: SparkSession, root: str, n: int = ds.DRAW_SIZE, seed: int = ds.DRAW_SEED) -> DataFrame:
    return ds.draw_rows(test_examples(spark, root).select(*KEY, "label", "features"), n=n, seed=seed)


def last_drawn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Per valid checkpoint: the prediction for the last of ten drawn test examples.

    The ANN reports its class; a spiking network reports its last output neuron's spikes
    at the last step, as the comparison page shows it, and its argmax class beside it.
    """
    drawn = drawn_test_rows(spark, root)
    scored = _each_group(spark, root, lambda nets: sc.score_drawn(drawn, nets, SNN_STEPS))
    keyed = scored.join(drawn.select("draw", *KEY), "draw")
    last = F.max_by(F.struct(*KEY, "prediction", "predicted_class"), "draw")
    return keyed.groupBy("model_file", "family").agg(
        F.count(F.lit(1)).alias("n_drawn"), F.max("draw").alias("last_draw"), last.alias("last")
    ).select("model_file", "family", "n_drawn", "last_draw", *[F.col(f"last.{c}").alias(c) for c in (*KEY, "prediction", "predicted_class")])


def model_comparison_run(spark: SparkSession, root: str) -> DataFrame:
    """Per requested, existing spiking checkpoint: ten drawn test examples scored by it and by the
    ANN; each side's reported output (last drawn example) and elapsed scoring seconds."""
    resolved = model_request_resolution(spark, root).where("found")
    wanted = resolved.groupBy("model_file").agg(F.count(F.lit(1)).alias("requests"))
    names = [r.model_file for r in wanted.select("model_file").collect()]
    nets = networks(spark, root, sorted(set(names) | {mdl.ANN_FILE}))
    drawn = drawn_test_rows(spark, root)
    scored = sc.score_drawn(drawn, nets, SNN_STEPS)
    per_model = scored.groupBy("model_file", "family").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.max_by("prediction", "draw").alias("output"),
        F.max("seconds").alias("seconds"),
    )
    ann = per_model.where(F.col("model_file") == mdl.ANN_FILE).select(
        F.col("output").alias("ann_output"), F.col("seconds").alias("ann_time")
    )
    snn = per_model.where(F.col("family") != "ann").select(
        "model_file", "n_examples", F.col("output").alias("snn_output"), F.col("seconds").alias("snn_time")
    )
    return wanted.join(snn, "model_file").crossJoin(F.broadcast(ann)).select(
        "model_file", "requests", "n_examples",
        F.col("ann_output").cast("string").alias("ann_output"), F.round("ann_time", 6).alias("ann_time"),
        F.col("snn_output").cast("string").alias("snn_output"), F.round("snn_time", 6).alias("snn_time"),
        F.when(F.col("ann_time") > 0, F.round(F.col("snn_time") / F.col("ann_time"), 2)).alias("ratio"),
    )




def checkpoint_layer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per valid checkpoint and Linear layer: weight count, mean, largest magnitude and share of
    exact zeros, to compare directly trained and converted networks at a glance."""
    weights = checkpoint_parameters(spark, root).where(
        F.col("kind").contains("Linear") & (F.col("param") == "weight")
    )
    return weights.groupBy("model_id", "family", "layer").agg(
        F.count(F.lit(1)).alias("n_weights"),
        F.max("i").alias("_in"),
        F.max("j").alias("_out"),
        F.avg("value").alias("mean_weight"),
        F.max(F.abs("value")).alias("max_abs_weight"),
        (F.count(F.when(F.col("value") == 0, 1)) / F.count(F.lit(1))).alias("zero_share"),
    ).select(
        "model_id", "family", "layer",
        (F.col("_in") + 1).cast("int").alias("n_in"), (F.col("_out") + 1).cast("int").alias("n_out"),
        "n_weights", "mean_weight", "max_abs_weight", "zero_share",
    )


def request_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """For every request, both networks over the whole test set; a model that fails gives an error text."""
    requests = model_request_resolution(spark, root).select("request_id", "model_file")
    return comparison_report(requests, checkpoint_sweep_accuracy(spark, root), mdl.ANN_FILE)
