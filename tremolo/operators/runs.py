"""Recorded comparison runs: latency ratios, failures and per-checkpoint statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremolo.functions.rounding import round_exactly
from tremolo.functions.time import utc_day
from tremolo.operators.asof import asof_latest
from tremolo.operators.joins import checked_broadcast
from tremolo.operators.telemetry import SOURCES

#: Prefix of an output that reports a failed model instead of a class.
ERROR_PREFIX = "Error:"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``; a run logged twice is identical."""
    return runs.dropDuplicates(["run_id"])


def latency_ratio(runs: DataFrame) -> DataFrame:
    """Times rounded to 4 decimals; ``snn_time / ann_time`` from unrounded values, to 2 decimals.

    Rounding goes by the exact value of a number, ties away from zero. A zero or missing time gives a NULL ratio instead of a division error.
    """
    ann, snn = F.col("ann_time"), F.col("snn_time")
    ratio = F.when((ann != 0) & snn.isNotNull(), round_exactly(snn / ann, 2))
    return distinct_runs(runs).select(
        "run_id", round_exactly(ann, 4).alias("ann_time"), round_exactly(snn, 4).alias("snn_time"), ratio.alias("ratio")
    )


def failures_per_day(runs: DataFrame) -> DataFrame:
    """Per device and UTC day: runs, ANN failures, SNN failures and clean runs."""
    ann_err = F.col("ann_output").startswith(ERROR_PREFIX)
    snn_err = F.col("snn_output").startswith(ERROR_PREFIX)
    return distinct_runs(runs).groupBy("device_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(ann_err, 1)).alias("ann_errors"),
        F.count(F.when(snn_err, 1)).alias("snn_errors"),
        F.count(F.when(~F.coalesce(ann_err, F.lit(False)) & ~F.coalesce(snn_err, F.lit(False)), 1)).alias("clean"),
    )


def request_counts(resolved: DataFrame, runs: DataFrame) -> DataFrame:
    """Per requested file name (NULL its own group): requests, found, and runs under them."""
    per_file = resolved.groupBy("model_file").agg(
        F.count(F.lit(1)).alias("requests"), F.max("found").alias("found")
    )
    ran = (
        distinct_runs(runs).select("run_id", "request_id")
        .join(resolved.select("request_id", "model_file"), "request_id")
        .groupBy("model_file").agg(F.countDistinct("run_id").alias("runs"))
    )
    joined = per_file.join(ran, per_file["model_file"].eqNullSafe(ran["model_file"]), "left")
    return joined.select(
        per_file["model_file"], "requests", "found", F.coalesce(ran["runs"], F.lit(0)).cast("long").alias("runs")
    )


def latency_quantiles(runs_with_file: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per model file: counts of positive times and their approximate quantiles, both sides."""
    aggs = []
    names = []
    for side in ("snn", "ann"):
        t = F.col(f"{side}_time")
        pos = F.when(t > 0, t)
        aggs += [F.count(pos).alias(f"n_{side}"), F.percentile_approx(pos, list(qs), accuracy).alias(f"_{side}_q")]
        names += [f"n_{side}"] + [F.col(f"_{side}_q")[i].alias(f"{side}_p{int(round(q * 100))}") for i, q in enumerate(qs)]
    return runs_with_file.groupBy("model_file").agg(*aggs).select("model_file", *names)


def power_during(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Mean board and host power logged while each run was executing.

    A run's ``ts`` is when its results came back; it executed during
    ``[ts - (ann_time + snn_time), ts]``. Log rows inside that interval are matched by a
    range join done as an equi-join: each run is expanded into the whole seconds its
    interval touches (a handful per run), log rows carry their second, and the exact
    bounds are applied after joining on (device, second). No device's log is paired with
    all of its runs.
    """
    from tremolo.operators.telemetry import MAC, XYLO, distinct_rows

    took = F.coalesce(F.col("ann_time"), F.lit(0.0)) + F.coalesce(F.col("snn_time"), F.lit(0.0))
    spans = distinct_runs(runs).select(
        "run_id", "device_id",
        (F.unix_micros("ts") - (took * 1_000_000).cast("long")).alias("start_us"),
        F.unix_micros("ts").alias("end_us"),
    )
    seconds = spans.select(
        "*", F.explode(F.sequence(F.floor(F.col("start_us") / 1_000_000), F.floor(F.col("end_us") / 1_000_000))).alias("sec")
    )
    readings = distinct_rows(log).where(F.col("value").isNotNull()).select(
        "device_id", "source", "value", F.unix_micros("ts").alias("us"), F.floor(F.unix_micros("ts") / 1_000_000).alias("sec")
    )
    inside = seconds.join(readings, ["device_id", "sec"]).where(
        (F.col("us") >= F.col("start_us")) & (F.col("us") <= F.col("end_us"))
    )
    per_run = inside.groupBy("run_id").agg(
        F.count(F.when(F.col("source") == XYLO, 1)).alias("n_xylo"),
        F.avg(F.when(F.col("source") == XYLO, F.col("value"))).alias("mean_xylo"),
        F.count(F.when(F.col("source") == MAC, 1)).alias("n_mac"),
        F.avg(F.when(F.col("source") == MAC, F.col("value"))).alias("mean_mac"),
    )
    return spans.join(per_run, "run_id", "left").select(
        "run_id", "device_id",
        F.timestamp_micros("start_us").alias("started"), F.timestamp_micros("end_us").alias("ended"),
        F.coalesce("n_xylo", F.lit(0)).alias("n_xylo"), "mean_xylo",
        F.coalesce("n_mac", F.lit(0)).alias("n_mac"), "mean_mac",
    )


def comparison_report(requests: DataFrame, scores: DataFrame, ann_file: str) -> DataFrame:
    """Per request, both networks' results over the test set, or an error for a side without a model.

    ``requests`` has request_id and model_file; ``scores`` has model_file, n and correct for every
    valid checkpoint. A side whose checkpoint is not among them reports why and has no counts.
    """
    ann = scores.where(F.col("model_file") == ann_file).agg(
        F.max("n").alias("ann_n"), F.max("correct").alias("ann_correct")
    )
    snn = scores.select(
        F.col("model_file").alias("_scored"), F.col("n").alias("snn_n"), F.col("correct").alias("snn_correct")
    )
    both = requests.join(snn, F.col("model_file") == F.col("_scored"), "left").crossJoin(F.broadcast(ann))

    def side(name: str, file: Column) -> list[Column]:
        failed = F.col(f"{name}_n").isNull()
        return [
            F.when(failed, "error").otherwise("success").alias(f"{name}_status"), F.col(f"{name}_n"), F.col(f"{name}_correct"),
            F.when(failed, F.concat(F.lit("Error: no valid checkpoint named "), F.coalesce(file, F.lit("(none)")))).alias(f"{name}_message"),
        ]

    return both.select("request_id", "model_file", *side("ann", F.lit(ann_file)), *side("snn", F.col("model_file")))


def energy_during(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Energy of each run per source, and the mean of the values logged meanwhile.

    Both networks start together, so a run covers the longer of its two times before ``ts``. A
    device's power is known at each whole second from its first to its last reading: the latest value
    so far, 0 before the first, held for one second. Runs are expanded into the seconds they touch,
    and those alone are looked up. Energy is NULL for a run outside the device's readings.
    """
    second = 1_000_000
    took = F.greatest(F.coalesce("ann_time", F.lit(0.0)), F.coalesce("snn_time", F.lit(0.0)))
    spans = distinct_runs(runs).select(
        "run_id", "device_id", took.alias("seconds"), F.unix_micros("ts").alias("end_us"),
        (F.unix_micros("ts") - F.round(took * second).cast("long")).alias("start_us"),
    )
    logged_us = F.unix_micros("ts")
    metered = log.groupBy("device_id").agg(
        F.floor(F.min(logged_us) / second).alias("lo"), F.floor(F.max(logged_us) / second).alias("hi")
    )
    touched = spans.join(checked_broadcast(metered), "device_id").select(
        "run_id", "device_id", "start_us", "end_us",
        F.greatest(F.floor(F.col("start_us") / second), "lo").alias("first"),
        F.least(F.floor((F.col("end_us") - 1) / second), "hi").alias("last"),
    ).where("start_us < end_us and first <= last")
    ticks = touched.select("run_id", "device_id", "start_us", "end_us", F.explode(F.sequence("first", "last")).alias("second"))

    by_source = log.select("device_id", "ts", "seq", *[F.when(F.col("source") == s, F.col("value")).alias(s) for s in SOURCES])
    known = asof_latest(
        ticks.withColumn("tick", F.timestamp_seconds("second")), by_source, ["device_id"], "tick", "ts", ["seq"], SOURCES
    )
    within = F.least("end_us", (F.col("second") + 1) * second) - F.greatest("start_us", F.col("second") * second)
    energy = known.groupBy("run_id").agg(
        *[F.sum(F.coalesce(s, F.lit(0.0)) * within / second).alias(f"{s}_energy") for s in SOURCES]
    )
    readings = log.where(F.col("value").isNotNull()).select(
        "device_id", "seq", "source", "value", logged_us.alias("us"), F.floor(logged_us / second).alias("second")
    )
    meanwhile = ticks.join(readings, ["device_id", "second"]).where("us >= start_us and us < end_us")
    means = meanwhile.dropDuplicates(["run_id", "seq"]).groupBy("run_id").agg(
        *[F.avg(F.when(F.col("source") == s, F.col("value"))).alias(f"mean_{s}") for s in SOURCES]
    )
    return spans.join(energy, "run_id", "left").join(means, "run_id", "left").select(
        "run_id", "device_id", "seconds", *[f"{s}_energy" for s in SOURCES], *[f"mean_{s}" for s in SOURCES]
    )
