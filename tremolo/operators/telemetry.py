"""Power and sensor telemetry across a fleet of devices.

Every telemetry table is keyed by ``(device_id, seq)``: ``seq`` is the per-device arrival
(append) number and a repeated key is the same row delivered twice, so it counts once.
The monitors' scale factors are kept as defaults and no unit is claimed for them:
board power is ``(mean core + mean io) x 100`` per poll, host power ``(cpu + gpu) x 1e6``
per reading, and an idle baseline ``(cpu + gpu) x 1000``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremolo.functions.time import utc_day, utc_hour

#: Board channels that count toward board power; other channels are ignored.
CORE, IO = "core", "io"
BOARD_SCALE = 100.0
HOST_SCALE = 1_000_000.0
BASELINE_SCALE = 1000.0
#: Energy log sources: the board and the host.
XYLO, MAC = "xylo", "mac"
SOURCES = (XYLO, MAC)
RECENT_POINTS = 50
BASELINE_READINGS = 5
#: Time without rows after which the monitors of a device are taken to have stopped.
SESSION_GAP = "5 minutes"
SESSION_GAP_US = 300_000_000
KEY = ["device_id", "seq"]


def distinct_rows(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key; repeated keys are identical rows delivered twice."""
    return df.dropDuplicates(list(keys))


def board_power_per_second(events: DataFrame, every: str = "1 second", scale: float = BOARD_SCALE) -> DataFrame:
    """Per device and window: ``n_core``, ``n_io`` and ``(mean core + mean io) x scale``.

    Rows are hash-partitioned once by ``(device_id, window_start)``; dropping repeated
    events (by ``seq``) and averaging then both run in that partitioning, so the plan has
    a single exchange and a busy device spreads over all its windows.
    """
    windowed = events.select(
        "device_id", "seq", "channel", "value", F.window("ts", every).start.alias("window_start")
    ).repartition("device_id", "window_start")
    once = windowed.groupBy("device_id", "window_start", "seq").agg(
        F.first("channel").alias("channel"), F.first("value").alias("value")
    )
    core = F.when(F.col("channel") == CORE, F.col("value"))
    io = F.when(F.col("channel") == IO, F.col("value"))
    return once.groupBy("device_id", "window_start").agg(
        F.lit(XYLO).alias("source"),
        F.count(core).alias("n_core"),
        F.count(io).alias("n_io"),
        ((F.avg(core) + F.avg(io)) * F.lit(scale)).alias("value"),
    )


def host_energy_rows(readings: DataFrame, scale: float = HOST_SCALE) -> DataFrame:
    """Energy-log rows from host readings: ``(cpu + gpu) x scale``; failed readings skipped."""
    ok = readings.where(F.col("cpu").isNotNull() & F.col("gpu").isNotNull())
    return distinct_rows(ok).select(
        "device_id", "seq", "ts", F.lit(MAC).alias("source"),
        ((F.col("cpu") + F.col("gpu")) * F.lit(scale)).alias("value"),
    )


def latest_by_source(log: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Per device: each source's value at its greatest ``seq`` (even NULL); 0 when it never reported."""
    aggs = [F.max(F.when(F.col("source") == s, F.struct("seq", "value"))).alias(s) for s in sources]
    latest = log.groupBy("device_id").agg(*aggs)
    return latest.select(
        "device_id",
        *[F.when(F.col(s).isNull(), F.lit(0.0)).otherwise(F.col(s)["value"]).alias(s) for s in sources],
    )


def source_ratio(log: DataFrame) -> DataFrame:
    """Per device: mean board and host values and host / board (NULL when undefined)."""
    means = distinct_rows(log).groupBy("device_id").agg(
        F.avg(F.when(F.col("source") == XYLO, F.col("value"))).alias("mean_xylo"),
        F.avg(F.when(F.col("source") == MAC, F.col("value"))).alias("mean_mac"),
    )
    return means.withColumn(
        "mac_to_xylo", F.when(F.col("mean_xylo") != 0, F.col("mean_mac") / F.col("mean_xylo"))
    )


def recent_points(df: DataFrame, by: Sequence[str], n: int = RECENT_POINTS, order: str = "seq") -> DataFrame:
    """The ``n`` greatest distinct ``order`` values per ``by`` group, with ``recency`` 1 = newest.

    ``dense_rank() <= n`` is planned as a window group limit, which trims every input
    partition to ``n`` keys per group before the shuffle; repeated rows are dropped from
    that small remainder.
    """
    by = list(by)
    newest_first = Window.partitionBy(*by).orderBy(F.col(order).desc())
    top = df.withColumn("_rank", F.dense_rank().over(newest_first)).where(F.col("_rank") <= n)
    once = top.dropDuplicates([*by, order]).drop("_rank")
    return once.withColumn("recency", F.row_number().over(newest_first).cast("int"))


def hourly_power(per_second: DataFrame) -> DataFrame:
    """Per device and UTC hour: seconds, valued seconds, mean and max value."""
    return per_second.groupBy("device_id", utc_hour("window_start").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_seconds"),
        F.count("value").alias("n_valued"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def value_quantiles(log: DataFrame, qs: Sequence[float] = (0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Per device and source: exact count and approximate quantiles of non-NULL values.

    ``percentile_approx`` returns values of the group within ``1 / accuracy`` of the
    requested rank and merges partial sketches, so no group is ever gathered whole.
    """
    clean = distinct_rows(log).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(qs), accuracy)
    out = clean.groupBy("device_id", "source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return out.select("device_id", "source", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def active_devices_per_day(*tables: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day over any number of telemetry tables."""
    days = None
    for t in tables:
        part = t.select(utc_day("ts").alias("day"), "device_id")
        days = part if days is None else days.unionByName(part)
    return days.groupBy("day").agg(F.approx_count_distinct("device_id", rsd).alias("devices"))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Per device: distinct events, repeats, late events and the largest lateness in seconds.

    An event's lateness is the latest ``ts`` among the device's events with a smaller
    ``seq``, minus its own ``ts`` (0 when negative or first).
    """
    from tremolo.operators.asof import running_max_before

    once = events.groupBy("device_id", "seq").agg(F.count(F.lit(1)).alias("_copies"), F.first("ts").alias("ts"))
    with_prev = running_max_before(once, ["device_id"], "seq", F.col("ts"), "_prev_max")
    late = F.greatest(F.coalesce(seconds_between(F.col("_prev_max"), F.col("ts")), F.lit(0.0)), F.lit(0.0))
    return with_prev.withColumn("_late", late).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeats"),
        F.count(F.when(F.col("_late") > 0, 1)).alias("n_late"),
        F.max("_late").alias("max_lateness_s"),
    )


def monitoring_sessions(rows: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """When the power monitors of each device ran: start, end, readings and mean power of each session.

    A row more than ``gap_us`` after the one before it, both sources together, begins a new session. Rows are
    first summed up in slots as long as the gap; a slot never holds two sessions, so only slots are put in
    order, and a busy device's rows spread over all its slots.
    """
    slotted = rows.select(
        "device_id", "seq", "ts", "source", "value", F.floor(F.unix_micros("ts") / gap_us).alias("slot")
    ).repartition("device_id", "slot").dropDuplicates(["device_id", "slot", "seq"])
    parts = [(s, F.when(F.col("source") == s, F.col("value"))) for s in SOURCES]
    slots = slotted.groupBy("device_id", "slot").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        *(F.sum(v).alias(f"sum_{s}") for s, v in parts), *(F.count(v).alias(f"n_{s}") for s, v in parts),
    )
    order = Window.partitionBy("device_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = slots.withColumn("begins", (pause > gap_us).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.withColumn("session", F.coalesce("session", F.lit(0))).groupBy("device_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("readings"),
        *(F.try_divide(F.sum(f"sum_{s}"), F.sum(f"n_{s}")).alias(f"mean_{s}") for s in SOURCES),
    ).drop("session")
