"""Telemetry jobs: board and host power, the energy log, idle baselines and the sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremolo.operators import telemetry as tel
from tremolo.operators.asof import asof_latest
from tremolo.functions.moments import feature_columns, window_moments
from tremolo.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_floor
from tremolo.operators.features import FEATURE_CHANNELS, count_windows, distribution_distance
from tremolo.operators.joins import checked_broadcast, materialize, size_checked
from tremolo.operators.positions import BLOCK_ROWS, sequence_positions
from tremolo.plans.features import stored_window_features
from tremolo.schemas import FEATURE_COLS
from tremolo.session import scratch_path
from tremolo.sources.baselines import load_baselines, save_baselines
from tremolo.sources.energy_log import scan_energy_log
from tremolo.sources.tables import read_table


def board_power_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Board power per device and second: (mean core + mean io) x 100."""
    return tel.board_power_per_second(read_table(spark, root, "board_power"))


def device_power_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly summary of per-second board power per device."""
    return tel.hourly_power(board_power_per_second(spark, root))


def host_energy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Host readings as energy-log rows: (cpu + gpu) x 1e6, failed readings skipped."""
    return tel.host_energy_rows(read_table(spark, root, "host_power"))


def energy_log(spark: SparkSession, root: str) -> DataFrame:
    """The energy log table read with its declared schema (empty if absent)."""
    return scan_energy_log(spark, f"{root.rstrip('/')}/energy_log.parquet")


def latest_energy(spark: SparkSession, root: str) -> DataFrame:
    """Latest appended board and host value per device; 0 for a source that never reported."""
    return tel.latest_by_source(energy_log(spark, root))


def energy_source_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Mean host against mean board power per device, and their ratio."""
    return tel.source_ratio(energy_log(spark, root))


def power_quantiles_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of logged power per device and source."""
    return tel.value_quantiles(energy_log(spark, root))


def daily_active_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices reporting any telemetry per UTC day."""
    names = ("board_power", "host_power", "energy_log", "sensor_feed")
    return tel.active_devices_per_day(*[read_table(spark, root, n) for n in names])


def board_power_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per device: how late board events arrive against event time, and repeats."""
    return tel.arrival_lateness(read_table(spark, root, "board_power").select("device_id", "seq", "ts"))


def recent_sensor_points(spark: SparkSession, root: str, n: int = tel.RECENT_POINTS) -> DataFrame:
    """The 50 newest accelerometer readings per device (by arrival order)."""
    feed = read_table(spark, root, "sensor_feed").select("device_id", "seq", "ts", "a1", "a2", "a3")
    return tel.recent_points(feed, ["device_id"], n).select("device_id", "seq", "recency", "ts", "a1", "a2", "a3")


def recent_energy_points(spark: SparkSession, root: str, n: int = tel.RECENT_POINTS) -> DataFrame:
    """The 50 newest energy-log values per device and source."""
    return tel.recent_points(energy_log(spark, root), ["device_id", "source"], n).select(
        "device_id", "source", "seq", "recency", "ts", "value"
    )


def _log_values(log: DataFrame) -> DataFrame:
    """Log rows with the value split into a ``xylo`` and a ``mac`` column.

    Repeated rows stay: they cannot change a latest value, and dropping them would shuffle the log.
    """
    return log.select(
        "device_id", "ts", "seq",
        F.when(F.col("source") == tel.XYLO, F.col("value")).alias("xylo"),
        F.when(F.col("source") == tel.MAC, F.col("value")).alias("mac"),
    )


def run_energy_asof(spark: SparkSession, root: str) -> DataFrame:
    """Per comparison run: the device's latest board and host values logged at or before it."""
    runs = tel.distinct_rows(read_table(spark, root, "inference_runs"), ["run_id"]).select(
        "run_id", "device_id", "ts", "ann_time", "snn_time"
    )
    return asof_latest(runs, _log_values(energy_log(spark, root)), ["device_id"], "ts", "ts", ["seq"], ["xylo", "mac"])


def tick_grid(log: DataFrame, every_seconds: int = 1) -> DataFrame:
    """Per device, every ``every_seconds`` from its first to its last ``ts`` (both floored).

    The grid is generated per device and UTC day on rows spread over all tasks, so a long
    span never builds in one place. All arithmetic is on epoch seconds.
    """
    spark = log.sparkSession
    span = log.groupBy("device_id").agg(
        F.floor(F.min(F.unix_micros("ts")) / 1_000_000).alias("lo"),
        F.floor(F.max(F.unix_micros("ts")) / 1_000_000).alias("hi"),
    )
    day = F.lit(SECONDS_PER_DAY)
    days = span.select(
        "device_id", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / day) * day, F.floor(F.col("hi") / day) * day, day)).alias("day"),
    ).repartition(spark.sparkContext.defaultParallelism, "device_id", "day")
    step = F.lit(every_seconds)
    first = F.col("lo") + F.greatest(F.lit(0), F.ceil((F.col("day") - F.col("lo")) / step).cast("long")) * step
    last = F.least(F.col("day") + day - 1, F.col("hi"))
    return days.where(first <= last).select(
        "device_id", F.explode(F.sequence(first, last, step)).alias("_s"),
    ).select("device_id", F.timestamp_seconds("_s").alias("tick"))


def energy_timeline(spark: SparkSession, root: str, every_seconds: int = 1) -> DataFrame:
    """Per device and second: latest board and host values so far, 0 before the first reading.

    Values change only at the seconds where a reading first applies, so the timeline is
    built from segments: every hour of a device's span and every such second start a
    segment, an as-of lookup gives each start its values (a table the size of the log,
    not of the grid), and each segment is expanded into its seconds directly. Segments
    never cross an hour, so no expansion is larger than an hour of ticks, and the only
    window runs over segment starts within one device-hour.
    """
    if every_seconds != 1:
        log = energy_log(spark, root)
        filled = asof_latest(tick_grid(log, every_seconds), _log_values(log), ["device_id"], "tick", "ts", ["seq"], ["xylo", "mac"])
        return filled.select(
            "device_id", "tick", F.coalesce("xylo", F.lit(0.0)).alias("xylo"), F.coalesce("mac", F.lit(0.0)).alias("mac")
        )
    return timeline_segments(energy_log(spark, root))


def timeline_segments(log: DataFrame) -> DataFrame:
    """The per-second timeline of a log, expanded from value segments (see ``energy_timeline``)."""
    spark = log.sparkSession
    hour = F.lit(SECONDS_PER_HOUR)
    span = materialize(log.groupBy("device_id").agg(
        F.floor(F.min(F.unix_micros("ts")) / 1_000_000).alias("lo"),
        F.floor(F.max(F.unix_micros("ts")) / 1_000_000).alias("hi"),
    ))
    ends = size_checked(span.select("device_id", "hi"))
    hours = span.select(
        "device_id", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / hour) * hour, F.floor(F.col("hi") / hour) * hour, hour)).alias("_h"),
    ).select("device_id", F.greatest("_h", "lo").alias("start"))
    values = _log_values(log)
    # The first whole second at or after each reading: where its value starts to show.
    applies = F.ceil(F.unix_micros("ts") / 1_000_000)
    changes = (
        values.select("device_id", applies.alias("start"))
        .join(ends, "device_id")
        .where(F.col("start") <= F.col("hi"))
        .select("device_id", "start")
    )
    starts = hours.unionByName(changes).distinct().withColumn("tick", F.timestamp_seconds("start"))
    valued = asof_latest(starts, values, ["device_id"], "tick", "ts", ["seq"], ["xylo", "mac"])
    in_hour = Window.partitionBy("device_id", F.floor(F.col("start") / hour)).orderBy("start")
    hour_end = F.floor(F.col("start") / hour) * hour + hour - 1
    segments = valued.join(ends, "device_id").withColumn(
        "stop", F.least(F.coalesce(F.lead("start").over(in_hour) - 1, hour_end), hour_end, F.col("hi"))
    )
    # A segment grows by up to 3,600 times below, which adaptive merging of partitions cannot foresee.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    expanded = segments.repartition(partitions, "device_id", "start").select(
        "device_id",
        F.explode(F.sequence(F.col("start"), F.col("stop"))).alias("_s"),
        F.coalesce("xylo", F.lit(0.0)).alias("xylo"),
        F.coalesce("mac", F.lit(0.0)).alias("mac"),
    )
    return expanded.select("device_id", F.timestamp_seconds("_s").alias("tick"), "xylo", "mac")


def readings_after_requests(requests: DataFrame, readings: DataFrame, n: int) -> DataFrame:
    """The readings of the first ``n`` + 1 hours with any, from each request's own hour on.

    They hold the next ``n`` readings of every request, since each later hour has at least one. Only the
    hours that a device has readings in are put in order, not the readings.
    """
    hours = readings.select("device_id", F.floor(F.unix_seconds("ts") / SECONDS_PER_HOUR).alias("hour")).distinct()
    asked = requests.select("device_id", F.floor(F.unix_seconds("requested_at") / SECONDS_PER_HOUR).alias("hour")).distinct()
    both = hours.withColumn("held", F.lit(1)).unionByName(asked.withColumn("held", F.lit(0)))
    ranked = both.withColumn("rank", F.sum("held").over(Window.partitionBy("device_id").orderBy("hour", "held")))
    wanted = ranked.where("held = 0").select(
        "device_id", F.explode(F.transform(F.sequence(F.lit(1), F.lit(n + 1)), lambda k: F.col("rank") + k)).alias("rank")
    ).distinct()
    near = ranked.where("held = 1").join(wanted, ["device_id", "rank"], "left_semi").select("device_id", "hour")
    return readings.withColumn("hour", F.floor(F.unix_seconds("ts") / SECONDS_PER_HOUR)).join(
        checked_broadcast(near), ["device_id", "hour"], "left_semi"
    ).drop("hour")


def measure_baselines(requests: DataFrame, readings: DataFrame, n: int = tel.BASELINE_READINGS, scale: float = tel.BASELINE_SCALE) -> DataFrame:
    """Per request: the device's first ``n`` complete host readings at or after ``requested_at``.

    Readings get a per-device position by ``(ts, seq)``; an as-of lookup gives each request
    the position of the last reading before it, and the next ``n`` positions are fetched by
    an equi-join. Only readings of the hours after a request are moved and put in order.
    """
    complete = readings.where(F.col("cpu").isNotNull() & F.col("gpu").isNotNull())
    ok = tel.distinct_rows(readings_after_requests(requests, complete, n))
    ordered = ok.select(
        "device_id", "ts", "seq", ((F.col("cpu") + F.col("gpu")) * F.lit(scale)).alias("reading"),
        F.unix_micros("ts").alias("_us"),
    )
    by_time = Window.partitionBy("device_id", utc_floor("ts", SECONDS_PER_DAY)).orderBy("ts", "seq")
    ranked = ordered.withColumn("_rank_in_day", F.row_number().over(by_time))
    positioned = sequence_positions(
        ranked.withColumn("_day", utc_floor("ts", SECONDS_PER_DAY)),
        group_cols=["device_id"],
        block_cols=["_day"],
        order_cols=["ts", "seq"],
        dense_col="_rank_in_day",
        pos_col="pos",
        total_col="_device_rows",
    )
    before = asof_latest(
        requests.select("baseline_id", "device_id", "requested_at"),
        positioned.select("device_id", "ts", "seq", "pos"),
        ["device_id"], "requested_at", "ts", ["seq"], ["pos"], inclusive=False,
    ).withColumn("_first", F.coalesce(F.col("pos") + 1, F.lit(0)))
    wanted = before.select(
        "baseline_id", "device_id", "requested_at",
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"), "_first",
    ).withColumn("pos", F.col("_first") + F.col("k"))
    got = wanted.join(positioned.select("device_id", "pos", "reading"), ["device_id", "pos"], "left")
    per_request = got.groupBy("baseline_id", "device_id", "requested_at").agg(
        F.array_sort(F.collect_list(F.when(F.col("reading").isNotNull(), F.struct("k", "reading")))).alias("_r")
    )
    readings_arr = F.transform("_r", lambda s: s["reading"])
    return per_request.select(
        "baseline_id", "device_id", "requested_at",
        F.size("_r").cast("int").alias("n_readings"),
        readings_arr.alias("readings"),
        F.when(F.size("_r") == n, F.aggregate(readings_arr, F.lit(0.0), lambda a, x: a + x) / n).alias("baseline_energy"),
    )


def idle_baseline(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Measure every requested idle baseline and store the latest per device.

    The measured rows are written first, so saving and returning them measures only once.
    """
    path = scratch_path(spark, "measured_baselines")
    measure_baselines(read_table(spark, root, "baseline_requests"), read_table(spark, root, "host_power")).write.parquet(path)
    measured = spark.read.parquet(path)
    store = store or scratch_path(spark, "baselines")
    save_baselines(spark, measured, store)
    return measured


def current_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Each device's stored baseline: its latest successful measurement, read back from the store."""
    store = scratch_path(spark, "baselines")
    idle_baseline(spark, root, store)
    return load_baselines(spark, store).select("device_id", "baseline_id", "requested_at", "baseline_energy")


def net_energy_over_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Host log values minus the idle baseline in force at that time, on the log's scale."""
    mac = tel.distinct_rows(energy_log(spark, root)).where(F.col("source") == tel.MAC).select("device_id", "seq", "ts", "value")
    measured = measure_baselines(read_table(spark, root, "baseline_requests"), read_table(spark, root, "host_power"))
    ok = measured.where(F.col("baseline_energy").isNotNull()).select(
        "device_id", "requested_at", "baseline_id", "baseline_energy"
    )
    joined = asof_latest(mac, ok, ["device_id"], "ts", "requested_at", ["baseline_id"], ["baseline_id", "baseline_energy"])
    factor = tel.HOST_SCALE / tel.BASELINE_SCALE
    return joined.select(
        "device_id", "seq", "ts", "value", "baseline_id",
        (F.col("value") - F.lit(factor) * F.col("baseline_energy")).alias("net_value"),
    )


def sensor_window_features(spark: SparkSession, root: str, size: int = 300) -> DataFrame:
    """Vibration statistics over consecutive 300-reading windows of each device's live feed."""
    feed = tel.distinct_rows(read_table(spark, root, "sensor_feed").select("device_id", "seq", *FEATURE_CHANNELS))
    positioned = sequence_positions(
        feed, ["device_id"], [F.floor(F.col("seq") / BLOCK_ROWS)], ["seq"], "seq", "pos", "device_rows"
    )
    kept = count_windows(positioned, "pos", "device_rows", size)
    aggs = [a for ch in FEATURE_CHANNELS for a in window_moments(ch)]
    wide = kept.groupBy("device_id", "window_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), *aggs
    )
    return wide.select("device_id", "window_id", "first_seq", "last_seq", *feature_columns(FEATURE_CHANNELS, start=1))


def live_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution over the live feeds lies from that over the recordings."""
    return distribution_distance(stored_window_features(spark, root), sensor_window_features(spark, root), FEATURE_COLS[1:])


def energy_log_ingest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append both monitors' rows to one durable energy log, exactly once, and read it back.

    Board rows (per second, ``ts`` = window start) and host rows are keyed by source,
    device and window or reading; the append inserts only keys the log lacks, so a
    stopped-and-restarted or repeated run adds nothing twice.
    """
    from tremolo.sources.energy_log import ingest_rows, scan_ingested

    path = path or scratch_path(spark, "energy_log")
    board = board_power_per_second(spark, root).select(
        "device_id", F.col("window_start").alias("ts"), "source", "value",
        F.unix_micros("window_start").alias("entry"),
    )
    host = host_energy_rows(spark, root).select("device_id", "ts", "source", "value", F.col("seq").alias("entry"))
    ingest_rows(spark, path, board)
    ingest_rows(spark, path, host)
    return scan_ingested(spark, path)


def monitoring_sessions(spark: SparkSession, root: str) -> DataFrame:
    """When each device's power monitors ran, and the mean power of each session."""
    return tel.monitoring_sessions(read_table(spark, root, "field_power"))
