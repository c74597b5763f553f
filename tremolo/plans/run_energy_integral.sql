-- Board and host energy of each metered run: its overlap with every second of the power timeline.
WITH spans AS (
    SELECT run_id, device_id, seconds, epoch_us(ts) AS end_us,
           epoch_us(ts) - CAST(round(seconds * 1000000) AS BIGINT) AS start_us
    FROM (SELECT DISTINCT run_id, device_id, ts, greatest(coalesce(ann_time, 0), coalesce(snn_time, 0)) AS seconds FROM metered_runs)
),
log AS (SELECT DISTINCT device_id, seq, epoch_us(ts) AS us, source, value FROM metered_power),
reach AS (SELECT device_id, min(us) // 1000000 AS lo, max(us) // 1000000 AS hi FROM log GROUP BY device_id),
ticks AS (
    SELECT run_id, device_id, start_us, end_us, unnest(range(
        greatest(lo, start_us // 1000000), least(hi, (end_us - 1) // 1000000) + 1)) AS tick
    FROM spans JOIN reach USING (device_id) WHERE start_us < end_us
),
latest AS (
    SELECT t.run_id, t.tick,
           least(t.end_us, (t.tick + 1) * 1000000) - greatest(t.start_us, t.tick * 1000000) AS part,
           arg_max(l.value, (l.us, l.seq)) FILTER (WHERE l.source = 'xylo') AS xylo,
           arg_max(l.value, (l.us, l.seq)) FILTER (WHERE l.source = 'mac') AS mac
    FROM ticks t LEFT JOIN log l ON l.device_id = t.device_id AND l.us <= t.tick * 1000000 AND l.value IS NOT NULL
    GROUP BY ALL
),
energy AS (
    SELECT run_id, sum(coalesce(xylo, 0) * part / 1000000) AS xylo_energy, sum(coalesce(mac, 0) * part / 1000000) AS mac_energy
    FROM latest GROUP BY run_id
),
means AS (
    SELECT run_id, avg(value) FILTER (WHERE source = 'xylo') AS mean_xylo, avg(value) FILTER (WHERE source = 'mac') AS mean_mac
    FROM spans s JOIN log l ON l.device_id = s.device_id AND l.us >= s.start_us AND l.us < s.end_us GROUP BY run_id
)
SELECT run_id, device_id, seconds, xylo_energy, mac_energy, mean_xylo, mean_mac
FROM spans LEFT JOIN energy USING (run_id) LEFT JOIN means USING (run_id)
