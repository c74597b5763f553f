-- Per device and second: latest non-NULL board and host values so far, 0 before the first.
WITH log AS (SELECT DISTINCT device_id, seq, ts, source, value FROM energy_log),
span AS (SELECT device_id, date_trunc('second', min(ts)) AS lo, date_trunc('second', max(ts)) AS hi FROM log GROUP BY device_id),
ticks AS (SELECT device_id, unnest(generate_series(lo, hi, INTERVAL 1 SECOND)) AS tick FROM span),
events AS (
    SELECT device_id, tick AS t, 1 AS side, NULL::BIGINT AS seq, NULL::DOUBLE AS xv, NULL::DOUBLE AS mv, true AS is_tick FROM ticks
    UNION ALL
    SELECT device_id, ts, 0, seq, CASE WHEN source = 'xylo' THEN value END, CASE WHEN source = 'mac' THEN value END, false
    FROM log WHERE value IS NOT NULL
),
filled AS (
    SELECT device_id, t, is_tick,
           last_value(xv IGNORE NULLS) OVER w AS xylo, last_value(mv IGNORE NULLS) OVER w AS mac
    FROM events
    WINDOW w AS (PARTITION BY device_id ORDER BY t, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT device_id, t AS tick, coalesce(xylo, 0.0) AS xylo, coalesce(mac, 0.0) AS mac FROM filled WHERE is_tick
