-- Each device's latest successful baseline.
WITH readings AS (
    SELECT DISTINCT device_id, seq, ts, (cpu + gpu) * 1000 AS reading
    FROM host_power WHERE cpu IS NOT NULL AND gpu IS NOT NULL
),
picked AS (
    SELECT b.baseline_id, b.device_id, b.requested_at, r.reading, r.ts, r.seq
    FROM baseline_requests b, LATERAL (
        SELECT reading, ts, seq FROM readings r
        WHERE r.device_id = b.device_id AND r.ts >= b.requested_at
        ORDER BY ts, seq LIMIT 5
    ) r
),
measured AS (
    SELECT b.baseline_id, b.device_id, b.requested_at,
           CAST(count(p.reading) AS INTEGER) AS n_readings,
           coalesce(list(p.reading ORDER BY p.ts, p.seq) FILTER (WHERE p.reading IS NOT NULL), []) AS readings,
           CASE WHEN count(p.reading) = 5 THEN avg(p.reading) END AS baseline_energy
    FROM baseline_requests b LEFT JOIN picked p ON p.baseline_id = b.baseline_id
    GROUP BY b.baseline_id, b.device_id, b.requested_at
)
SELECT device_id, baseline_id, requested_at, baseline_energy FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY requested_at DESC, baseline_id DESC) AS r
    FROM measured WHERE baseline_energy IS NOT NULL
) WHERE r = 1
