-- Per device: distinct events, repeats, late events and the largest lateness in seconds.
WITH once AS (SELECT device_id, seq, count(*) AS copies, min(ts) AS ts FROM board_power GROUP BY device_id, seq),
prev AS (
    SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM once
),
late AS (
    SELECT *, greatest(coalesce((epoch_us(prev_max) - epoch_us(ts)) / 1000000.0, 0.0), 0.0) AS lateness FROM prev
)
SELECT device_id, count(*) AS n_events, sum(copies) - count(*) AS n_repeats,
       count(CASE WHEN lateness > 0 THEN 1 END) AS n_late, max(lateness) AS max_lateness_s
FROM late GROUP BY device_id
