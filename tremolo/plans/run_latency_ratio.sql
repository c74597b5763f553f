-- Rounded run times and how many times slower the spiking side was.
-- printf rounds the exact value of a double, but ties to even. A double is a tie at 4 decimals only if it is
-- an odd multiple of 1/32, and at 2 decimals only if it is one of 1/8; these go up.
WITH runs AS (
    SELECT DISTINCT run_id, ann_time, snn_time, CASE WHEN ann_time <> 0 THEN snn_time / ann_time END AS ratio FROM inference_runs
)
SELECT run_id,
       CASE WHEN ann_time * 32 % 2 = 1 THEN (floor(ann_time * 10000) + 1) / 10000
            ELSE CAST(printf('%.4f', ann_time) AS DOUBLE) END AS ann_time,
       CASE WHEN snn_time * 32 % 2 = 1 THEN (floor(snn_time * 10000) + 1) / 10000
            ELSE CAST(printf('%.4f', snn_time) AS DOUBLE) END AS snn_time,
       CASE WHEN ratio * 8 % 2 = 1 THEN (floor(ratio * 100) + 1) / 100
            ELSE CAST(printf('%.2f', ratio) AS DOUBLE) END AS ratio
FROM runs
