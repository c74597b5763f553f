-- Mean board and host power logged while each run executed: [ts - (ann_time + snn_time), ts].
WITH runs AS (
    SELECT DISTINCT run_id, device_id, ts, ann_time, snn_time FROM inference_runs
),
spans AS (
    SELECT run_id, device_id,
           epoch_us(ts) - CAST(trunc((coalesce(ann_time, 0) + coalesce(snn_time, 0)) * 1000000) AS BIGINT) AS start_us,
           epoch_us(ts) AS end_us
    FROM runs
),
log AS (SELECT DISTINCT device_id, seq, ts, source, value FROM energy_log WHERE value IS NOT NULL)
SELECT s.run_id, s.device_id, make_timestamp(s.start_us) AS started, make_timestamp(s.end_us) AS ended,
       count(l.value) FILTER (WHERE l.source = 'xylo') AS n_xylo, avg(l.value) FILTER (WHERE l.source = 'xylo') AS mean_xylo,
       count(l.value) FILTER (WHERE l.source = 'mac') AS n_mac, avg(l.value) FILTER (WHERE l.source = 'mac') AS mean_mac
FROM spans s LEFT JOIN log l
  ON l.device_id = s.device_id AND epoch_us(l.ts) BETWEEN s.start_us AND s.end_us
GROUP BY s.run_id, s.device_id, s.start_us, s.end_us
