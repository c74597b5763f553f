-- Latest non-NULL board and host values at or before each run (brute force).
WITH runs AS (SELECT DISTINCT run_id, device_id, ts, ann_time, snn_time FROM inference_runs),
log AS (SELECT DISTINCT device_id, seq, ts, source, value FROM energy_log WHERE value IS NOT NULL)
SELECT r.run_id, r.device_id, r.ts, r.ann_time, r.snn_time,
       (SELECT l.value FROM log l WHERE l.device_id = r.device_id AND l.source = 'xylo' AND l.ts <= r.ts ORDER BY l.ts DESC, l.seq DESC LIMIT 1) AS xylo,
       (SELECT l.value FROM log l WHERE l.device_id = r.device_id AND l.source = 'mac' AND l.ts <= r.ts ORDER BY l.ts DESC, l.seq DESC LIMIT 1) AS mac
FROM runs r
