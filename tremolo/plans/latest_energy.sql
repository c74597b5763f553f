-- Latest appended value per device and source; 0 when a source never reported.
WITH last AS (
    SELECT device_id, source, value,
           row_number() OVER (PARTITION BY device_id, source ORDER BY seq DESC) AS r
    FROM energy_log
)
SELECT d.device_id,
       CASE WHEN x.device_id IS NULL THEN 0.0 ELSE x.value END AS xylo,
       CASE WHEN m.device_id IS NULL THEN 0.0 ELSE m.value END AS mac
FROM (SELECT DISTINCT device_id FROM energy_log) d
LEFT JOIN (SELECT * FROM last WHERE r = 1 AND source = 'xylo') x ON x.device_id = d.device_id
LEFT JOIN (SELECT * FROM last WHERE r = 1 AND source = 'mac') m ON m.device_id = d.device_id
