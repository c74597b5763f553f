-- Runs per device and UTC day, and failures per side.
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS runs,
       count(CASE WHEN starts_with(ann_output, 'Error:') THEN 1 END) AS ann_errors,
       count(CASE WHEN starts_with(snn_output, 'Error:') THEN 1 END) AS snn_errors,
       count(CASE WHEN NOT coalesce(starts_with(ann_output, 'Error:'), false) AND NOT coalesce(starts_with(snn_output, 'Error:'), false) THEN 1 END) AS clean
FROM (SELECT DISTINCT * FROM inference_runs)
GROUP BY device_id, CAST(ts AS DATE)
