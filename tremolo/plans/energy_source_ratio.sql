-- Mean host and board values per device and their ratio.
WITH m AS (
    SELECT device_id, avg(CASE WHEN source = 'xylo' THEN value END) AS mean_xylo,
           avg(CASE WHEN source = 'mac' THEN value END) AS mean_mac
    FROM (SELECT DISTINCT device_id, seq, ts, source, value FROM energy_log)
    GROUP BY device_id
)
SELECT device_id, mean_xylo, mean_mac, CASE WHEN mean_xylo <> 0 THEN mean_mac / mean_xylo END AS mac_to_xylo FROM m
