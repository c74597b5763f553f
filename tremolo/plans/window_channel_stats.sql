-- Five statistics and the NULL count per kept window and channel a1..a3.
WITH accepted AS (
    SELECT file_path, row_in_file, a1, a2, a3, a4,
           substr(regexp_extract(file_path, '[^/]*$'), 1, 1) AS state,
           CAST(split_part(substr(regexp_extract(file_path, '[^/]*$'), 6), '.', 1) AS INTEGER) AS load
    FROM vibration_rows
    WHERE substr(regexp_extract(file_path, '[^/]*$'), 1, 1) IN ('h', 'b')
),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY state, load ORDER BY file_path, row_in_file) - 1 AS pos,
           count(*) OVER (PARTITION BY state, load) AS n
    FROM accepted
),
windows AS (
    SELECT *, pos // 300 AS window_id FROM positioned WHERE pos // 300 < (n - 1) // 300
)
    SELECT state, load, CAST(window_id AS BIGINT) AS window_id, 'a1' AS sensor,
           CASE WHEN count(a1) = count(*) THEN avg(a1) END AS mean, CASE WHEN count(a1) = count(*) THEN CASE WHEN min(a1) = max(a1) THEN 0.0 ELSE stddev_pop(a1) END END AS std,
           CASE WHEN count(a1) = count(*) AND min(a1) < max(a1) THEN kurtosis_pop(a1) END AS kurtosis, CASE WHEN count(a1) = count(*) AND min(a1) < max(a1) THEN skewness(a1) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS skew,
           CASE WHEN count(a1) = count(*) THEN 0.0 END AS moment1, count(*) - count(a1) AS n_null
    FROM windows GROUP BY state, load, window_id
UNION ALL
    SELECT state, load, CAST(window_id AS BIGINT) AS window_id, 'a2' AS sensor,
           CASE WHEN count(a2) = count(*) THEN avg(a2) END AS mean, CASE WHEN count(a2) = count(*) THEN CASE WHEN min(a2) = max(a2) THEN 0.0 ELSE stddev_pop(a2) END END AS std,
           CASE WHEN count(a2) = count(*) AND min(a2) < max(a2) THEN kurtosis_pop(a2) END AS kurtosis, CASE WHEN count(a2) = count(*) AND min(a2) < max(a2) THEN skewness(a2) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS skew,
           CASE WHEN count(a2) = count(*) THEN 0.0 END AS moment1, count(*) - count(a2) AS n_null
    FROM windows GROUP BY state, load, window_id
UNION ALL
    SELECT state, load, CAST(window_id AS BIGINT) AS window_id, 'a3' AS sensor,
           CASE WHEN count(a3) = count(*) THEN avg(a3) END AS mean, CASE WHEN count(a3) = count(*) THEN CASE WHEN min(a3) = max(a3) THEN 0.0 ELSE stddev_pop(a3) END END AS std,
           CASE WHEN count(a3) = count(*) AND min(a3) < max(a3) THEN kurtosis_pop(a3) END AS kurtosis, CASE WHEN count(a3) = count(*) AND min(a3) < max(a3) THEN skewness(a3) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS skew,
           CASE WHEN count(a3) = count(*) THEN 0.0 END AS moment1, count(*) - count(a3) AS n_null
    FROM windows GROUP BY state, load, window_id
