-- Standardize with mean and deviation of training windows only.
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
),
raw AS (
    SELECT state, load, CAST(window_id AS BIGINT) AS window_id, CAST(load AS DOUBLE) AS f0,
           CASE WHEN count(a1) = count(*) THEN avg(a1) END AS f1,
           CASE WHEN count(a1) = count(*) THEN CASE WHEN min(a1) = max(a1) THEN 0.0 ELSE stddev_pop(a1) END END AS f2,
           CASE WHEN count(a1) = count(*) AND min(a1) < max(a1) THEN kurtosis_pop(a1) END AS f3,
           CASE WHEN count(a1) = count(*) AND min(a1) < max(a1) THEN skewness(a1) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS f4,
           CASE WHEN count(a1) = count(*) THEN 0.0 END AS f5,
           CASE WHEN count(a2) = count(*) THEN avg(a2) END AS f6,
           CASE WHEN count(a2) = count(*) THEN CASE WHEN min(a2) = max(a2) THEN 0.0 ELSE stddev_pop(a2) END END AS f7,
           CASE WHEN count(a2) = count(*) AND min(a2) < max(a2) THEN kurtosis_pop(a2) END AS f8,
           CASE WHEN count(a2) = count(*) AND min(a2) < max(a2) THEN skewness(a2) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS f9,
           CASE WHEN count(a2) = count(*) THEN 0.0 END AS f10,
           CASE WHEN count(a3) = count(*) THEN avg(a3) END AS f11,
           CASE WHEN count(a3) = count(*) THEN CASE WHEN min(a3) = max(a3) THEN 0.0 ELSE stddev_pop(a3) END END AS f12,
           CASE WHEN count(a3) = count(*) AND min(a3) < max(a3) THEN kurtosis_pop(a3) END AS f13,
           CASE WHEN count(a3) = count(*) AND min(a3) < max(a3) THEN skewness(a3) * (count(*) - 2) / sqrt(count(*) * (count(*) - 1)) END AS f14,
           CASE WHEN count(a3) = count(*) THEN 0.0 END AS f15,
           CAST(state = 'b' AS INTEGER) AS label
    FROM windows
    GROUP BY state, load, window_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || state || ':' || CAST(load AS VARCHAR) || ':' || CAST(window_id AS VARCHAR))) - 1 AS position,
           count(*) OVER () AS n_total
    FROM raw
),
splits AS (
    SELECT *, CASE WHEN position < floor(CAST(n_total AS DOUBLE) * 0.7) THEN 'train'
                   WHEN position < floor(CAST(n_total AS DOUBLE) * 0.7) + floor(CAST(n_total AS DOUBLE) * 0.1) THEN 'val'
                   ELSE 'test' END AS split
    FROM ranked
)
SELECT state, load, window_id, split,
       (f0 - avg(f0) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f0) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f0,
       (f1 - avg(f1) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f1) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f1,
       (f2 - avg(f2) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f2) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f2,
       (f3 - avg(f3) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f3) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f3,
       (f4 - avg(f4) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f4) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f4,
       (f5 - avg(f5) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f5) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f5,
       (f6 - avg(f6) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f6) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f6,
       (f7 - avg(f7) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f7) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f7,
       (f8 - avg(f8) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f8) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f8,
       (f9 - avg(f9) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f9) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f9,
       (f10 - avg(f10) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f10) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f10,
       (f11 - avg(f11) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f11) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f11,
       (f12 - avg(f12) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f12) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f12,
       (f13 - avg(f13) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f13) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f13,
       (f14 - avg(f14) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f14) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f14,
       (f15 - avg(f15) FILTER (WHERE split = 'train') OVER ()) / (stddev_pop(f15) FILTER (WHERE split = 'train') OVER () + 0.000001) AS f15,
       label
FROM splits
