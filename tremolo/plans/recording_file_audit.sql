-- Per file: accepted, state, load, rows, NULL readings per channel, three-channel flag, landing time.
WITH per_file AS (
    SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name, count(*) AS n_rows,
           count(*) - count(a1) AS null_a1, count(*) - count(a2) AS null_a2,
           count(*) - count(a3) AS null_a3, count(*) - count(a4) AS null_a4,
           max(file_modified) AS landed
    FROM vibration_rows GROUP BY file_path
)
SELECT file_path, name, substr(name, 1, 1) IN ('h', 'b') AS accepted,
       CASE WHEN substr(name, 1, 1) IN ('h', 'b') THEN substr(name, 1, 1) END AS state,
       CASE WHEN substr(name, 1, 1) IN ('h', 'b') THEN TRY_CAST(split_part(substr(name, 6), '.', 1) AS INTEGER) END AS load,
       n_rows, null_a1, null_a2, null_a3, null_a4, null_a4 = n_rows AS three_channel, landed
FROM per_file
