-- Rows, files and kept 300-sample windows of every state and load series.
WITH accepted AS (
    SELECT file_path, row_in_file, a1, a2, a3, a4,
           substr(regexp_extract(file_path, '[^/]*$'), 1, 1) AS state,
           CAST(split_part(substr(regexp_extract(file_path, '[^/]*$'), 6), '.', 1) AS INTEGER) AS load
    FROM vibration_rows
    WHERE substr(regexp_extract(file_path, '[^/]*$'), 1, 1) IN ('h', 'b')
)
SELECT state, load, count(*) AS n_rows, count(DISTINCT file_path) AS n_files,
       CAST((count(*) - 1) // 300 AS BIGINT) AS n_windows
FROM accepted
GROUP BY state, load
