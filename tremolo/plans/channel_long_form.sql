-- One row per accepted sample and channel, NULL readings kept.
WITH accepted AS (
    SELECT file_path, row_in_file, a1, a2, a3, a4,
           substr(regexp_extract(file_path, '[^/]*$'), 1, 1) AS state,
           CAST(split_part(substr(regexp_extract(file_path, '[^/]*$'), 6), '.', 1) AS INTEGER) AS load
    FROM vibration_rows
    WHERE substr(regexp_extract(file_path, '[^/]*$'), 1, 1) IN ('h', 'b')
)
SELECT file_path, state, load, row_in_file AS sample_index, sensor, reading
FROM accepted UNPIVOT INCLUDE NULLS (reading FOR sensor IN (a1, a2, a3, a4))
