-- Files with the same readings at the same rows, compared as whole lists.
WITH files AS (
    SELECT file_path, count(*) AS n_rows, min(file_modified) AS landed,
           list({'r': row_in_file, 'a1': a1, 'a2': a2, 'a3': a3, 'a4': a4} ORDER BY row_in_file) AS content
    FROM vibration_rows GROUP BY file_path
)
SELECT file_path, n_rows, count(*) OVER (PARTITION BY content) AS copies,
       first_value(file_path) OVER (PARTITION BY content ORDER BY landed, file_path) AS original
FROM files
