-- Host energy rows (mW) from complete samples.
WITH parts AS (
    SELECT log_id, device_id, unnest(string_split(body, '*** Sampled system activity (')) AS part,
           unnest(range(1, len(string_split(body, '*** Sampled system activity (')) + 1)) AS idx
    FROM power_logs
),
blocks AS (
    SELECT log_id, device_id, part, row_number() OVER (PARTITION BY log_id ORDER BY idx) AS block_no
    FROM parts
    WHERE idx > 1 AND regexp_matches(part, '^[^)]*\) \([0-9.]+ms elapsed\) \*\*\*')
),
samples AS (
    SELECT log_id, CAST(block_no AS INTEGER) AS block_no, device_id,
           CAST(strptime(regexp_replace(regexp_replace(regexp_extract(part, '^([^)]*)\)', 1), '^\S+\s+', ''), '\s+', ' ', 'g'),
                         '%b %d %H:%M:%S %Y %z') AS TIMESTAMPTZ) AS ts,
           CAST(regexp_extract(part, '^[^)]*\) \(([0-9.]+)ms elapsed\)', 1) AS DOUBLE) AS elapsed_ms,
           TRY_CAST(NULLIF(regexp_extract(part, '(?m)^CPU Power: ([0-9.]+) mW\r?$', 1), '') AS DOUBLE) AS cpu_mw,
           TRY_CAST(NULLIF(regexp_extract(part, '(?m)^GPU Power: ([0-9.]+) mW\r?$', 1), '') AS DOUBLE) AS gpu_mw,
           TRY_CAST(NULLIF(regexp_extract(part, '(?m)^ANE Power: ([0-9.]+) mW\r?$', 1), '') AS DOUBLE) AS ane_mw,
           TRY_CAST(NULLIF(regexp_extract(part, '(?m)^Combined Power \(CPU \+ GPU \+ ANE\): ([0-9.]+) mW\r?$', 1), '') AS DOUBLE) AS combined_mw
    FROM blocks
)
SELECT log_id, block_no, device_id, ts, 'mac' AS source, cpu_mw + gpu_mw AS value
FROM samples WHERE cpu_mw IS NOT NULL AND gpu_mw IS NOT NULL
