-- Weight statistics per valid checkpoint and Linear layer.
WITH parsed AS (
    SELECT file_name, body, json_valid(body) AS parses FROM checkpoints
),
layered AS (
    SELECT file_name, parses,
           CASE WHEN parses AND json_keys(body) = ['seq'] THEN json_extract(body, '$.seq') WHEN parses THEN CAST(body AS JSON) END AS layers
    FROM parsed
),
linear AS (
    SELECT file_name, CAST(split_part(k, '_', 1) AS INTEGER) AS layer,
           json_array_length(CAST(json_extract_string(layers, '$."' || k || '".weight') AS JSON)) AS n_rows,
           json_array_length(json_extract(CAST(json_extract_string(layers, '$."' || k || '".weight') AS JSON), '$[0]')) AS n_cols
    FROM (SELECT file_name, layers, unnest(json_keys(layers)) AS k FROM layered WHERE parses)
    WHERE k LIKE '%Linear%'
),
chained AS (
    SELECT file_name,
           bool_and(CASE WHEN prev_cols IS NULL THEN n_rows = 16 ELSE n_rows = prev_cols END)
             AND arg_max(n_cols, layer) = 2 AS shapes_chain
    FROM (SELECT *, lag(n_cols) OVER (PARTITION BY file_name ORDER BY layer) AS prev_cols FROM linear)
    GROUP BY file_name
),
validation AS (
    SELECT l.file_name, l.parses,
           CASE WHEN l.parses THEN CAST(len(json_keys(l.layers)) AS INTEGER) END AS n_layers,
           CASE WHEN l.parses THEN coalesce(c.shapes_chain, false) END AS shapes_chain,
           l.parses AND coalesce(c.shapes_chain, false) AS valid
    FROM layered l LEFT JOIN chained c ON c.file_name = l.file_name
),
param_text AS (
    SELECT v.file_name, CAST(split_part(k, '_', 1) AS INTEGER) AS layer, substr(k, strpos(k, '_') + 1) AS kind, p AS param,
           trim(json_extract_string(l.layers, '$."' || k || '"."' || p || '"')) AS text
    FROM (SELECT file_name, layers, unnest(json_keys(layers)) AS k FROM layered WHERE parses) l
    JOIN validation v ON v.file_name = l.file_name AND v.valid,
    LATERAL (SELECT unnest(json_keys(json_extract(l.layers, '$."' || k || '"'))) AS p)
),
matrices AS (
    SELECT *, CASE WHEN text LIKE '[[%' THEN CAST(text AS DOUBLE[][])
                   WHEN text LIKE '[%' THEN list_transform(CAST(text AS DOUBLE[]), lambda x: [x])
                   WHEN TRY_CAST(text AS DOUBLE) IS NOT NULL THEN [[TRY_CAST(text AS DOUBLE)]] END AS m
    FROM param_text
),
params AS (
    SELECT file_name AS model_id,
           CASE WHEN file_name LIKE 'SynNet\_%' ESCAPE '\' THEN 'direct' WHEN file_name LIKE 'converted\_%' ESCAPE '\' THEN 'converted' ELSE 'ann' END AS family,
           CASE WHEN file_name LIKE 'SynNet\_%' ESCAPE '\' OR file_name LIKE 'converted\_%' ESCAPE '\'
                THEN TRY_CAST(regexp_extract(file_name, '(\d+)timesteps', 1) AS INTEGER) END AS timesteps,
           layer, kind, param, CAST(i - 1 AS INTEGER) AS i, CAST(j - 1 AS INTEGER) AS j, value
    FROM (
        SELECT file_name, layer, kind, param, i, unnest(row_vals) AS value, unnest(range(1, len(row_vals) + 1)) AS j
        FROM (SELECT file_name, layer, kind, param, unnest(m) AS row_vals, unnest(range(1, len(m) + 1)) AS i
              FROM matrices WHERE m IS NOT NULL)
    )
    WHERE value IS NOT NULL
)
SELECT model_id, family, layer, CAST(max(i) + 1 AS INTEGER) AS n_in, CAST(max(j) + 1 AS INTEGER) AS n_out,
       count(*) AS n_weights, avg(value) AS mean_weight, max(abs(value)) AS max_abs_weight,
       count(*) FILTER (WHERE value = 0) / count(*) AS zero_share
FROM params WHERE kind LIKE '%Linear%' AND param = 'weight'
GROUP BY model_id, family, layer
