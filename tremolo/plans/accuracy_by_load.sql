-- Test accuracy of the ANN and the default spiking network per state and load.
WITH RECURSIVE parsed AS (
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
),
accepted AS (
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
gearbox AS (
    SELECT state, load, window_id,
           (f0 - avg(f0) OVER ()) / (stddev_pop(f0) OVER () + 0.000001) AS f0,
           (f1 - avg(f1) OVER ()) / (stddev_pop(f1) OVER () + 0.000001) AS f1,
           (f2 - avg(f2) OVER ()) / (stddev_pop(f2) OVER () + 0.000001) AS f2,
           (f3 - avg(f3) OVER ()) / (stddev_pop(f3) OVER () + 0.000001) AS f3,
           (f4 - avg(f4) OVER ()) / (stddev_pop(f4) OVER () + 0.000001) AS f4,
           (f5 - avg(f5) OVER ()) / (stddev_pop(f5) OVER () + 0.000001) AS f5,
           (f6 - avg(f6) OVER ()) / (stddev_pop(f6) OVER () + 0.000001) AS f6,
           (f7 - avg(f7) OVER ()) / (stddev_pop(f7) OVER () + 0.000001) AS f7,
           (f8 - avg(f8) OVER ()) / (stddev_pop(f8) OVER () + 0.000001) AS f8,
           (f9 - avg(f9) OVER ()) / (stddev_pop(f9) OVER () + 0.000001) AS f9,
           (f10 - avg(f10) OVER ()) / (stddev_pop(f10) OVER () + 0.000001) AS f10,
           (f11 - avg(f11) OVER ()) / (stddev_pop(f11) OVER () + 0.000001) AS f11,
           (f12 - avg(f12) OVER ()) / (stddev_pop(f12) OVER () + 0.000001) AS f12,
           (f13 - avg(f13) OVER ()) / (stddev_pop(f13) OVER () + 0.000001) AS f13,
           (f14 - avg(f14) OVER ()) / (stddev_pop(f14) OVER () + 0.000001) AS f14,
           (f15 - avg(f15) OVER ()) / (stddev_pop(f15) OVER () + 0.000001) AS f15,
           label
    FROM raw
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || state || ':' || CAST(load AS VARCHAR) || ':' || CAST(window_id AS VARCHAR)), state, load, window_id) - 1 AS position,
           count(*) OVER () AS n_total
    FROM gearbox
),
splits AS (
    SELECT *, CASE WHEN position < floor(CAST(n_total AS DOUBLE) * 0.7) THEN 'train'
                   WHEN position < floor(CAST(n_total AS DOUBLE) * 0.7) + floor(CAST(n_total AS DOUBLE) * 0.1) THEN 'val'
                   ELSE 'test' END AS split
    FROM ranked
),
model AS (SELECT * FROM params WHERE model_id = 'converted_rp_model_20epochs_50timesteps_kaggle.json'),
snn_linear AS (
    SELECT layer, row_number() OVER (ORDER BY layer) AS k, max(j) + 1 AS n_out
    FROM model WHERE kind LIKE '%Linear%' AND param = 'weight' GROUP BY layer
),
lif AS (
    SELECT DISTINCT m.layer, (SELECT max(k) FROM snn_linear l WHERE l.layer < m.layer) AS k
    FROM model m WHERE m.kind LIKE '%LIF%'
),
wcols AS (
    SELECT l.k, m.j, list(m.value ORDER BY m.i) AS col
    FROM model m JOIN snn_linear l ON l.layer = m.layer WHERE m.param = 'weight' GROUP BY l.k, m.j
),
weights AS (SELECT k, list(col ORDER BY j) AS w FROM wcols GROUP BY k),
lifvals AS (
    SELECT f.k, m.param, list(m.value ORDER BY m.i, m.j) AS v
    FROM model m JOIN lif f ON f.layer = m.layer GROUP BY f.k, m.param
),
pairs AS (
    SELECT w.k, l.n_out AS n, w.w,
           (SELECT v[1] FROM lifvals v WHERE v.k = w.k AND v.param = 'dt') AS dt,
           (SELECT v[1] FROM lifvals v WHERE v.k = w.k AND v.param = 'max_spikes_per_dt') AS cap,
           (SELECT CASE WHEN len(v) = 1 THEN list_resize(v, l.n_out, v[1]) ELSE v END FROM lifvals v WHERE v.k = w.k AND v.param = 'tau_syn') AS tau_syn,
           (SELECT CASE WHEN len(v) = 1 THEN list_resize(v, l.n_out, v[1]) ELSE v END FROM lifvals v WHERE v.k = w.k AND v.param = 'tau_mem') AS tau_mem,
           (SELECT CASE WHEN len(v) = 1 THEN list_resize(v, l.n_out, v[1]) ELSE v END FROM lifvals v WHERE v.k = w.k AND v.param = 'bias') AS bias,
           (SELECT CASE WHEN len(v) = 1 THEN list_resize(v, l.n_out, v[1]) ELSE v END FROM lifvals v WHERE v.k = w.k AND v.param = 'threshold') AS thr
    FROM weights w JOIN snn_linear l ON l.k = w.k
),
net AS MATERIALIZED (
    SELECT
        max(n) FILTER (WHERE k = 1) AS n1, max(w) FILTER (WHERE k = 1) AS W1,
        max(cap) FILTER (WHERE k = 1) AS cap1, max(bias) FILTER (WHERE k = 1) AS bias1, max(thr) FILTER (WHERE k = 1) AS thr1,
        max(list_transform(tau_syn, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 1) AS alpha1,
        max(list_transform(tau_mem, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 1) AS beta1, max(n) FILTER (WHERE k = 2) AS n2, max(w) FILTER (WHERE k = 2) AS W2,
        max(cap) FILTER (WHERE k = 2) AS cap2, max(bias) FILTER (WHERE k = 2) AS bias2, max(thr) FILTER (WHERE k = 2) AS thr2,
        max(list_transform(tau_syn, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 2) AS alpha2,
        max(list_transform(tau_mem, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 2) AS beta2, max(n) FILTER (WHERE k = 3) AS n3, max(w) FILTER (WHERE k = 3) AS W3,
        max(cap) FILTER (WHERE k = 3) AS cap3, max(bias) FILTER (WHERE k = 3) AS bias3, max(thr) FILTER (WHERE k = 3) AS thr3,
        max(list_transform(tau_syn, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 3) AS alpha3,
        max(list_transform(tau_mem, lambda t: CASE WHEN t = 0 THEN 0.0 ELSE exp(-dt / t) END)) FILTER (WHERE k = 3) AS beta3
    FROM pairs
),
inputs AS MATERIALIZED (
    SELECT state, load, window_id, label,
           [trunc(CAST(CAST(f0 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f1 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f2 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f3 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f4 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f5 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f6 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f7 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f8 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f9 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f10 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f11 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f12 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f13 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f14 AS FLOAT) AS DOUBLE) * 100), trunc(CAST(CAST(f15 AS FLOAT) AS DOUBLE) * 100)] AS x
    FROM splits WHERE split = 'test'
),
complete AS MATERIALIZED (SELECT * FROM inputs WHERE list_count(x) = 16),
sim AS (
    SELECT c.state, c.load, c.window_id, 0 AS step, c.x,
           list_resize([CAST(0 AS DOUBLE)], n1, CAST(0 AS DOUBLE)) AS I1, list_resize([CAST(0 AS DOUBLE)], n1, CAST(0 AS DOUBLE)) AS V1,
           list_resize([CAST(0 AS DOUBLE)], n2, CAST(0 AS DOUBLE)) AS I2, list_resize([CAST(0 AS DOUBLE)], n2, CAST(0 AS DOUBLE)) AS V2,
           list_resize([CAST(0 AS DOUBLE)], n3, CAST(0 AS DOUBLE)) AS I3, list_resize([CAST(0 AS DOUBLE)], n3, CAST(0 AS DOUBLE)) AS V3,
           list_resize([CAST(0 AS DOUBLE)], n3, CAST(0 AS DOUBLE)) AS out, list_resize([CAST(0 AS DOUBLE)], n3, CAST(0 AS DOUBLE)) AS counts
    FROM complete c, net
    UNION ALL
    SELECT state, load, window_id, step + 1, x, nI1, nV1, nI2, nV2, nI3, nV3, s3,
           list_transform(range(1, n3 + 1), lambda j: counts[j] + s3[j])
    FROM (SELECT *, list_transform(range(1, n3 + 1), lambda j: pV3[j] - s3[j] * thr3[j]) AS nV3 FROM (SELECT *, list_transform(range(1, n3 + 1), lambda j: least(cap3, greatest(CAST(0 AS DOUBLE), floor(pV3[j] / thr3[j])))) AS s3 FROM (SELECT *, list_transform(range(1, n3 + 1), lambda j: beta3[j] * V3[j] + nI3[j] + bias3[j]) AS pV3 FROM (SELECT *, list_transform(range(1, n3 + 1), lambda j: alpha3[j] * (I3[j] + list_dot_product(s2, W3[j]))) AS nI3 FROM (SELECT *, list_transform(range(1, n2 + 1), lambda j: pV2[j] - s2[j] * thr2[j]) AS nV2 FROM (SELECT *, list_transform(range(1, n2 + 1), lambda j: least(cap2, greatest(CAST(0 AS DOUBLE), floor(pV2[j] / thr2[j])))) AS s2 FROM (SELECT *, list_transform(range(1, n2 + 1), lambda j: beta2[j] * V2[j] + nI2[j] + bias2[j]) AS pV2 FROM (SELECT *, list_transform(range(1, n2 + 1), lambda j: alpha2[j] * (I2[j] + list_dot_product(s1, W2[j]))) AS nI2 FROM (SELECT *, list_transform(range(1, n1 + 1), lambda j: pV1[j] - s1[j] * thr1[j]) AS nV1 FROM (SELECT *, list_transform(range(1, n1 + 1), lambda j: least(cap1, greatest(CAST(0 AS DOUBLE), floor(pV1[j] / thr1[j])))) AS s1 FROM (SELECT *, list_transform(range(1, n1 + 1), lambda j: beta1[j] * V1[j] + nI1[j] + bias1[j]) AS pV1 FROM (SELECT *, list_transform(range(1, n1 + 1), lambda j: alpha1[j] * (I1[j] + list_dot_product(x, W1[j]))) AS nI1 FROM (SELECT sim.*, net.* FROM sim, net WHERE sim.step < 50)))))))))))))
),
final AS (SELECT * FROM sim WHERE step = 50),
snn_result AS (
    SELECT i.state, i.load, i.window_id, 'converted_rp_model_20epochs_50timesteps_kaggle.json' AS model_file, i.label,
       CAST(f.out AS BIGINT[]) AS last_step, CAST(f.out[len(f.out)] AS BIGINT) AS last_value,
       CAST(f.counts AS BIGINT[]) AS counts,
       CAST(CASE WHEN f.counts IS NULL THEN NULL WHEN f.counts[2] > f.counts[1] THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM inputs i LEFT JOIN final f USING (state, load, window_id)
),
ann AS (SELECT layer, param, i, j, value FROM params WHERE model_id = 'ann_test_kaggle.json'),
layers AS (SELECT layer, row_number() OVER (ORDER BY layer) AS n FROM (SELECT DISTINCT layer FROM ann WHERE param = 'weight')),
x0 AS (
    SELECT state, load, window_id, CAST(substr(name, 2) AS INTEGER) AS i, CAST(CAST(v AS FLOAT) AS DOUBLE) AS v
    FROM splits UNPIVOT INCLUDE NULLS (v FOR name IN (f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14, f15))
),
ann_complete AS (SELECT state, load, window_id FROM x0 GROUP BY ALL HAVING count(v) = 16),
h1 AS (
    SELECT x.state, x.load, x.window_id, w.j AS i, greatest(sum(x.v * w.value) + max(b.value), 0.0) AS v
    FROM x0 x JOIN ann_complete USING (state, load, window_id)
    JOIN ann w ON w.param = 'weight' AND w.i = x.i AND w.layer = (SELECT layer FROM layers WHERE n = 1)
    JOIN ann b ON b.param = 'bias' AND b.layer = w.layer AND b.i = w.j
    GROUP BY x.state, x.load, x.window_id, w.j
),
h2 AS (
    SELECT x.state, x.load, x.window_id, w.j AS i, greatest(sum(x.v * w.value) + max(b.value), 0.0) AS v
    FROM h1 x JOIN ann w ON w.param = 'weight' AND w.i = x.i AND w.layer = (SELECT layer FROM layers WHERE n = 2)
    JOIN ann b ON b.param = 'bias' AND b.layer = w.layer AND b.i = w.j
    GROUP BY x.state, x.load, x.window_id, w.j
),
h3 AS (
    SELECT x.state, x.load, x.window_id, w.j AS i, greatest(sum(x.v * w.value) + max(b.value), 0.0) AS v
    FROM h2 x JOIN ann w ON w.param = 'weight' AND w.i = x.i AND w.layer = (SELECT layer FROM layers WHERE n = 3)
    JOIN ann b ON b.param = 'bias' AND b.layer = w.layer AND b.i = w.j
    GROUP BY x.state, x.load, x.window_id, w.j
),
scores AS (
    SELECT state, load, window_id, max(v) FILTER (WHERE i = 0) AS score0, max(v) FILTER (WHERE i = 1) AS score1
    FROM h3 GROUP BY ALL
),
ann_result AS (
    SELECT s.state, s.load, s.window_id, s.split, s.label, c.score0, c.score1,
       CAST(CASE WHEN c.score0 IS NULL THEN NULL WHEN c.score1 > c.score0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM splits s LEFT JOIN scores c USING (state, load, window_id)
)
SELECT a.state, a.load, count(*) AS n,
       count(*) FILTER (WHERE a.prediction = a.label) AS ann_correct,
       count(*) FILTER (WHERE s.prediction = a.label) AS snn_correct,
       count(*) FILTER (WHERE a.prediction = a.label) / count(*) AS ann_accuracy,
       count(*) FILTER (WHERE s.prediction = a.label) / count(*) AS snn_accuracy
FROM (SELECT * FROM ann_result WHERE split = 'test') a
JOIN snn_result s USING (state, load, window_id)
GROUP BY a.state, a.load
