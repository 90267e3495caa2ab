-- Periods of equal status of every device, from the visible versions of its status cell.
WITH m AS (
  SELECT row_key, family, coalesce(qualifier, '') AS qualifier, ts_ms, seq, op, value, ttl_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ts_ms) AS rn FROM cell_log) WHERE rn = 1
), puts AS (SELECT * FROM m WHERE op = 'put'), snapshot AS (
SELECT row_key, family, qualifier, ts_ms, arg_max(seq, seq) AS seq, arg_max_null(value, seq) AS value
FROM puts p
WHERE (ttl_ms IS NULL OR ts_ms + ttl_ms > 1688169600000)
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_version' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms = p.ts_ms)
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_column' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms >= p.ts_ms)
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_family' AND d.row_key = p.row_key AND d.family = p.family AND d.ts_ms >= p.ts_ms)
  AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_row' AND d.row_key = p.row_key AND d.ts_ms >= p.ts_ms)
GROUP BY row_key, family, qualifier, ts_ms
), s AS (
  SELECT row_key, ts_ms, lower(regexp_replace(value, '^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$', '', 'g')) AS status
  FROM snapshot WHERE family = 'm' AND qualifier = 'status'
), c AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS opens FROM s WINDOW w AS (PARTITION BY row_key ORDER BY ts_ms)
), p AS (SELECT *, count_if(opens) OVER (PARTITION BY row_key ORDER BY ts_ms) AS period FROM c),
g AS (SELECT row_key, period, any_value(status) AS status, min(ts_ms) AS valid_from_ms, count(*) AS versions FROM p GROUP BY ALL)
SELECT row_key, status, valid_from_ms, lead(valid_from_ms) OVER (PARTITION BY row_key ORDER BY period) AS valid_to_ms, versions FROM g
