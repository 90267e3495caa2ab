-- Newest visible version of every cell at now_ms = 1688169600000.
WITH m AS (
  SELECT row_key, family, coalesce(qualifier, '') AS qualifier, ts_ms, seq, op, value, ttl_ms
  FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ts_ms) AS rn FROM cell_log) WHERE rn = 1
), v AS (
  SELECT p.* FROM m p
  WHERE p.op = 'put' AND (p.ttl_ms IS NULL OR p.ts_ms + p.ttl_ms > 1688169600000)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_version' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms = p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_column' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms >= p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_family' AND d.row_key = p.row_key AND d.family = p.family AND d.ts_ms >= p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_row' AND d.row_key = p.row_key AND d.ts_ms >= p.ts_ms)
)
SELECT row_key, family, qualifier, max(ts_ms) AS ts_ms, arg_max_null(value, (ts_ms, seq)) AS value
FROM v GROUP BY row_key, family, qualifier
