-- Row keys with a visible cell, and row keys in the log.
WITH m AS (
  SELECT row_key, family, coalesce(qualifier, '') AS qualifier, ts_ms, seq, op, value, ttl_ms FROM cell_log
), v AS (
  SELECT p.row_key, p.family, p.qualifier, p.ts_ms, max(p.seq) AS seq, arg_max(p.value, p.seq) AS value FROM m p
  WHERE p.op = 'put' AND (p.ttl_ms IS NULL OR p.ts_ms + p.ttl_ms > 1688169600000)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_version' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms = p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_column' AND d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier AND d.ts_ms >= p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_family' AND d.row_key = p.row_key AND d.family = p.family AND d.ts_ms >= p.ts_ms)
    AND NOT EXISTS (SELECT 1 FROM m d WHERE d.op = 'delete_row' AND d.row_key = p.row_key AND d.ts_ms >= p.ts_ms)
  GROUP BY p.row_key, p.family, p.qualifier, p.ts_ms
), l AS (
  SELECT row_key, family, qualifier, max(ts_ms) AS ts_ms, arg_max_null(value, ts_ms) AS value FROM v GROUP BY ALL
)
SELECT (SELECT count(DISTINCT row_key) FROM v) AS rows, (SELECT count(DISTINCT row_key) FROM cell_log) AS logged_rows
