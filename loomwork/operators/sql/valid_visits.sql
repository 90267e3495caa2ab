-- Valid visit events: five '|' fields, exact pageview/click type, strict time.
WITH p AS (
  SELECT line, string_split(line, '|') AS f FROM visit_log
)
SELECT f[1] AS log_type, f[2] AS log_server_time,
       CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS log_time,
       f[3] AS cookie, f[4] AS ip, f[5] AS url
FROM p
WHERE NOT starts_with(line, '#') AND len(f) = 5 AND f[1] IN ('pageview', 'click')
  AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
