-- The ten most requested hosts of valid visit events, ties by host.
WITH p AS (SELECT line, string_split(line, '|') AS f FROM visit_log),
e AS (
  SELECT f[1] AS log_type, f[2] AS log_server_time, CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS log_time,
         f[3] AS cookie, f[4] AS ip, f[5] AS url,
         nullif(lower(regexp_extract(f[5], '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host
  FROM p
  WHERE NOT starts_with(line, '#') AND len(f) = 5 AND f[1] IN ('pageview', 'click')
    AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT host, count(*) AS requests, CAST(row_number() OVER (ORDER BY count(*) DESC, host ASC NULLS LAST) AS INTEGER) AS rank
FROM e GROUP BY host ORDER BY requests DESC, host ASC NULLS LAST LIMIT 10
