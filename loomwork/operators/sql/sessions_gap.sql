-- Valid visit events tagged with the start and 1-based number of their 30-minute-gap session.
WITH p AS (SELECT line, string_split(line, '|') AS f FROM visit_log),
e AS (
  SELECT f[1] AS log_type, CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS log_time,
         f[3] AS cookie, f[4] AS ip, f[5] AS url
  FROM p
  WHERE NOT starts_with(line, '#') AND len(f) = 5 AND f[1] IN ('pageview', 'click')
    AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN lag(log_time) OVER w IS NULL OR epoch(log_time) - epoch(lag(log_time) OVER w) > 1800
                 THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY cookie ORDER BY log_time)
),
h AS (
  SELECT *, max(CASE WHEN s = 1 THEN log_time END) OVER r AS session_start, sum(s) OVER r AS session_no
  FROM g WINDOW r AS (PARTITION BY cookie ORDER BY log_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT cookie, log_time, log_type, url, ip, session_start, CAST(session_no AS INTEGER) AS session_no FROM h
