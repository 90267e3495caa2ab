-- Weighted cookie-label score and session count per landing domain.
WITH s AS (
  SELECT * FROM (
    WITH p AS (SELECT line, string_split(line, '|') AS f FROM visit_log),
    e AS (
      SELECT f[1] AS log_type, CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS log_time, f[3] AS cookie, f[5] AS url
      FROM p
      WHERE NOT starts_with(line, '#') AND len(f) = 5 AND f[1] IN ('pageview', 'click')
        AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ),
    g AS (SELECT *, CASE WHEN lag(log_time) OVER w IS NULL OR epoch(log_time) - epoch(lag(log_time) OVER w) > 1800 THEN 1 ELSE 0 END AS st
          FROM e WINDOW w AS (PARTITION BY cookie ORDER BY log_time)),
    h AS (SELECT *, max(CASE WHEN st = 1 THEN log_time END) OVER (PARTITION BY cookie ORDER BY log_time
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start FROM g)
    SELECT cookie, session_start, arg_min(url, (log_time, url)) FILTER (WHERE log_type = 'pageview') AS landing
    FROM h GROUP BY cookie, session_start
  )
), lab AS (SELECT cookie, min(label) AS label FROM cookie_labels GROUP BY cookie)
SELECT coalesce(nullif(lower(regexp_extract(s.landing, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), ''), '-') AS domain,
       CAST(sum(CASE coalesce(lab.label, '-') WHEN 'premium' THEN 10 WHEN 'regular' THEN 6 ELSE 0 END) AS BIGINT) AS score,
       count(*) AS sessions
FROM s LEFT JOIN lab USING (cookie) GROUP BY 1
