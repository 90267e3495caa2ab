-- Labelled 30-minute sessions (session_id left out: its value is open).
WITH p AS (
  SELECT line, string_split(line, '|') AS f FROM visit_log
), e AS (
  SELECT f[1] AS log_type, f[2] AS log_server_time,
         CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS log_time,
         f[3] AS cookie, f[4] AS ip, f[5] AS url
  FROM p
  WHERE NOT starts_with(line, '#') AND len(f) = 5 AND f[1] IN ('pageview', 'click')
    AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(log_time) OVER (PARTITION BY cookie ORDER BY log_time) IS NULL
                   OR epoch(log_time) - epoch(lag(log_time) OVER (PARTITION BY cookie ORDER BY log_time)) > 1800
                 THEN 1 ELSE 0 END AS is_start
  FROM e
), s AS (
  SELECT *, max(CASE WHEN is_start = 1 THEN log_time END)
              OVER (PARTITION BY cookie ORDER BY log_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_start
  FROM g
), agg AS (
  SELECT cookie, session_start,
         min(CASE WHEN log_time = session_start THEN log_server_time END) AS session_server_time,
         min(CASE WHEN log_time = session_start THEN ip END) AS ip,
         arg_min(url, (log_time, url)) FILTER (WHERE log_type = 'pageview') AS landing,
         count(*) FILTER (WHERE log_type = 'pageview') AS pageview_count,
         count(*) FILTER (WHERE log_type = 'click') AS click_count
  FROM s GROUP BY cookie, session_start
), lab AS (
  SELECT cookie, min(label) AS label FROM cookie_labels GROUP BY cookie
)
SELECT a.session_server_time, a.cookie, coalesce(l.label, '-') AS cookie_label, a.ip,
       coalesce(a.landing, '-') AS landing_url,
       CAST(a.pageview_count AS INTEGER) AS pageview_count, CAST(a.click_count AS INTEGER) AS click_count,
       coalesce(nullif(lower(regexp_extract(a.landing, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), ''), '-') AS domain,
       CASE coalesce(nullif(lower(regexp_extract(a.landing, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), ''), '-')
         WHEN 'www.shopfront.test' THEN 'level1' WHEN 'news.dailyleaf.test' THEN 'level2'
         WHEN 'www.videoharbor.test' THEN 'level3' WHEN 'm.quickcart.test' THEN 'level4' ELSE '-' END AS domain_label
FROM agg a LEFT JOIN lab l USING (cookie)
