-- Sessions that start at every pageview; clicks belong to the latest one before them.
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
), n AS (
  SELECT *, count(*) FILTER (WHERE log_type = 'pageview') OVER (
    PARTITION BY cookie ORDER BY log_time, log_type DESC, url ROWS UNBOUNDED PRECEDING) AS session_no FROM e
)
SELECT cookie, min(log_time) AS session_start, count(*) FILTER (WHERE log_type = 'pageview') AS pageview_count,
       count(*) FILTER (WHERE log_type = 'click') AS click_count,
       coalesce(max(url) FILTER (WHERE log_type = 'pageview'), '-') AS landing_url
FROM n GROUP BY cookie, session_no
