-- Sessions per landing domain that went from an item page to the cart and on to checkout.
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
), v AS (
  SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?]*/([^/?]*)', 1) AS page FROM s
), landing AS (
  SELECT cookie, session_start, arg_min(url, (log_time, url)) FILTER (WHERE log_type = 'pageview') AS url FROM v GROUP BY ALL
), item AS (
  SELECT cookie, session_start, min(log_time) AS reached FROM v WHERE page = 'item' GROUP BY ALL
), cart AS (
  SELECT cookie, session_start, min(log_time) AS reached FROM v JOIN item USING (cookie, session_start) WHERE page = 'cart' AND log_time >= reached GROUP BY ALL
), checkout AS (
  SELECT cookie, session_start, min(log_time) AS reached FROM v JOIN cart USING (cookie, session_start) WHERE page = 'checkout' AND log_time >= reached GROUP BY ALL
)
SELECT coalesce(nullif(lower(regexp_extract(l.url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), ''), '-') AS domain,
       count(*) AS sessions, count(item.reached) AS item_sessions, count(cart.reached) AS cart_sessions, count(checkout.reached) AS checkout_sessions,
       count(checkout.reached) / count(*) AS conversion
FROM landing l LEFT JOIN item USING (cookie, session_start) LEFT JOIN cart USING (cookie, session_start) LEFT JOIN checkout USING (cookie, session_start)
GROUP BY 1
