-- (hour, ip) pairs with more than five well-formed requests of any type.
WITH p AS (SELECT line, string_split(line, '|') AS f FROM visit_log)
SELECT date_trunc('hour', CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS hour, f[4] AS ip, count(*) AS requests
FROM p
WHERE NOT starts_with(line, '#') AND len(f) = 5
  AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 5
