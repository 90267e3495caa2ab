-- Overlapping or touching 30 s windows above 5 % errors, merged per zip code, with the views that they hold.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT zip_code, status, (floor(t / 2000) + k) * 2000 AS e FROM v, range(1, 16) r(k)),
g AS (
  SELECT zip_code, e, CAST(count(*) FILTER (WHERE status != 200) AS DOUBLE) / count(*) AS rate FROM w GROUP BY zip_code, e
),
n AS (
  SELECT *, CASE WHEN e - 30000 <= lag(e) OVER (PARTITION BY zip_code ORDER BY e) THEN 0 ELSE 1 END AS opens FROM g WHERE rate > 0.05
),
i AS (SELECT *, sum(opens) OVER (PARTITION BY zip_code ORDER BY e) AS incident FROM n),
s AS (
  SELECT zip_code, min(e) - 30000 AS a, max(e) AS b, count(*) AS flagged_windows, max(rate) AS peak_rate FROM i GROUP BY zip_code, incident
)
SELECT s.zip_code, make_timestamp(CAST(a * 1000 AS BIGINT)) AS started, make_timestamp(CAST(b * 1000 AS BIGINT)) AS ended,
       flagged_windows, peak_rate, count(*) AS views, count(*) FILTER (WHERE status != 200) AS errors
FROM s JOIN v ON v.zip_code = s.zip_code AND v.t >= a AND v.t < b GROUP BY ALL
