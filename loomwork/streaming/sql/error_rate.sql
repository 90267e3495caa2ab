-- Failed share of views per zip code over 30 s windows sliding by 2 s.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT zip_code, status, (floor(t / 2000) + k) * 2000 AS e FROM v, range(1, 16) r(k))
SELECT make_timestamp(CAST((e - 30000) * 1000 AS BIGINT)) AS window_start, make_timestamp(CAST(e * 1000 AS BIGINT)) AS window_end,
       zip_code, count(*) AS views, count(*) FILTER (WHERE status != 200) AS errors,
       CAST(count(*) FILTER (WHERE status != 200) AS DOUBLE) / count(*) AS rate,
       CAST(count(*) FILTER (WHERE status != 200) AS DOUBLE) / count(*) > 0.05 AS flagged
FROM w GROUP BY ALL
