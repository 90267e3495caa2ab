-- Distinct users over 15 s windows sliding by 2 s (ends on even seconds).
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT user_id, e FROM v, LATERAL (SELECT unnest(range(CAST(ceil((floor(t / 1000) * 1000 + 1000) / 2000) * 2000 AS BIGINT),
                                                          CAST(floor(t / 1000) * 1000 + 15000 AS BIGINT) + 1, 2000)) AS e))
SELECT make_timestamp(CAST((e - 15000) * 1000 AS BIGINT)) AS window_start, make_timestamp(CAST(e * 1000 AS BIGINT)) AS window_end,
       count(DISTINCT user_id) AS users
FROM w GROUP BY ALL
