-- Failure status codes of each 10 s window in time order.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
SELECT make_timestamp(CAST(floor(t / 10000) * 10000 * 1000 AS BIGINT)) AS window_start,
       string_agg(CAST(status AS VARCHAR), ',' ORDER BY event_time, kafka_partition, kafka_offset) AS codes, count(*) AS failures
FROM v WHERE status != 200 GROUP BY 1
