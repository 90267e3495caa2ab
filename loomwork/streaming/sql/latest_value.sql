-- Newest status and time of every url, and its view count.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
SELECT url, arg_max(status, (event_time, kafka_partition, kafka_offset)) AS status,
       arg_max(event_time, (event_time, kafka_partition, kafka_offset)) AS event_time, count(*) AS views
FROM v GROUP BY url
