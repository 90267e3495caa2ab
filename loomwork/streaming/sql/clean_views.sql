-- Valid distinct page-view messages of the topic.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d)
SELECT kafka_partition, kafka_offset, kafka_time AS event_time, f[1] AS url, CAST(f[2] AS INTEGER) AS status,
       CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
FROM p
WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
  AND regexp_full_match(f[4], '[+-]?[0-9]+')
