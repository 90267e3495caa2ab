-- Up to ten earliest sightings per 5 s window of users whose id is a multiple of 97.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
)
SELECT make_timestamp(CAST(floor(t / 5000) * 5000 * 1000 AS BIGINT)) AS window_start, user_id, event_time, url, kafka_partition, kafka_offset
FROM v WHERE user_id % 97 = 0
QUALIFY row_number() OVER (PARTITION BY floor(t / 5000) ORDER BY event_time, kafka_partition, kafka_offset) <= 10
