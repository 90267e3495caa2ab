-- Each failed view paired with the same user's successful views in the same 5 s window.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
b AS (SELECT *, floor(t / 5000) * 5000 AS ws FROM v)
SELECT make_timestamp(CAST(f.ws * 1000 AS BIGINT)) AS window_start, f.user_id, f.url AS fail_url, s.url AS ok_url,
       f.kafka_partition AS fail_partition, f.kafka_offset AS fail_offset, s.kafka_partition AS ok_partition, s.kafka_offset AS ok_offset
FROM b f JOIN b s ON f.user_id = s.user_id AND f.ws = s.ws
WHERE f.status != 200 AND s.status = 200
