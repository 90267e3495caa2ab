-- Counts of URL path words per 60 s window.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT floor(t / 60000) * 60000 AS ws,
             unnest(regexp_split_to_array(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)?([^?]*)', 1), '[/.]')) AS word
      FROM v)
SELECT make_timestamp(CAST(ws * 1000 AS BIGINT)) AS window_start, word, count(*) AS count FROM w WHERE word != '' GROUP BY ALL
