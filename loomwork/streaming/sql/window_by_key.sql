-- Views per host and status class over 60 s windows sliding by 10 s.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT kafka_partition, kafka_offset, kafka_time AS event_time, epoch_ms(kafka_time) AS t, f[1] AS url,
         CAST(f[2] AS INTEGER) AS status, CAST(f[3] AS INTEGER) AS zip_code, CAST(f[4] AS BIGINT) AS user_id
  FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
             CAST(floor(status / 100) AS INTEGER) AS status_class, (floor(t / 10000) + k) * 10000 AS e FROM v, range(1, 7) r(k))
SELECT make_timestamp(CAST((e - 60000) * 1000 AS BIGINT)) AS window_start, make_timestamp(CAST(e * 1000 AS BIGINT)) AS window_end,
       host, status_class, count(*) AS views
FROM w GROUP BY ALL
