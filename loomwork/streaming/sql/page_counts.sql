-- Views per url over 10 s windows sliding by 2 s (window ends on multiples of 2 s).
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d),
v AS (
  SELECT epoch_ms(kafka_time) AS t, f[1] AS url FROM p
  WHERE len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+')
),
w AS (SELECT url, (floor(t / 2000) + k) * 2000 AS e FROM v, range(1, 6) r(k))
SELECT make_timestamp(CAST((e - 10000) * 1000 AS BIGINT)) AS window_start, make_timestamp(CAST(e * 1000 AS BIGINT)) AS window_end,
       url, count(*) AS views
FROM w GROUP BY ALL
