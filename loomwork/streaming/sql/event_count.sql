-- Distinct messages (valid or not) and invalid ones per 5 s window of the producer time.
WITH d AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM pageview_topic),
p AS (SELECT *, string_split(value, ' ') AS f FROM d)
SELECT make_timestamp(CAST(floor(epoch_ms(kafka_time) / 5000) * 5000 * 1000 AS BIGINT)) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE NOT coalesce(len(f) = 4 AND regexp_full_match(f[2], '[+-]?[0-9]+')
                                  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+'), false)) AS invalid
FROM p GROUP BY 1
