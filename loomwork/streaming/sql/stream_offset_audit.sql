-- Offset range, distinct messages and gaps per topic partition.
SELECT kafka_partition, min(kafka_offset) AS from_offset, max(kafka_offset) + 1 AS until_offset,
       count(DISTINCT kafka_offset) AS messages,
       max(kafka_offset) + 1 - min(kafka_offset) - count(DISTINCT kafka_offset) AS missing
FROM pageview_topic GROUP BY kafka_partition
