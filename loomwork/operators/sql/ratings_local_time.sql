-- Ratings with their time shown at UTC+8, and that year and yyyyMM month.
SELECT user_id, item_id, rating, rate_time,
       strftime(make_timestamp((rate_time + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS rate_time_text,
       year(make_timestamp((rate_time + 28800) * 1000000)) AS year,
       CAST(strftime(make_timestamp((rate_time + 28800) * 1000000), '%Y%m') AS INTEGER) AS month
FROM ratings
