-- Ratings of each star value per title, NULL where none, and the total.
SELECT item_id,
       CAST(sum(CASE WHEN rating = 1 THEN 1 END) AS BIGINT) AS r1, CAST(sum(CASE WHEN rating = 2 THEN 1 END) AS BIGINT) AS r2,
       CAST(sum(CASE WHEN rating = 3 THEN 1 END) AS BIGINT) AS r3, CAST(sum(CASE WHEN rating = 4 THEN 1 END) AS BIGINT) AS r4,
       CAST(sum(CASE WHEN rating = 5 THEN 1 END) AS BIGINT) AS r5, count(*) AS total
FROM ratings GROUP BY item_id
