-- For every title the ten others with the highest share of common users among those who like either (at least three common users).
WITH l AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating > 3),
n AS (SELECT item_id, count(*) AS users FROM l GROUP BY item_id),
c AS (
  SELECT a.item_id, b.item_id AS similar_id, count(*) AS common FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id != b.item_id
  GROUP BY ALL HAVING count(*) >= 3
),
s AS (
  SELECT c.*, common / (x.users + y.users - common) AS similarity
  FROM c JOIN n x ON x.item_id = c.item_id JOIN n y ON y.item_id = similar_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, common DESC, similar_id) AS rank FROM s)
SELECT r.item_id, rank, similar_id, i.title AS similar_title, common, similarity
FROM r LEFT JOIN rating_items i ON i.movie_id = similar_id WHERE rank <= 10
