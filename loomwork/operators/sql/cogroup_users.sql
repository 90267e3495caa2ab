-- Per user key, sorted rated items and profile occupations.
WITH a AS (SELECT user_id, list_sort(list(item_id)) AS items FROM ratings GROUP BY 1),
b AS (SELECT user_id, list(occupation) AS occupations FROM rating_users GROUP BY 1)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(items, []) AS items, coalesce(occupations, []) AS occupations
FROM a FULL JOIN b ON a.user_id = b.user_id
