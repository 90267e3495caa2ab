-- Rating edges of at least 4 stars with user occupation and title name ('unknown' when missing).
SELECT r.user_id AS src_id, coalesce(u.occupation, 'unknown') AS src_attr, r.rating,
       r.item_id AS dst_id, coalesce(i.title, 'unknown') AS dst_attr
FROM ratings r LEFT JOIN rating_users u USING (user_id) LEFT JOIN rating_items i ON r.item_id = i.movie_id
WHERE r.rating >= 4
