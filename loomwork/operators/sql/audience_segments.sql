-- Distinct profiles of users who rated an action title above 3.
SELECT DISTINCT age, gender, occupation FROM rating_users
WHERE user_id IN (SELECT r.user_id FROM ratings r JOIN rating_items i ON r.item_id = i.movie_id
                  WHERE r.rating > 3 AND i.genre_flags[2] = 1)
