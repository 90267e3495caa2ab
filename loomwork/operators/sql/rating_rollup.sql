-- Rating counts and means over ROLLUP(occupation, gender).
SELECT occupation, gender, CAST(grouping(occupation) + grouping(gender) AS INTEGER) AS level,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM ratings JOIN rating_users USING (user_id)
GROUP BY ROLLUP (occupation, gender)
