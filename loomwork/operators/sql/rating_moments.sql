-- Rating distribution shape per occupation (population skewness and excess kurtosis).
WITH j AS (SELECT * FROM ratings JOIN rating_users USING (user_id)),
m AS (SELECT occupation, avg(rating) AS mu FROM j GROUP BY 1)
SELECT occupation, count(rating) AS n, avg(rating) AS mean, var_samp(rating) AS var_samp,
       stddev_samp(rating) AS std_samp, stddev_pop(rating) AS std_pop,
       CASE WHEN var_pop(rating) > 0 THEN avg(power(rating - mu, 3)) / power(var_pop(rating), 1.5) END AS skewness,
       CASE WHEN var_pop(rating) > 0 THEN avg(power(rating - mu, 4)) / power(var_pop(rating), 2) - 3 END AS kurtosis,
       corr(age, rating) AS corr_age, covar_pop(age, rating) AS covar_pop
FROM j JOIN m USING (occupation) GROUP BY occupation
