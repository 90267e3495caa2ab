-- Number of visit lines per parse outcome.
WITH p AS (SELECT line, string_split(line, '|') AS f FROM visit_log)
SELECT CASE
         WHEN starts_with(line, '#') THEN 'header'
         WHEN regexp_full_match(line, '\s*') THEN 'blank'
         WHEN len(f) != 5 THEN 'bad_fields'
         WHEN NOT regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              OR try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         WHEN f[1] NOT IN ('pageview', 'click') THEN 'other_type'
         ELSE f[1] END AS outcome,
       count(*) AS lines
FROM p GROUP BY 1
