-- Longest dry spell and longest frost spell of every station, in consecutive days.
WITH r AS (
  SELECT substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id, TRY_CAST(try_strptime(substr(line, 15, 8), '%Y%m%d') AS DATE) AS day,
         coalesce(TRY_CAST(trim(substr(line, 119, 5)) AS DOUBLE) = 0, false) AS dry,
         coalesce(TRY_CAST(trim(substr(line, 111, 6)) AS DOUBLE) < 32, false) AS frost
  FROM ncdc_files WHERE ends_with(file_name, '.op') AND NOT starts_with(line, 'STN') AND length(line) >= 138
),
d AS (SELECT station_id, day, bool_and(dry) AS dry, bool_and(frost) AS frost FROM r WHERE day IS NOT NULL GROUP BY ALL),
k AS (SELECT station_id, 'dry' AS kind, day FROM d WHERE dry UNION ALL SELECT station_id, 'frost', day FROM d WHERE frost),
g AS (SELECT *, CASE WHEN day - 1 = lag(day) OVER (PARTITION BY station_id, kind ORDER BY day) THEN 0 ELSE 1 END AS opens FROM k),
n AS (SELECT *, sum(opens) OVER (PARTITION BY station_id, kind ORDER BY day) AS spell FROM g),
s AS (SELECT station_id, kind, min(day) AS start_day, max(day) AS end_day, count(*) AS days FROM n GROUP BY station_id, kind, spell),
o AS (SELECT *, row_number() OVER (PARTITION BY station_id, kind ORDER BY days DESC, start_day) AS place, count(*) OVER (PARTITION BY station_id, kind) AS spells FROM s)
SELECT station_id, kind, start_day, end_day, days, spells FROM o WHERE place = 1
