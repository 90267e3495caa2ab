-- The three highest points-per-game rows of each season, team totals excluded.
WITH p AS (SELECT file_name, string_split(line, ',') AS f FROM season_lines WHERE trim(line) != ''),
s AS (
  SELECT CAST(regexp_extract(file_name, '_(\d{4})_', 1) AS INTEGER) AS year,
         trim(regexp_replace(trim(f[2]), '\*+$', '')) AS player, f[5] AS tm,
         TRY_CAST(CASE WHEN trim(f[30]) = '' THEN '0' ELSE f[30] END AS DOUBLE) AS pts, f
  FROM p WHERE len(f) = 30 AND trim(f[1]) != 'Rk'
    AND regexp_full_match(CASE WHEN trim(f[1]) = '' THEN '0' ELSE f[1] END, '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(CASE WHEN trim(f[4]) = '' THEN '0' ELSE f[4] END, '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(CASE WHEN trim(f[6]) = '' THEN '0' ELSE f[6] END, '\s*[+-]?[0-9]+\s*')
    AND list_bool_and(list_transform(f[6:30], lambda x: TRY_CAST(CASE WHEN trim(x) = '' THEN '0' ELSE x END AS DOUBLE) IS NOT NULL))
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY pts DESC, player, tm) AS INTEGER) AS rank, player, tm, pts
FROM s WHERE tm != 'TOT' QUALIFY rank <= 3
