-- Per-season z-scores, normalised scores and totals of every cleaned player row.
WITH p AS (SELECT file_name, string_split(line, ',') AS f FROM season_lines WHERE trim(line) != ''),
s AS (
  SELECT CAST(regexp_extract(file_name, '_(\d{4})_', 1) AS INTEGER) AS year,
         trim(regexp_replace(trim(f[2]), '\*+$', '')) AS player, f[5] AS tm,
         TRY_CAST(CASE WHEN trim(f[6]) = '' THEN '0' ELSE f[6] END AS DOUBLE) AS g,
         TRY_CAST(CASE WHEN trim(f[7]) = '' THEN '0' ELSE f[7] END AS DOUBLE) AS gs,
         TRY_CAST(CASE WHEN trim(f[8]) = '' THEN '0' ELSE f[8] END AS DOUBLE) AS mp,
         TRY_CAST(CASE WHEN trim(f[9]) = '' THEN '0' ELSE f[9] END AS DOUBLE) AS fg,
         TRY_CAST(CASE WHEN trim(f[10]) = '' THEN '0' ELSE f[10] END AS DOUBLE) AS fga,
         TRY_CAST(CASE WHEN trim(f[11]) = '' THEN '0' ELSE f[11] END AS DOUBLE) AS fg_pct,
         TRY_CAST(CASE WHEN trim(f[12]) = '' THEN '0' ELSE f[12] END AS DOUBLE) AS x3p,
         TRY_CAST(CASE WHEN trim(f[13]) = '' THEN '0' ELSE f[13] END AS DOUBLE) AS x3pa,
         TRY_CAST(CASE WHEN trim(f[14]) = '' THEN '0' ELSE f[14] END AS DOUBLE) AS x3p_pct,
         TRY_CAST(CASE WHEN trim(f[15]) = '' THEN '0' ELSE f[15] END AS DOUBLE) AS x2p,
         TRY_CAST(CASE WHEN trim(f[16]) = '' THEN '0' ELSE f[16] END AS DOUBLE) AS x2pa,
         TRY_CAST(CASE WHEN trim(f[17]) = '' THEN '0' ELSE f[17] END AS DOUBLE) AS x2p_pct,
         TRY_CAST(CASE WHEN trim(f[18]) = '' THEN '0' ELSE f[18] END AS DOUBLE) AS efg_pct,
         TRY_CAST(CASE WHEN trim(f[19]) = '' THEN '0' ELSE f[19] END AS DOUBLE) AS ft,
         TRY_CAST(CASE WHEN trim(f[20]) = '' THEN '0' ELSE f[20] END AS DOUBLE) AS fta,
         TRY_CAST(CASE WHEN trim(f[21]) = '' THEN '0' ELSE f[21] END AS DOUBLE) AS ft_pct,
         TRY_CAST(CASE WHEN trim(f[22]) = '' THEN '0' ELSE f[22] END AS DOUBLE) AS orb,
         TRY_CAST(CASE WHEN trim(f[23]) = '' THEN '0' ELSE f[23] END AS DOUBLE) AS drb,
         TRY_CAST(CASE WHEN trim(f[24]) = '' THEN '0' ELSE f[24] END AS DOUBLE) AS trb,
         TRY_CAST(CASE WHEN trim(f[25]) = '' THEN '0' ELSE f[25] END AS DOUBLE) AS ast,
         TRY_CAST(CASE WHEN trim(f[26]) = '' THEN '0' ELSE f[26] END AS DOUBLE) AS stl,
         TRY_CAST(CASE WHEN trim(f[27]) = '' THEN '0' ELSE f[27] END AS DOUBLE) AS blk,
         TRY_CAST(CASE WHEN trim(f[28]) = '' THEN '0' ELSE f[28] END AS DOUBLE) AS tov,
         TRY_CAST(CASE WHEN trim(f[29]) = '' THEN '0' ELSE f[29] END AS DOUBLE) AS pf,
         TRY_CAST(CASE WHEN trim(f[30]) = '' THEN '0' ELSE f[30] END AS DOUBLE) AS pts
  FROM p
  WHERE len(f) = 30 AND trim(f[1]) != 'Rk'
    AND regexp_full_match(CASE WHEN trim(f[1]) = '' THEN '0' ELSE f[1] END, '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(CASE WHEN trim(f[4]) = '' THEN '0' ELSE f[4] END, '\s*[+-]?[0-9]+\s*')
    AND regexp_full_match(CASE WHEN trim(f[6]) = '' THEN '0' ELSE f[6] END, '\s*[+-]?[0-9]+\s*')
    AND TRY_CAST(CASE WHEN trim(f[6]) = '' THEN '0' ELSE f[6] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[7]) = '' THEN '0' ELSE f[7] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[8]) = '' THEN '0' ELSE f[8] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[9]) = '' THEN '0' ELSE f[9] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[10]) = '' THEN '0' ELSE f[10] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[11]) = '' THEN '0' ELSE f[11] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[12]) = '' THEN '0' ELSE f[12] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[13]) = '' THEN '0' ELSE f[13] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[14]) = '' THEN '0' ELSE f[14] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[15]) = '' THEN '0' ELSE f[15] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[16]) = '' THEN '0' ELSE f[16] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[17]) = '' THEN '0' ELSE f[17] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[18]) = '' THEN '0' ELSE f[18] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[19]) = '' THEN '0' ELSE f[19] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[20]) = '' THEN '0' ELSE f[20] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[21]) = '' THEN '0' ELSE f[21] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[22]) = '' THEN '0' ELSE f[22] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[23]) = '' THEN '0' ELSE f[23] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[24]) = '' THEN '0' ELSE f[24] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[25]) = '' THEN '0' ELSE f[25] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[26]) = '' THEN '0' ELSE f[26] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[27]) = '' THEN '0' ELSE f[27] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[28]) = '' THEN '0' ELSE f[28] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[29]) = '' THEN '0' ELSE f[29] END AS DOUBLE) IS NOT NULL AND TRY_CAST(CASE WHEN trim(f[30]) = '' THEN '0' ELSE f[30] END AS DOUBLE) IS NOT NULL
),
w AS (
  SELECT *, (fg_pct - avg(fg_pct) OVER (PARTITION BY year)) * fga AS w_fg,
            (ft_pct - avg(ft_pct) OVER (PARTITION BY year)) * fta AS w_ft
  FROM s
),
z AS (
  SELECT year, player, tm, w_fg, w_ft,
       CASE WHEN stddev_samp(w_fg) OVER c > 0 THEN (w_fg - avg(w_fg) OVER c) / stddev_samp(w_fg) OVER c END AS z_fg,
       CASE WHEN stddev_samp(w_ft) OVER c > 0 THEN (w_ft - avg(w_ft) OVER c) / stddev_samp(w_ft) OVER c END AS z_ft,
       CASE WHEN stddev_samp(x3p) OVER c > 0 THEN (x3p - avg(x3p) OVER c) / stddev_samp(x3p) OVER c END AS z_3p,
       CASE WHEN stddev_samp(trb) OVER c > 0 THEN (trb - avg(trb) OVER c) / stddev_samp(trb) OVER c END AS z_trb,
       CASE WHEN stddev_samp(ast) OVER c > 0 THEN (ast - avg(ast) OVER c) / stddev_samp(ast) OVER c END AS z_ast,
       CASE WHEN stddev_samp(stl) OVER c > 0 THEN (stl - avg(stl) OVER c) / stddev_samp(stl) OVER c END AS z_stl,
       CASE WHEN stddev_samp(blk) OVER c > 0 THEN (blk - avg(blk) OVER c) / stddev_samp(blk) OVER c END AS z_blk,
       CASE WHEN stddev_samp(tov) OVER c > 0 THEN -(tov - avg(tov) OVER c) / stddev_samp(tov) OVER c END AS z_tov,
       CASE WHEN stddev_samp(pts) OVER c > 0 THEN (pts - avg(pts) OVER c) / stddev_samp(pts) OVER c END AS z_pts
  FROM w WINDOW c AS (PARTITION BY year)
),
n AS (
  SELECT *,
       CASE WHEN greatest(abs(min(z_fg) OVER c), abs(max(z_fg) OVER c)) != 0 THEN z_fg / greatest(abs(min(z_fg) OVER c), abs(max(z_fg) OVER c)) END AS n_fg,
       CASE WHEN greatest(abs(min(z_ft) OVER c), abs(max(z_ft) OVER c)) != 0 THEN z_ft / greatest(abs(min(z_ft) OVER c), abs(max(z_ft) OVER c)) END AS n_ft,
       CASE WHEN greatest(abs(min(z_3p) OVER c), abs(max(z_3p) OVER c)) != 0 THEN z_3p / greatest(abs(min(z_3p) OVER c), abs(max(z_3p) OVER c)) END AS n_3p,
       CASE WHEN greatest(abs(min(z_trb) OVER c), abs(max(z_trb) OVER c)) != 0 THEN z_trb / greatest(abs(min(z_trb) OVER c), abs(max(z_trb) OVER c)) END AS n_trb,
       CASE WHEN greatest(abs(min(z_ast) OVER c), abs(max(z_ast) OVER c)) != 0 THEN z_ast / greatest(abs(min(z_ast) OVER c), abs(max(z_ast) OVER c)) END AS n_ast,
       CASE WHEN greatest(abs(min(z_stl) OVER c), abs(max(z_stl) OVER c)) != 0 THEN z_stl / greatest(abs(min(z_stl) OVER c), abs(max(z_stl) OVER c)) END AS n_stl,
       CASE WHEN greatest(abs(min(z_blk) OVER c), abs(max(z_blk) OVER c)) != 0 THEN z_blk / greatest(abs(min(z_blk) OVER c), abs(max(z_blk) OVER c)) END AS n_blk,
       CASE WHEN greatest(abs(min(z_tov) OVER c), abs(max(z_tov) OVER c)) != 0 THEN z_tov / greatest(abs(min(z_tov) OVER c), abs(max(z_tov) OVER c)) END AS n_tov,
       CASE WHEN greatest(abs(min(z_pts) OVER c), abs(max(z_pts) OVER c)) != 0 THEN z_pts / greatest(abs(min(z_pts) OVER c), abs(max(z_pts) OVER c)) END AS n_pts
  FROM z WINDOW c AS (PARTITION BY year)
)
SELECT year, player, tm, z_fg, z_ft, z_3p, z_trb, z_ast, z_stl, z_blk, z_tov, z_pts, n_fg, n_ft, n_3p, n_trb, n_ast, n_stl, n_blk, n_tov, n_pts,
       coalesce(z_3p, 0) + coalesce(z_trb, 0) + coalesce(z_ast, 0) + coalesce(z_stl, 0) + coalesce(z_blk, 0) + coalesce(z_tov, 0) + coalesce(z_pts, 0) + coalesce(w_fg, 0) + coalesce(w_ft, 0) AS z_total,
       coalesce(z_fg, 0) + coalesce(z_ft, 0) + coalesce(z_3p, 0) + coalesce(z_trb, 0) + coalesce(z_ast, 0) + coalesce(z_stl, 0) + coalesce(z_blk, 0) + coalesce(z_tov, 0) + coalesce(z_pts, 0) AS z_total_std,
       coalesce(n_fg, 0) + coalesce(n_ft, 0) + coalesce(n_3p, 0) + coalesce(n_trb, 0) + coalesce(n_ast, 0) + coalesce(n_stl, 0) + coalesce(n_blk, 0) + coalesce(n_tov, 0) + coalesce(n_pts, 0) AS n_total
FROM n
