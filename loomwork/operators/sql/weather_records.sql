-- Typed daily weather records of the fixed-width files.
SELECT substr(line, 1, 6) || '-' || substr(line, 8, 5) AS station_id, substr(line, 15, 4) AS year, substr(line, 15, 6) AS yearmonth,
       substr(line, 15, 8) AS day,
       TRY_CAST(trim(substr(line, 25, 6)) AS DOUBLE) AS temp, TRY_CAST(trim(substr(line, 32, 2)) AS INTEGER) AS temp_count,
       TRY_CAST(trim(substr(line, 36, 6)) AS DOUBLE) AS dewp, TRY_CAST(trim(substr(line, 43, 2)) AS INTEGER) AS dewp_count,
       TRY_CAST(trim(substr(line, 47, 6)) AS DOUBLE) AS slp, TRY_CAST(trim(substr(line, 54, 2)) AS INTEGER) AS slp_count,
       TRY_CAST(trim(substr(line, 58, 6)) AS DOUBLE) AS stp, TRY_CAST(trim(substr(line, 65, 2)) AS INTEGER) AS stp_count,
       TRY_CAST(trim(substr(line, 69, 5)) AS DOUBLE) AS visib, TRY_CAST(trim(substr(line, 75, 2)) AS INTEGER) AS visib_count,
       TRY_CAST(trim(substr(line, 79, 5)) AS DOUBLE) AS wdsp, TRY_CAST(trim(substr(line, 85, 2)) AS INTEGER) AS wdsp_count,
       TRY_CAST(trim(substr(line, 89, 5)) AS DOUBLE) AS mxspd, TRY_CAST(trim(substr(line, 96, 5)) AS DOUBLE) AS gust,
       TRY_CAST(trim(substr(line, 103, 6)) AS DOUBLE) AS max_temp, trim(substr(line, 109, 1)) AS max_flag,
       TRY_CAST(trim(substr(line, 111, 6)) AS DOUBLE) AS min_temp, trim(substr(line, 117, 1)) AS min_flag,
       TRY_CAST(trim(substr(line, 119, 5)) AS DOUBLE) AS prcp, trim(substr(line, 124, 1)) AS prcp_flag,
       TRY_CAST(trim(substr(line, 126, 5)) AS DOUBLE) AS sndp,
       substr(line, 133, 1) != '0' AS fog, substr(line, 134, 1) != '0' AS rain, substr(line, 135, 1) != '0' AS snow,
       substr(line, 136, 1) != '0' AS hail, substr(line, 137, 1) != '0' AS thunder, substr(line, 138, 1) != '0' AS tornado
FROM ncdc_files
WHERE ends_with(file_name, '.op') AND NOT starts_with(line, 'STN') AND length(line) >= 138
