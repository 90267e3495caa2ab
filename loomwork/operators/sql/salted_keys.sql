-- Salted, hashed and reversed keys of every distinct put.
SELECT DISTINCT seq, row_key, ['a', 'b', 'c', 'd'][CAST(seq % 4 AS INTEGER) + 1] || '-' || row_key AS salted_key,
       md5(row_key) AS hashed_key, reverse(row_key) AS reversed_key
FROM cell_log WHERE op = 'put'
