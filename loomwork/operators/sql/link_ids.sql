-- Movie ids of crawled detail-page links.
SELECT DISTINCT url, CAST(string_split(url, '/')[5] AS BIGINT) AS movie_id
FROM movie_links
WHERE string_split(url, '/')[4] = 'subject' AND regexp_full_match(string_split(url, '/')[5], '[0-9]+')
