-- Occurrences of every white-space separated word of the documents.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '\s+')) AS word FROM documents)
WHERE word != '' GROUP BY word
