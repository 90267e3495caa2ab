-- Positive, negative and toxic labels per document language.
SELECT d.lang, count(*) FILTER (WHERE l.quality > 0) AS positives, count(*) FILTER (WHERE l.quality <= 0) AS negatives,
       count(*) FILTER (WHERE l.toxic > 0) AS toxic
FROM labels l JOIN documents d USING (doc_id) GROUP BY d.lang
