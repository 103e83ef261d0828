SELECT word, row_number() OVER (PARTITION BY word ORDER BY doc_id) - 1 AS pos, doc_id,
       count(*) AS tf
FROM document_tokens GROUP BY word, doc_id
