SELECT word, string_agg(book || ':' || tf || '; ', '' ORDER BY book) AS postings_text,
       sum(tf)::DOUBLE / count(*) AS avg_count
FROM source_counts GROUP BY word
