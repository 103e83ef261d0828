WITH merged AS (
    SELECT word, book, sum(tf) AS tf
    FROM (SELECT word, book, tf FROM counts UNION ALL SELECT word, book, tf FROM index_postings)
    GROUP BY word, book
)
SELECT word, string_agg(book || ':' || tf || '; ', '' ORDER BY book) AS postings_text
FROM merged GROUP BY word
