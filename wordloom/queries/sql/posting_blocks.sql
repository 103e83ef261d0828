WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY book) - 1) // 32 AS block FROM counts
)
SELECT word, block::INTEGER AS block_no, min(book) AS first_book, max(book) AS last_book,
       count(*)::INTEGER AS n_books, max(tf) AS max_tf,
       string_agg(book || ':' || tf || '; ', '' ORDER BY book) AS postings_text
FROM placed GROUP BY word, block
