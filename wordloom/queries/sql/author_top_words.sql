WITH averages AS (
    SELECT author, word, count(*) AS n_books, sum(tf)::DOUBLE / count(*) AS avg_count
    FROM author_counts WHERE author <> '' GROUP BY author, word
)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY avg_count DESC, word)::INTEGER AS rank,
       word, n_books, avg_count
FROM averages QUALIFY rank <= 100
