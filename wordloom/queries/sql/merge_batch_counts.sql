WITH merged AS (
    SELECT word, book, sum(tf)::BIGINT AS tf
    FROM batch_counts WHERE word IS NOT NULL AND book IS NOT NULL AND tf >= 1
    GROUP BY word, book
)
SELECT *, (sum(tf) OVER per_word)::DOUBLE / count(*) OVER per_word AS avg_count
FROM merged WINDOW per_word AS (PARTITION BY word)
