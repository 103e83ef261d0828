WITH daily AS (
    SELECT make_timestamp(epoch_us(modified_at))::DATE AS day, word, count(*) AS total,
           count(DISTINCT book) AS n_books, total / n_books AS avg_count
    FROM tokens GROUP BY day, word
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY avg_count DESC, word)::INTEGER AS rank,
       word, total, n_books, avg_count
FROM daily QUALIFY rank <= 10
