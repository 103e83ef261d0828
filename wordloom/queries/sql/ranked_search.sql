WITH lengths AS (
    SELECT book, sum(tf) AS size, count(*) OVER () AS n_all, avg(sum(tf)) OVER () AS mean_size
    FROM counts GROUP BY book
),
scores AS (
    SELECT search_id, book,
           sum(ln(1 + (n_all - n_books + 0.5) / (n_books + 0.5))
               * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM (SELECT search_id, unnest(list_distinct(wanted)) AS word FROM searches)
    JOIN counts USING (word) JOIN totals USING (word) JOIN lengths USING (book)
    GROUP BY search_id, book
)
SELECT search_id, (row_number() OVER best)::INTEGER AS rank, book, score
FROM scores WINDOW best AS (PARTITION BY search_id ORDER BY round(score, 6) DESC, book)
QUALIFY rank <= 10
