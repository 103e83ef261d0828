WITH usage AS (
    SELECT author, word, sum(tf) AS own,
           sum(sum(tf)) OVER (PARTITION BY word) - own AS rest,
           sum(sum(tf)) OVER (PARTITION BY author) AS own_size,
           sum(sum(tf)) OVER () - own_size AS rest_size
    FROM author_counts GROUP BY author, word
),
scores AS (
    SELECT author, word, (own + rest) / (own_size + rest_size) AS rate,
           2 * (own * ln(own / (own_size * rate))
                + CASE WHEN rest > 0 THEN rest * ln(rest / (rest_size * rate)) ELSE 0 END) AS score
    FROM usage WHERE author <> '' AND own * rest_size > rest * own_size
)
SELECT author, (row_number() OVER best)::INTEGER AS rank, word, score
FROM scores WINDOW best AS (PARTITION BY author ORDER BY round(score, 6) DESC, word)
QUALIFY rank <= 20
