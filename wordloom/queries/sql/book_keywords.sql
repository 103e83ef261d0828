SELECT book, (row_number() OVER best)::INTEGER AS rank, word, tf, weight AS score
FROM weights WHERE weight > 0
WINDOW best AS (PARTITION BY book ORDER BY round(weight, 6) DESC, word)
QUALIFY rank <= 10
