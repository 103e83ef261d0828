SELECT book, coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(word) AS n_words,
       count(*) FILTER (tf = 1) AS n_once, count(*) FILTER (n_books = 1) AS n_exclusive,
       first(word ORDER BY tf DESC, word) AS top_word,
       count(word) / sum(tf)::DOUBLE AS type_token_ratio
FROM (SELECT DISTINCT book FROM book_lines)
LEFT JOIN counts USING (book) LEFT JOIN totals USING (word)
GROUP BY book
