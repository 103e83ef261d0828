SELECT ['book', 'author', 'corpus'][1 + grouping(author) + grouping(book)] AS level,
       coalesce(book, author, '') AS name, author, count(DISTINCT book) AS n_books,
       coalesce(sum(tf), 0)::BIGINT AS n_tokens, count(DISTINCT word) AS n_words
FROM author_counts GROUP BY ROLLUP (author, book)
