SELECT *, n_books / (SELECT count(DISTINCT book) FROM counts) AS book_share FROM totals
