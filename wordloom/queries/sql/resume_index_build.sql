SELECT word, total, n_books, avg_count FROM totals
