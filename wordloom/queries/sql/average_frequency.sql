SELECT word, avg_count FROM totals
