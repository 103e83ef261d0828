SELECT word, avg_count FROM stored_averages ORDER BY word
