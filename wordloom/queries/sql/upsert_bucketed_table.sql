SELECT word, coalesce(put.avg_count, counted.avg_count, earlier.avg_count) AS avg_count
FROM stored_averages AS earlier
FULL JOIN totals AS counted USING (word)
FULL JOIN winning_puts AS put USING (word)
