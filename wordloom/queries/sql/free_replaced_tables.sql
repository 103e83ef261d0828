SELECT word, coalesce(put.avg_count, rebuilt.avg_count) AS avg_count
FROM totals AS rebuilt FULL JOIN winning_puts AS put USING (word)
