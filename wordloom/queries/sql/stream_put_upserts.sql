SELECT word, coalesce(put.avg_count, earlier.avg_count) AS avg_count, put_id, put_at
FROM stored_averages AS earlier FULL JOIN winning_puts AS put USING (word)
