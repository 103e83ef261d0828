SELECT word, coalesce(put.avg_count, earlier.avg_count) AS avg_count,
       CASE WHEN earlier.avg_count IS NULL THEN 'inserted'
            WHEN put.avg_count IS NULL THEN 'kept'
            ELSE 'updated' END AS status
FROM stored_averages AS earlier FULL JOIN winning_puts AS put USING (word)
