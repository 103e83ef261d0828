SELECT word,
       CASE WHEN earlier.avg_count IS NULL THEN 'added'
            WHEN totals.avg_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       earlier.avg_count AS old_avg, totals.avg_count AS new_avg
FROM stored_averages AS earlier FULL JOIN totals USING (word)
WHERE earlier.avg_count IS DISTINCT FROM totals.avg_count
