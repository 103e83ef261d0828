WITH indexed AS (
    SELECT word, sum(tf)::DOUBLE / count(*) AS index_avg FROM index_postings GROUP BY word, line_id
    QUALIFY line_id = max(line_id) OVER (PARTITION BY word)
)
SELECT word,
       CASE WHEN avg_count IS NULL THEN 'missing_in_table'
            WHEN index_avg IS NULL THEN 'missing_in_index'
            WHEN abs(index_avg - avg_count) > 0.000001 THEN 'differs' END AS problem,
       index_avg, avg_count AS table_avg
FROM indexed FULL JOIN stored_averages USING (word)
WHERE problem IS NOT NULL
