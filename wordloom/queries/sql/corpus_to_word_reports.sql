WITH reloaded AS (SELECT nullif(word, '\N') AS word, avg_count AS "count" FROM totals)
SELECT 'above_threshold' AS report, * FROM reloaded WHERE "count" > 300
UNION ALL
(SELECT 'top', * FROM reloaded ORDER BY "count" DESC, word NULLS LAST LIMIT 100)
