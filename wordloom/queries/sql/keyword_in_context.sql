WITH occurrences AS (
    SELECT file_id, line_no, (generate_subscripts(words, 1) - 1)::INTEGER AS pos,
           unnest(words) AS word
    FROM (SELECT DISTINCT file_id, line_no, words FROM split_lines)
),
contexts AS (
    SELECT *,
           coalesce(string_agg(word, ' ') OVER (line ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
               AS left_context,
           coalesce(string_agg(word, ' ') OVER (line ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
               AS right_context
    FROM occurrences WINDOW line AS (PARTITION BY file_id, line_no ORDER BY pos)
)
SELECT * FROM contexts WHERE word IN (SELECT wanted[1] FROM searches WHERE len(wanted) = 1)
