WITH occurrences AS (
    SELECT file_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT file_id, line_no, words FROM split_lines)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, place) - 1 AS number
    FROM occurrences
)
SELECT word, file_id, count(*) AS tf, string_agg(number, ',' ORDER BY number) AS positions
FROM numbered GROUP BY word, file_id
