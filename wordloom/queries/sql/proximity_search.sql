WITH occurrences AS (
    SELECT file_id, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT file_id, line_no, words FROM split_lines)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, place) - 1 AS pos
    FROM occurrences
),
found AS MATERIALIZED (
    SELECT * FROM numbered JOIN (
        SELECT search_id, list_unique(wanted) AS n_wanted, unnest(list_distinct(wanted)) AS word
        FROM searches
    ) USING (word)
),
first_uses AS (
    SELECT search_id, file_id, n_wanted, pos - back AS start_pos, word, min(pos) AS pos
    FROM (SELECT *, unnest(range(11)) AS back FROM found) GROUP BY ALL
),
complete AS (
    SELECT search_id, file_id, start_pos, max(pos) AS end_pos
    FROM first_uses GROUP BY search_id, file_id, start_pos, n_wanted HAVING count(*) = n_wanted
)
SELECT search_id, file_id, max(start_pos) AS start_pos, end_pos
FROM complete GROUP BY search_id, file_id, end_pos
