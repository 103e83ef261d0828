WITH latest AS (
    SELECT *, string_split(rtrim(file_name, '.'), '.') AS parts FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1
),
changed AS (
    SELECT book, word FROM tokens ANTI JOIN latest USING (file_name)
    UNION ALL
    SELECT array_to_string(parts[:-3], '.'), unnest(regexp_extract_all(text, '[^ \t\n\r\f]+'))
    FROM latest WHERE change_type <> 'delete' AND len(parts) >= 3
)
SELECT word, count(*) AS total, count(DISTINCT book) AS n_books, total / n_books AS avg_count
FROM changed GROUP BY word
