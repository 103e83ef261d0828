WITH split_lines AS (
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+') AS words FROM corpus_lines
),
book_lines AS (
    SELECT *, array_to_string(string_split(rtrim(file_name, '.'), '.')[:-3], '.') AS book
    FROM split_lines
    WHERE len(string_split(rtrim(file_name, '.'), '.')) >= 3
),
tokens AS (
    SELECT book, file_name, batch_no, modified_at, unnest(words) AS word FROM book_lines
),
counts AS (
    SELECT word, book, count(*) AS tf FROM tokens GROUP BY word, book
),
author_counts AS (
    SELECT *, regexp_extract(book, '^[^.0-9]*') AS author FROM counts
),
totals AS (
    SELECT word, sum(tf)::BIGINT AS total, count(*) AS n_books,
           sum(tf)::DOUBLE / count(*) AS avg_count
    FROM counts GROUP BY word
),
lists AS (
    SELECT word, string_agg(book || ':' || tf || '; ', '' ORDER BY book) AS postings_text
    FROM counts GROUP BY word
),
weights AS (
    SELECT word, book, tf, tf * ln((SELECT count(DISTINCT book) FROM counts) / n_books) AS weight
    FROM counts JOIN totals USING (word)
),
pairs AS (
    SELECT first_word, second_word, count(*) AS n_pairs
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM split_lines)
    WHERE second_word IS NOT NULL
    GROUP BY first_word, second_word
),
document_tokens AS (
    SELECT doc_id, source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents
),
source_counts AS (
    SELECT word, source AS book, count(*) AS tf
    FROM document_tokens WHERE source IS NOT NULL GROUP BY word, source
),
searches AS (
    SELECT search_id,
           regexp_extract_all(coalesce(terms, ''), '[^ \t\n\r\f]+') AS wanted,
           regexp_extract_all(coalesce(without_terms, ''), '[^ \t\n\r\f]+') AS unwanted
    FROM saved_searches
),
index_entries AS (
    SELECT line_id, split_part(raw_line, chr(9), 1) AS word,
           regexp_extract_all(substr(raw_line, strpos(raw_line, chr(9)) + 1), '[^:]+:[0-9]+; ') AS items
    FROM index_lines
    WHERE regexp_full_match(raw_line, '[^\t]+\t([^:]+:[0-9]{1,9}; )+')
),
index_postings AS (
    SELECT line_id, (place - 1)::INTEGER AS pos, word, split_part(item, ':', 1) AS book,
           rtrim(split_part(item, ':', 2), '; ')::BIGINT AS tf
    FROM (
        SELECT line_id, word, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM index_entries
    )
),
export_fields AS (
    SELECT source_file, line <> '' AS is_row,
           nullif(nullif(split_part(line, chr(9), 1), ''), '\N') AS word,
           try_cast(regexp_extract(
               split_part(line, chr(9), 2), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
           ) AS DOUBLE) AS number
    FROM (
        SELECT source_file, regexp_replace(coalesce(raw_line, ''), '\r$', '') AS line
        FROM export_lines
    )
),
loaded AS (
    SELECT source_file, word, CASE WHEN isfinite(number) THEN number END AS "count"
    FROM export_fields WHERE is_row
),
winning_puts AS (
    SELECT * FROM average_puts
    WHERE word <> '' AND avg_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY put_at DESC, put_id DESC) = 1
),
typed_words AS (
    SELECT DISTINCT word AS typed FROM word_lookups WHERE word <> ''
)
