WITH distinct_lines AS (SELECT DISTINCT file_id, line_no, book, words FROM book_lines)
SELECT word, book, count(*) AS tf
FROM (SELECT book, unnest(words) AS word FROM distinct_lines) GROUP BY word, book
