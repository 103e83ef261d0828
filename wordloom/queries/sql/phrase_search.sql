WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, book, words FROM book_lines),
occurrences AS (
    SELECT row_no, book, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered
),
phrase_words AS (
    SELECT search_id, len(wanted) AS n_words, unnest(wanted) AS word,
           generate_subscripts(wanted, 1) AS step
    FROM searches
),
hits AS (
    SELECT search_id, book, row_no FROM occurrences JOIN phrase_words USING (word)
    GROUP BY search_id, book, row_no, n_words, place - step
    HAVING count(*) = n_words
)
SELECT search_id, book, count(*) AS n_hits, count(DISTINCT row_no) AS n_rows
FROM hits GROUP BY search_id, book
