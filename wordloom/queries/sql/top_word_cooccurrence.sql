WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, book, words FROM book_lines),
present AS (
    SELECT * FROM (SELECT row_no, book, unnest(list_distinct(words)) AS word FROM numbered)
    WHERE word IN (SELECT word FROM totals ORDER BY avg_count DESC, word LIMIT 100)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_rows, count(DISTINCT a.book) AS n_books
FROM present AS a JOIN present AS b ON a.row_no = b.row_no AND a.word < b.word
GROUP BY a.word, b.word
