WITH units AS (
    SELECT word, book, weight / sqrt(sum(weight * weight) OVER (PARTITION BY book)) AS unit
    FROM weights WHERE weight > 0
)
SELECT a.book AS book_a, b.book AS book_b, sum(a.unit * b.unit) AS similarity
FROM units AS a JOIN units AS b ON a.word = b.word AND a.book < b.book
GROUP BY a.book, b.book HAVING similarity >= 0.2
