WITH runs AS (
    SELECT book, [unnest(words), unnest(words[2:]), unnest(words[3:]),
                  unnest(words[4:]), unnest(words[5:]), unnest(words[6:])] AS run
    FROM book_lines
)
SELECT array_to_string(run[:size], ' ') AS phrase, size AS n_words, count(*) AS total,
       count(DISTINCT book) AS n_books, total / n_books AS avg_count
FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS size FROM runs)
WHERE run[size] IS NOT NULL
GROUP BY phrase, size HAVING n_books >= 5
