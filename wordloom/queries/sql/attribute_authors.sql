WITH books AS (SELECT DISTINCT book, author FROM author_counts),
features AS (SELECT word FROM totals WHERE n_books * 10 >= (SELECT count(*) FROM books)),
known AS (SELECT * FROM author_counts SEMI JOIN features USING (word)),
usage AS (SELECT author, word, sum(tf) AS uses FROM known GROUP BY author, word),
authors AS (
    SELECT author, ln(count(*) / sum(count(*)) OVER ()) AS prior,
           (SELECT coalesce(sum(uses), 0) FROM usage WHERE usage.author = books.author)
               + (SELECT count(*) FROM features) AS size
    FROM books WHERE author <> '' GROUP BY author
),
scores AS (
    SELECT books.book, authors.author,
           prior + coalesce(sum(tf * ln((coalesce(uses, 0) + 1) / size)), 0) AS score
    FROM books
    LEFT JOIN authors ON true
    LEFT JOIN known ON known.book = books.book
    LEFT JOIN usage ON usage.author = authors.author AND usage.word = known.word
    WHERE books.author = ''
    GROUP BY books.book, authors.author, prior
)
SELECT * FROM scores
QUALIFY row_number() OVER (PARTITION BY book ORDER BY round(score, 6) DESC, author) = 1
