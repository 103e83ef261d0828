WITH RECURSIVE uses AS (
    SELECT word, book FROM counts JOIN totals USING (word) WHERE n_books <= 5 AND tf >= 10
),
links AS (
    SELECT DISTINCT a.book AS member, b.book AS neighbour FROM uses AS a JOIN uses AS b USING (word)
),
reached(book, member) AS (
    SELECT DISTINCT book, book FROM counts
    UNION
    SELECT book, neighbour FROM reached JOIN links USING (member)
)
SELECT book, min(member) AS family, count(*) AS family_size FROM reached GROUP BY book
