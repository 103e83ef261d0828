SELECT word, min(modified_at) AS first_seen_at,
       first(book ORDER BY modified_at, book) AS first_book, max(modified_at) AS last_seen_at
FROM tokens GROUP BY word
