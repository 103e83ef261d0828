SELECT word, book, sum(tf)::BIGINT AS tf
FROM (SELECT word, book, tf FROM counts UNION ALL SELECT word, book, tf FROM index_postings)
GROUP BY word, book
