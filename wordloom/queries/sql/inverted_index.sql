SELECT word, row_number() OVER (PARTITION BY word ORDER BY book) - 1 AS pos, book, tf FROM counts
