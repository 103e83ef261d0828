SELECT word, row_number() OVER (PARTITION BY word ORDER BY tf DESC, book)::INTEGER AS rank,
       book, tf, tf / total AS share
FROM counts JOIN totals USING (word)
QUALIFY rank <= 3
