SELECT dense_rank() OVER (ORDER BY total DESC, word) - 1 AS word_id,
       dense_rank() OVER (ORDER BY book) - 1 AS book_id, tf
FROM counts JOIN totals USING (word)
