SELECT word, postings_text, avg_count FROM lists JOIN totals USING (word)
