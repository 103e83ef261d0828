-- DuckDB's text for a double is the library's for all averages below ten million.
SELECT word, avg_count::VARCHAR || ', ' || postings_text AS entry FROM lists JOIN totals USING (word)
