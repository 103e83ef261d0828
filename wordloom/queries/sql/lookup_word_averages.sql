SELECT DISTINCT lookup_id, word, avg_count IS NOT NULL AS found, avg_count
FROM word_lookups LEFT JOIN stored_averages USING (word)
