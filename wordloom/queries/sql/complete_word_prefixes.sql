SELECT typed AS prefix,
       row_number() OVER (PARTITION BY typed ORDER BY avg_count DESC, word)::INTEGER AS rank,
       word, avg_count, count(*) OVER (PARTITION BY typed) AS n_matches
FROM typed_words JOIN stored_averages ON starts_with(word, typed)
QUALIFY rank <= 5
