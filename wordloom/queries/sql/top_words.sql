SELECT row_number() OVER (ORDER BY avg_count DESC, word)::INTEGER AS rank, word, avg_count
FROM totals QUALIFY rank <= 100
