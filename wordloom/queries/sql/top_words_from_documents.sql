SELECT row_number() OVER (ORDER BY avg_count DESC, word)::INTEGER AS rank, word, avg_count
FROM (SELECT word, sum(tf)::DOUBLE / count(*) AS avg_count FROM source_counts GROUP BY word)
QUALIFY rank <= 100
